"""Finds documents with equal texts by comparing lists of chunks instead of texts.

A text is cut where its own letters say so, so that a passage is cut alike in
every document that holds it.  Each chunk gets a short identifier, and a
document's recipe is the ordered list of them.  Identifiers are verified: every
distinct chunk is brought together with the others of its identifier once, and
should two of them differ, all identifiers are made anew with another salt.
Equal recipes then mean equal texts, and recipes, at about a twentieth of the
size, are what is grouped and joined.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import run_location

SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends before a word by the letters around the gap, after 128 characters at least and 8192 at most.
CHUNK = r"(?s).{128,8190}?[a-i0-4][a-e1-3.] (?=[g-mA-F4-6])|.{1,8192}"
#: Rows of one recipe are dealt to this many groups before they meet, so that no task holds a large group.
PARTS = 1024


def normalized(text: Column) -> Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def chunks(text: Column) -> Column:
    """The consecutive chunks of a text; an empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """128 bits that stand for a chunk, as two numbers."""
    return F.array(F.xxhash64(F.lit(salt), chunk), F.xxhash64(chunk, F.lit(salt)))


def distinct_chunks(documents: DataFrame, salt: int = 0) -> DataFrame:
    """``id`` and ``chunk`` of every different chunk; tasks leave out repeats before anything is shuffled."""
    return (documents.select(F.explode(chunks(normalized(F.col("text")))).alias("chunk"))
            .select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct())


def verified_salt(documents: DataFrame, first: int = 0, attempts: int = 8) -> int:
    """The first salt under which no two different chunks share an identifier."""
    for salt in range(first, first + attempts):
        if distinct_chunks(documents, salt).groupBy("id").count().where("count > 1").isEmpty():
            return salt
    raise RuntimeError(f"different chunks share an identifier under each of {attempts} salts")


def recipes(documents: DataFrame, salt: int) -> DataFrame:
    """doc_id, ``recipe`` (the identifiers of the text's chunks in order) and the digest of the normalised text."""
    text = documents.select("doc_id", normalized(F.col("text")).alias("text"))
    return text.select("doc_id", F.flatten(F.transform(chunks(F.col("text")), lambda c: identifier(c, salt))).alias("recipe"),
                       F.unhex(F.sha2("text", 256)).alias("digest"))


def equal_texts(documents: DataFrame) -> DataFrame:
    """The group of equal texts of every row, and whether the row stays.

    Texts are equal if they are identical with every run of white space as one
    space; null counts as empty.  Returns doc_id, ``keep_id`` (smallest doc_id
    of the group), ``group_size``, ``kept`` and ``text_sha256``.  One row of each
    group stays, also where rows repeat a doc_id; null ids come last.  An empty
    table gives an empty one; columns besides doc_id and text are ignored.
    """
    spark = documents.sparkSession
    folder = run_location(spark, "chunk_recipes")
    (recipes(documents, verified_salt(documents)).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/recipes"))
    rows = spark.read.parquet(f"{folder}/recipes").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    parts = rows.groupBy("recipe", "part").agg(first, F.count("*").alias("n"))
    groups = (parts.groupBy("recipe").agg(F.min("first").alias("stays"), F.sum("n").alias("group_size"))
              .where("group_size > 1"))
    repeated = parts.select("recipe", "part").join(groups, "recipe")
    return (rows.join(repeated, ["recipe", "part"], "left")
            .select("doc_id",
                    F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return equal_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
