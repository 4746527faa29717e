"""Mixes the sources of a corpus to target weights.

Every source gets a budget of words by its weight.  A source that is smaller
than its budget is repeated: whole epochs first, then part of one more.  That
part is a weighted sample without replacement: each document draws an
exponential key divided by its quality weight, and the documents with the
smallest keys are taken until the budget is met.

Order and running sums are worked out for a source in buckets of keys, which
hold about equally many documents, so that no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import run_location

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
BUCKET_DOCUMENTS = 4096
LEVELS = 4


def words(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_level(text: Column, size: Column) -> Column:
    """A quality level from 1 to 4: longer texts whose words have usual lengths are drawn earlier."""
    per_word = F.char_length(text) / F.greatest(size, F.lit(1))
    return (F.lit(1) + F.when(size >= 50, 1).otherwise(0)
            + F.when(per_word.between(3, 15), 2).otherwise(0))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Word budget of every source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight.  No budget passes ``most_epochs``
    times its source; what is cut off goes to the others by weight.

    In order of cap per weight, the rate at which the words not yet given out
    can be shared among the sources left rises as long as sources are capped
    and falls after, so its largest value is the rate of all uncapped sources.
    All windows here run over one row for each source.
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents"),
        *(F.count_if(F.col("level") == i).alias(f"level{i}") for i in range(1, LEVELS + 1)))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (sources
            .withColumn("source_no", F.row_number().over(in_order))
            .withColumn("weight", F.get(turn, (F.col("source_no") - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(share)
                        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("rate", F.col("left") / (F.sum("weight").over(everything)
                                                 - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("target", F.least("cap", F.max("rate").over(everything) * F.col("weight")))
            .drop("cap", "left", "rate"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """Words taken of every document, so that each source meets its budget.

    Returns doc_id, size, source_size, target and ``taken``: whole epochs of
    the document plus its part of the last one.  The last document drawn of a
    source is taken in part.  Draws depend on doc_id and ``seed`` alone, so
    reruns agree.  Null and empty texts have size 0 and are never taken; a
    null source is a source of its own.  An empty table gives an empty one.
    """
    size = words(F.col("text"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    folder = run_location(documents.sparkSession, "source_mix")
    (documents.select("doc_id", "source", size.alias("size"), "text")
     .select("doc_id", "source", "size", prose_level(F.col("text"), F.col("size")).alias("level"))
     .withColumn("key", -F.log(uniform) / (F.col("level") / F.lit(float(LEVELS))))
     .write.parquet(f"{folder}/sized"))
    sized = documents.sparkSession.read.parquet(f"{folder}/sized")
    source_targets(sized, weights, share, most_epochs).write.parquet(f"{folder}/targets")
    # Read back, so that Spark knows the table's size and broadcasts it only if it is small.
    targets = documents.sparkSession.read.parquet(f"{folder}/targets")

    # The share of a source's documents with a smaller key is known from its levels, which evens out the buckets.
    later = sum((F.col(f"level{i}") * F.exp(F.col("key") * F.lit(-i / LEVELS)) for i in range(1, LEVELS + 1)), F.lit(0.0))
    buckets = F.ceil(F.col("documents") / F.lit(BUCKET_DOCUMENTS))
    drawn = (sized.withColumnRenamed("source", "own_source")
             .join(targets, F.col("own_source").eqNullSafe(F.col("source")))
             .withColumn("bucket", F.floor((F.lit(1.0) - later / F.col("documents")) * buckets)))

    by_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (drawn.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
            .select("source_no", "bucket",
                    F.coalesce(F.sum("bucket_size").over(by_bucket), F.lit(0)).alias("earlier_buckets")))
    in_bucket = (Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id")
                 .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - epochs * F.col("source_size"))
    earlier = F.col("earlier_buckets") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0))
    return (drawn.join(sums, ["source_no", "bucket"])
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - earlier)))
                    .cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole and as often as it takes them.

    A document taken by half or more of its words counts as taken once more.
    Columns are those of ``documents``.
    """
    taken = (mix_sources(documents, **options).where("taken > 0")
             .groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("times"))
             .where("times > 0").select(F.col("doc_id").alias("taken_id"), "times"))
    # Rows travel as one column, so that names can't clash.
    return (documents.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all ``documents`` to the default weights."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
