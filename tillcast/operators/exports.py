"""Delimited till exports: text lines parsed by their own file's header, then validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.parse import sale_day, sale_hour
from tillcast.operators.rules import first_failure

#: Why a line with the right number of fields is quarantined, in order, and the column that is null then.
EXPORT_CHECKS = {"bad_line_id": "line_id", "bad_price": "item_price", "bad_sale_date": "sale_day", "bad_sale_time": "sale_hour",
                 "unknown_shop": "_known"}
EXPORT_REASONS = ("wrong_field_count", *EXPORT_CHECKS)
BLANKS = " \t\r\n\f\v"
# One field after its separator: quoted text, in which ; stands for itself and "" for a quote, or plain text.
FIELD = r';(\s*"[^"]*+(?:""[^"]*+)*+"\s*(?=;|\z)|[^;]*)'


def fields(line: Column) -> Column:
    """The trimmed, unquoted fields of a ``;``-separated line."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), 1)

    def value(raw: Column) -> Column:
        text = F.btrim(raw, F.lit(BLANKS))
        quoted = (F.length(text) > 1) & text.startswith('"') & text.endswith('"')
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, F.btrim(inner, F.lit(BLANKS))).otherwise(text)

    return F.transform(found, value)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files under ``folder/shop_id=<shop>/file_year=<year>/``.

    ``row_id`` orders the lines of a file, also when Spark reads it in several parts.
    """
    lines = spark.read.schema("value string, shop_id long, file_year int").text(folder)
    return lines.select(
        F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                 F.monotonically_increasing_id().alias("line")).alias("row_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"), "shop_id", "file_year", F.col("value").alias("line_text"))


def validate_exports(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Parse every data line by its file's header and give the first failed rule as ``reason``.

    A file's first line that isn't blank is its header; blank lines and
    repeated headers are skipped.  One header per file travels to the lines.
    """
    text = F.regexp_replace(F.coalesce("line_text", F.lit("")), "^\ufeff", "")
    lines = lines.withColumn("_text", text).where(F.btrim("_text", F.lit(BLANKS)) != "")
    names = F.transform(fields(F.col("_first")), F.lower)
    headers = (lines.groupBy("file_id").agg(F.min_by("_text", "row_id").alias("_first"))
               .select("file_id", names.alias("_names")))
    known = shops.select("shop_id", F.lit(True).alias("_known")).dropDuplicates(["shop_id"])
    rows = lines.withColumn("_values", fields(F.col("_text"))).join(headers, "file_id")
    rows = rows.where(F.transform("_values", F.lower) != F.col("_names")).join(known, "shop_id", "left")

    def named(name: str) -> Column:
        return F.get("_values", F.array_position("_names", F.lit(name)).cast("int") - 1)

    whole = r"^[+-]?[0-9]+$"
    rows = rows.select(
        *lines.drop("_text").columns, "_known", F.size("_values").alias("_n"), F.size("_names").alias("_want"),
        *[F.when(named(c).rlike(whole), named(c).try_cast("long")).alias(c) for c in ("line_id", "item_price")],
        sale_day(named("date")).alias("sale_day"), sale_hour(named("time")).alias("sale_hour"),
        F.upper(named("product_code")).alias("product_code"), F.nullif(named("payment"), F.lit("")).alias("payment"))
    failures = [("wrong_field_count", F.col("_n") != F.col("_want"))]
    reason = first_failure(failures + [(name, F.col(c).isNull()) for name, c in EXPORT_CHECKS.items()])
    return rows.withColumn("reason", reason).drop("_known", "_n", "_want")


def export_line_table(validated: DataFrame) -> DataFrame:
    """One row per ``line_id``: its first valid line, in the columns of the clean line table."""
    row = F.struct("shop_id", "product_code", "sale_day", "sale_hour", F.col("item_price").alias("price_cents"), "payment",
                   F.col("file_year").cast("int").alias("file_year"),
                   (F.year("sale_day") < F.col("file_year")).alias("late"))
    order = F.struct("row_id", "file_id")
    return (validated.where(F.col("reason").isNull()).groupBy("line_id").agg(F.min_by(row, order).alias("r"))
            .select("line_id", "r.*"))
