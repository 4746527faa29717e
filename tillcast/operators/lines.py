"""Till lines: typing, validation and de-duplication of exported sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parse import sale_day, sale_hour
from tillcast.operators.partitions import dealt_by
from tillcast.operators.rules import first_failure


def typed_lines(till_lines: DataFrame) -> DataFrame:
    """Parse each raw line's day, hour and price; one row per raw row.

    ``ds`` is the sale day (either date form), ``hour`` the sale hour and
    ``cents`` the price with null counted as 0.  Refunds stay negative.
    """
    return till_lines.select(
        "line_id", "shop_id", "product_code", "payment", "file_year", "loaded_at",
        "item_price",
        sale_day("sale_date").alias("ds"),
        sale_hour("sale_time").alias("hour"),
        F.coalesce(F.col("item_price"), F.lit(0)).alias("cents"))


def unique_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """Keep each ``line_id`` once.

    Rows equal in ``line_id`` are copies of one line, so any copy may stand
    for it.  The shuffle is on ``line_id``, which spreads evenly whatever the
    shop skew; only the given columns travel through it.  It comes first, as
    looking for copies before it would hold nearly every line of a file split.
    """
    keep = ["line_id", *[c for c in cols if c != "line_id"]]
    return dealt_by(lines.select(*keep), "line_id").dropDuplicates(["line_id"])


def shop_days(till_lines: DataFrame) -> DataFrame:
    """Distinct (shop_id, ds) pairs that have at least one till line, any price."""
    return (typed_lines(till_lines).where(F.col("ds").isNotNull())
            .select("shop_id", "ds").distinct())


#: Why a line is quarantined, in the order of the checks, and the column that is null then.
LINE_CHECKS = {"bad_sale_date": "ds", "bad_sale_time": "hour", "null_price": "item_price", "unknown_shop": "_known"}
LINE_REASONS = tuple(LINE_CHECKS)


def validate_lines(till_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Type every raw row and give the first failed rule as ``reason`` (null if valid).

    A row is valid when its date reads in either form, its hour is 0-23, its
    price is present and its shop exists.
    """
    known = shops.select("shop_id", F.lit(True).alias("_known")).dropDuplicates(["shop_id"])
    t = typed_lines(till_lines).join(known, "shop_id", "left")
    reason = first_failure((name, F.col(c).isNull()) for name, c in LINE_CHECKS.items())
    return t.withColumn("reason", reason).drop("_known")


def clean_line_table(validated: DataFrame) -> DataFrame:
    """The clean line table: valid rows, one per ``line_id``, in the output types."""
    valid = validated.where(F.col("reason").isNull())
    return (valid.select(
        "line_id", "shop_id",
        F.upper(F.trim("product_code")).alias("product_code"),
        F.col("ds").alias("sale_day"),
        F.col("hour").cast("int").alias("sale_hour"),
        F.col("item_price").alias("price_cents"),
        "payment",
        F.col("file_year").cast("int").alias("file_year"),
        (F.year("ds") < F.col("file_year")).alias("late"))
        .dropDuplicates(["line_id"]))
