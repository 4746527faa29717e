"""Revenue series: till lines rolled up per shop and day, hour, product or region.

Every roll-up counts each line once, sums prices as whole cents and divides
by 100 only at the end, so the result is exact and does not depend on file
boundaries or row order.  Aggregations are partial-then-final hash
aggregates; the one full shuffle is the line de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.lines import typed_lines, unique_lines


def _euros(cents_sum: F.Column) -> F.Column:
    return cents_sum.cast("double") / F.lit(100.0)


def daily_revenue(till_lines: DataFrame, keys: tuple[str, ...] = ("shop_id",)) -> DataFrame:
    """One row per key and day with lines: ``ds``, ``y`` (euros), ``n_lines``.

    A closed day has no row rather than a zero.
    """
    # Rows without a day are dropped after the copies are removed: filtering
    # first would parse every date twice, once for the filter, once for the key.
    lines = unique_lines(typed_lines(till_lines), *keys, "ds", "cents").where(F.col("ds").isNotNull())
    return (lines.groupBy(*keys, "ds")
            .agg(_euros(F.sum("cents")).alias("y"), F.count("*").alias("n_lines")))


def hourly_revenue(till_lines: DataFrame, keys: tuple[str, ...] = ("shop_id",)) -> DataFrame:
    """One row per key and hour slot with lines; ``ds`` is the wall-clock hour."""
    lines = (unique_lines(typed_lines(till_lines), *keys, "ds", "hour", "cents")
             .where(F.col("ds").isNotNull() & F.col("hour").isNotNull()))
    slot = F.timestamp_add("HOUR", F.col("hour"), F.col("ds").cast("timestamp_ntz"))
    return (lines.groupBy(*keys, slot.alias("ds"))
            .agg(_euros(F.sum("cents")).alias("y"), F.count("*").alias("n_lines")))


def product_daily_revenue(till_lines: DataFrame) -> DataFrame:
    """Daily revenue per shop and product; product codes compare trimmed and upper-cased."""
    lines = (typed_lines(till_lines)
             .withColumn("product", F.upper(F.trim("product_code"))))
    lines = unique_lines(lines, "shop_id", "product", "ds", "cents").where(F.col("ds").isNotNull())
    return (lines.groupBy("shop_id", "product", "ds")
            .agg(_euros(F.sum("cents")).alias("y"), F.count("*").alias("n_lines")))


def region_daily_revenue(daily: DataFrame, shops: DataFrame) -> DataFrame:
    """Daily revenue per region summed over its shops, with the number of shops that sold.

    Shops missing from ``shops`` are left out.  ``shops`` is one row per shop,
    so the join does not multiply revenue rows.
    """
    return (daily.join(shops.select("shop_id", "region_code"), "shop_id", "inner")
            .groupBy("region_code", "ds")
            .agg(F.sum("y").alias("y"), F.count("*").alias("n_shops")))


def in_bounds(daily: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    """Keep periods whose aggregated revenue lies within ``[lo, hi]``."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("y") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("y") <= F.lit(hi))
    return daily.where(cond)


def revenue_cube(till_lines: DataFrame) -> DataFrame:
    """Whole cents and line counts per shop, day and sale hour, each line counted once.

    ``hour`` is null for a line whose clock text has no valid hour; such lines
    still count for their day.  Daily and hourly revenue both follow from
    this cube by a small aggregate, so a job that needs both pays for the
    line de-duplication once.
    """
    lines = unique_lines(typed_lines(till_lines), "shop_id", "ds", "hour", "cents")
    return (lines.where(F.col("ds").isNotNull()).groupBy("shop_id", "ds", "hour")
            .agg(F.sum("cents").cast("long").alias("cents"), F.count("*").alias("n_lines")))


def daily_from_cube(cube: DataFrame) -> DataFrame:
    """Daily revenue (``shop_id, ds, y, n_lines``) from the revenue cube."""
    return (cube.groupBy("shop_id", "ds")
            .agg(_euros(F.sum("cents")).alias("y"), F.sum("n_lines").cast("long").alias("n_lines")))


def hourly_from_cube(cube: DataFrame) -> DataFrame:
    """Hourly revenue (``shop_id, ds, y, n_lines``) from the revenue cube."""
    slot = F.timestamp_add("HOUR", F.col("hour"), F.col("ds").cast("timestamp_ntz"))
    return cube.where(F.col("hour").isNotNull()).select(
        "shop_id", slot.alias("ds"), (F.col("cents").cast("double") / F.lit(100.0)).alias("y"),
        F.col("n_lines").cast("long").alias("n_lines"))
