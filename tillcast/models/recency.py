"""Forecasts of many short or sparse series by recency-weighted means, in DataFrame functions only.

A series' level is the mean of its counted days, where a day's weight halves
every ``half_life`` days.  Its weekly shape is taken from the shop's total, so
a product sold a few times a year still gets a usable shape.  This costs two
aggregates, whatever the number of series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard normal quantile that leaves 10% above it: the bounds of an 80% interval.
Z80 = 1.2815515655446004


def recency_forecast(sales: DataFrame, days: DataFrame, keys: list[str], origin: dt.date, horizon: int = 16,
                     half_life: float = 28.0) -> DataFrame:
    """Forecast ``origin`` and the days after it for every series with sales before ``origin``.

    ``sales`` has ``keys`` (``shop_id`` among them), ``ds`` and ``y``, one row per
    series and day with sales.  ``days`` lists each shop's counted days; a
    counted day without sales of a series, from its first sale on, counts as 0.
    Returns ``keys``, ``ds``, ``lead``, ``yhat`` and ``sd``, the deviation of a day from
    the level.
    """
    start = F.lit(origin)
    weight = F.pow(F.lit(2.0), F.datediff("ds", start) / half_life)
    past = days.where(F.col("ds") < start).select("shop_id", "ds", weight.alias("w"))
    sold = sales.where(F.col("ds") < start)

    total = sold.groupBy("shop_id", "ds").agg(F.sum("y").alias("y"))
    shape = (past.join(total, ["shop_id", "ds"], "left").groupBy("shop_id", F.weekday("ds").alias("weekday"))
             .agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.coalesce("y", F.lit(0.0))).alias("wy")))
    shop = Window.partitionBy("shop_id")
    mean = F.sum("wy").over(shop) / F.sum("w").over(shop)
    shape = shape.select("shop_id", "weekday", F.when(mean > 0, F.greatest(F.col("wy") / F.col("w"), F.lit(0.0)) / mean)
                         .otherwise(1.0).alias("factor"))

    # Weight of all counted days from each day up to the origin; a shop has at most one row per day.
    since = past.select("shop_id", F.col("ds").alias("first_ds"), F.sum("w").over(
        shop.orderBy(F.desc("ds"))).alias("weight"))
    level = (sold.groupBy(*keys).agg(F.min("ds").alias("first_ds"), F.sum(weight * F.col("y")).alias("wy"),
                                     F.sum(weight * F.col("y") * F.col("y")).alias("wyy"))
             .join(since, ["shop_id", "first_ds"]))
    mean = F.col("wy") / F.col("weight")
    level = level.select(*keys, mean.alias("level"),
                         F.sqrt(F.greatest(F.col("wyy") / F.col("weight") - mean * mean, F.lit(0.0))).alias("sd"))

    ahead = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead"))
    ahead = ahead.withColumn("ds", F.date_add(start, F.col("lead") - 1)).withColumn("weekday", F.weekday("ds"))
    yhat = F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return ahead.join(shape, ["shop_id", "weekday"], "left").select(
        *keys, "ds", F.col("lead").cast("int").alias("lead"), yhat.alias("yhat"), "sd")


def interval_columns() -> list[F.Column]:
    """``yhat_lower``, ``yhat`` and ``yhat_upper`` of an 80% interval that stays at or above 0."""
    return [F.greatest(F.col("yhat") - Z80 * F.col("sd"), F.lit(0.0)).alias("yhat_lower"), F.col("yhat"),
            (F.col("yhat") + Z80 * F.col("sd")).alias("yhat_upper")]
