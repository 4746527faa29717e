"""Horizon frames: future slots of each request with the weather forecast known at its origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.vintages import daily_vintages, wall_clock_slices

DAILY_VINTAGE_COLS = ("temp", "humidity", "clouds", "wind_speed", "wind_deg", "rain")
HOURLY_VINTAGE_COLS = ("temp", "humidity", "wind_speed", "clouds_all", "rain_1h")


def future_days(origins: DataFrame, horizon: int) -> DataFrame:
    """``horizon`` rows per origin: ``lead`` 1..horizon and ``ds = origin + lead - 1``."""
    lead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead")
    f = origins.select("*", lead)
    return f.withColumn("lead", F.col("lead").cast("int")).withColumn(
        "ds", F.date_add("origin", F.col("lead") - 1))


def future_hours(origins: DataFrame, first: int = 12, last: int = 22) -> DataFrame:
    """One row per hour ``first``..``last`` of the origin day, as wall-clock times."""
    n = last - first + 1
    lead = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("lead")
    f = origins.select("*", lead).withColumn("lead", F.col("lead").cast("int"))
    return f.withColumn("ds", F.timestamp_add("HOUR", F.col("lead") + F.lit(first - 1),
                                              F.col("origin").cast("timestamp_ntz")))


def daily_frame(origins: DataFrame, shops: DataFrame, weather_forecasts: DataFrame,
                horizon: int = 16) -> DataFrame:
    """Future days with the midnight run issued on the origin day, rolled up per day.

    Observed weather is never used; without a matching run the weather is
    null and ``vintage_found`` is false.
    """
    stations = shops.select("shop_id", "station_id").dropDuplicates(["shop_id"])
    f = future_days(origins, horizon).join(stations, "shop_id", "left")
    v = daily_vintages(weather_forecasts).select(
        "station_id", F.col("issue_date").alias("origin"), "ds", *DAILY_VINTAGE_COLS,
        F.lit(True).alias("_found"))
    f = f.join(v, ["station_id", "origin", "ds"], "left")
    return (f.withColumn("vintage_found", F.coalesce("_found", F.lit(False)))
            .drop("_found"))


def hourly_frame(origins: DataFrame, shops: DataFrame, weather_forecasts: DataFrame,
                 run_hour: int = 6, first: int = 12, last: int = 22) -> DataFrame:
    """Hours ``first``..``last`` of the origin day with the run of ``run_hour`` the day before.

    Slices are matched on the wall-clock text of the slice, without time-zone
    conversion.
    """
    stations = shops.select("shop_id", "station_id").dropDuplicates(["shop_id"])
    f = future_hours(origins, first, last).join(stations, "shop_id", "left")
    f = f.withColumn("run_wall", F.timestamp_add(
        "HOUR", F.lit(run_hour), F.date_sub("origin", 1).cast("timestamp_ntz")))
    s = wall_clock_slices(weather_forecasts).withColumn("_found", F.lit(True))
    f = f.join(s, ["station_id", "run_wall", "ds"], "left")
    return (f.withColumn("vintage_found", F.coalesce("_found", F.lit(False)))
            .drop("_found", "run_wall"))
