"""Observed weather: one reading per station and wall-clock hour, snapshots and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parse import wall_clock

MEASURES = ("temp", "feels_like", "pressure", "humidity", "wind_speed", "wind_deg",
            "rain_1h", "snow_1h", "clouds_all", "weather_id", "weather_main",
            "weather_description")

_INF = float("inf")


NUMERIC = ("temp", "humidity", "wind_speed", "wind_deg", "rain_1h", "clouds_all")


def _pick_key(carry: tuple[str, ...]) -> F.Column:
    """Order for choosing among readings of one wall-clock time.

    The smallest ``dt`` wins, then the lowest ``temp`` (a missing temperature
    loses); the carried columns only make the choice deterministic, since
    rows equal in all of them are interchangeable.
    """
    return F.struct(F.col("dt"), F.coalesce(F.col("temp"), F.lit(_INF)),
                    *[F.col(c) for c in carry if c != "temp"])


def unique_readings(weather_obs: DataFrame, where: F.Column | None = None,
                    carry: tuple[str, ...] = MEASURES) -> DataFrame:
    """One reading per ``station_id`` and wall-clock time (``dt_iso`` without offset).

    Implemented as ``min_by`` in an aggregate, so it pre-aggregates before
    the shuffle instead of sorting every partition for a window.  Carrying
    only numeric columns keeps the aggregate a hash aggregate.  ``where``
    filters raw rows first (for example to noon readings only).
    """
    obs = weather_obs if where is None else weather_obs.where(where)
    obs = obs.withColumn("wall_time", wall_clock("dt_iso"))
    cols = ("dt", *[c for c in carry if c != "dt"])
    best = F.min_by(F.struct(*cols), _pick_key(carry))
    return (obs.groupBy("station_id", "wall_time").agg(best.alias("r"))
            .select("station_id", "wall_time", "r.*"))


def noon_snapshot(weather_obs: DataFrame, at: str = "12:00:00") -> DataFrame:
    """One reading per station and day: the one at exactly ``at`` wall-clock time."""
    noon = F.substring("dt_iso", 12, 8) == F.lit(at)
    r = unique_readings(weather_obs, where=noon, carry=NUMERIC)
    return r.select("station_id", F.to_date("wall_time").alias("ds"), "temp", "humidity",
                    "wind_speed", "wind_deg", "rain_1h", "clouds_all")


def duplicate_report(weather_obs: DataFrame) -> DataFrame:
    """Every station wall-clock time with two or more rows, and whether they differ."""
    all_cols = [F.col(c) for c in weather_obs.columns]
    obs = weather_obs.withColumn("wall_time", wall_clock("dt_iso"))
    return (obs.groupBy("station_id", "wall_time")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct(F.struct(*all_cols)).alias("n_distinct"),
                 F.count_distinct("dt").alias("n_instants"))
            .where(F.col("n_rows") >= 2)
            .withColumn("differing", F.col("n_distinct") > 1)
            .select("station_id", "wall_time", "n_rows", "n_distinct", "differing", "n_instants"))


def daily_rain_stats(weather_obs: DataFrame, first_hour: int = 8, last_hour: int = 22) -> DataFrame:
    """Daytime rain per station and day: zero-filled sum, mean, median and the noon value."""
    r = unique_readings(weather_obs, carry=NUMERIC)
    day = r.where(F.hour("wall_time").between(first_hour, last_hour))
    return (day.groupBy("station_id", F.to_date("wall_time").alias("ds"))
            .agg(F.sum(F.coalesce("rain_1h", F.lit(0.0))).alias("rain_sum"),
                 F.avg("rain_1h").alias("rain_mean"),
                 F.median("rain_1h").alias("rain_median"),
                 F.max(F.when(F.date_format("wall_time", "HH:mm:ss") == "12:00:00",
                              F.col("rain_1h"))).alias("noon_rain")))


def condition_counts(weather_obs: DataFrame) -> DataFrame:
    """Frequency of each ``weather_main`` per station, most frequent first (rank 1)."""
    from tillcast.operators.profile import value_counts
    return value_counts(weather_obs, "weather_main", ["station_id"])


def temperature_range(weather_obs: DataFrame) -> DataFrame:
    """Lowest and highest of air and felt temperature per station, and its row count."""
    return (weather_obs.groupBy("station_id")
            .agg(F.min(F.least("temp", "feels_like")).alias("low"),
                 F.max(F.greatest("temp", "feels_like")).alias("high"),
                 F.count("*").alias("n_rows")))


def observed_days(weather_obs: DataFrame, before: dt.date | None = None, first_hour: int = 8, last_hour: int = 22) -> DataFrame:
    """Observed weather per station and day, up to the day before ``before``: means, and the sum of rain, of the daytime hours."""
    wanted = F.substring("dt_iso", 12, 2).try_cast("int").between(first_hour, last_hour)
    if before is not None:
        wanted &= F.substring("dt_iso", 1, 10) < F.lit(str(before))
    r = unique_readings(weather_obs, wanted, NUMERIC)
    return r.groupBy("station_id", F.to_date("wall_time").alias("ds")).agg(
        *[F.avg(c).alias(c) for c in ("temp", "wind_speed", "wind_deg", "clouds_all")],
        F.sum(F.coalesce("rain_1h", F.lit(0.0))).alias("rain_1h"))


def forecast_days(weather_forecasts: DataFrame, issued: dt.date, first_hour: int = 8, last_hour: int = 22) -> DataFrame:
    """The same from the run issued at ``issued`` 00:00 UTC, under the names that forecasts use."""
    hour = F.pmod(F.floor(F.col("slice_dt_unixtime") / 3600), F.lit(24))
    at = (issued - dt.date(1970, 1, 1)).days * 86400
    f = weather_forecasts.where((F.col("forecast_dt_unixtime") == at) & (F.col("slice_dt_unixtime") >= at)
                                & hour.between(first_hour, last_hour)).dropDuplicates()
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("slice_dt_unixtime") / 86400).cast("int"))
    return f.groupBy("station_id", day.alias("ds")).agg(
        *[F.avg(c).alias(c) for c in ("temperature", "wind_speed", "wind_deg", "clouds")],
        F.sum(F.coalesce(F.col("rain") * F.col("probability"), F.lit(0.0))).alias("rain"))
