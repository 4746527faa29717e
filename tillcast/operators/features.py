"""Feature tables and feature transforms for the forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillcast.operators import covariates as cov
from tillcast.operators.revenue import daily_revenue, hourly_revenue, in_bounds
from tillcast.operators.weather import noon_snapshot, unique_readings

DAILY_WEATHER = ("temp", "humidity", "wind_speed", "wind_deg", "rain", "clouds")
DAILY_COLUMNS = ("shop_id", "ds", "y", "temp", "humidity", "wind_speed", "wind_deg", "rain",
                 "clouds", "holiday", "inflation_rate", "consumption_climate", "unemployment",
                 "lockdown")
HOURLY_WEATHER = ("temp", "humidity", "wind_speed", "rain_1h", "clouds_all")


def noon_weather(weather_obs: DataFrame) -> DataFrame:
    """Noon readings renamed to the daily model's weather columns, as doubles."""
    n = noon_snapshot(weather_obs)
    return n.select("station_id", "ds",
                    F.col("temp").cast("double").alias("temp"),
                    F.col("humidity").cast("double").alias("humidity"),
                    F.col("wind_speed").cast("double").alias("wind_speed"),
                    F.col("wind_deg").cast("double").alias("wind_deg"),
                    F.col("rain_1h").cast("double").alias("rain"),
                    F.col("clouds_all").cast("double").alias("clouds"))


def add_daily_covariates(days: DataFrame, shops: DataFrame, holiday_sheet: DataFrame,
                         econ_readings: DataFrame, lockdowns: DataFrame) -> DataFrame:
    """Attach holiday, economic readings and the lockdown flag to shop-days.

    ``days`` has ``shop_id`` and ``ds`` (and may carry weather).  Every
    dimension is unique per join key before joining, so the row count is kept.
    """
    geo = shops.select("shop_id", "region_code").dropDuplicates(["shop_id"])
    d = days.join(geo, "shop_id", "left")
    d = d.join(cov.holiday_calendar(holiday_sheet), ["region_code", "ds"], "left")
    d = cov.asof_indicator(d, econ_readings, "inflation_rate", None, "inflation_rate")
    d = cov.asof_indicator(d, econ_readings, "consumption_climate", None, "consumption_climate")
    d = cov.asof_indicator(d, econ_readings, "unemployment", "region_code", "unemployment")
    d = cov.lockdown_flags(d, lockdowns, "region_code")
    return d


def daily_feature_table(till_lines: DataFrame, shops: DataFrame, weather_obs: DataFrame,
                        holiday_sheet: DataFrame, econ_readings: DataFrame,
                        lockdowns: DataFrame, lo: float | None = 60.0,
                        hi: float | None = 2300.0) -> DataFrame:
    """Daily training table per shop: in-bounds revenue plus covariates, nulls as 0.

    Weather is the station's noon reading; holiday, inflation, consumer
    climate, regional unemployment and the lockdown flag come from their own
    tables.  One lazy plan: the revenue roll-up, then left joins on unique keys.
    """
    return daily_features_from(daily_revenue(till_lines), shops, weather_obs, holiday_sheet,
                               econ_readings, lockdowns, lo, hi)


def daily_features_from(daily: DataFrame, shops: DataFrame, weather_obs: DataFrame,
                        holiday_sheet: DataFrame, econ_readings: DataFrame,
                        lockdowns: DataFrame, lo: float | None = 60.0,
                        hi: float | None = 2300.0) -> DataFrame:
    """The daily feature table from an already computed daily revenue table."""
    y = in_bounds(daily.select("shop_id", "ds", "y"), lo, hi)
    stations = shops.select("shop_id", "station_id").dropDuplicates(["shop_id"])
    d = y.join(stations, "shop_id", "left").join(noon_weather(weather_obs),
                                                  ["station_id", "ds"], "left")
    d = add_daily_covariates(d, shops, holiday_sheet, econ_readings, lockdowns)
    return finish_daily_features(d)


def finish_daily_features(d: DataFrame) -> DataFrame:
    """Select the feature columns in order, nulls as 0 and flags as int."""
    dbl = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
           for c in ("temp", "humidity", "wind_speed", "wind_deg", "rain", "clouds")]
    return d.select(
        "shop_id", "ds", F.col("y").cast("double").alias("y"), *dbl,
        F.coalesce(F.col("holiday"), F.lit(0)).cast("int").alias("holiday"),
        F.coalesce("inflation_rate", F.lit(0.0)).alias("inflation_rate"),
        F.coalesce("consumption_climate", F.lit(0.0)).alias("consumption_climate"),
        F.coalesce("unemployment", F.lit(0.0)).alias("unemployment"),
        F.coalesce(F.col("lockdown"), F.lit(0)).cast("int").alias("lockdown"))


def hourly_feature_table(till_lines: DataFrame, shops: DataFrame,
                         weather_obs: DataFrame) -> DataFrame:
    """Hourly revenue per shop with the station's reading at the same wall-clock hour.

    The offset of ``dt_iso`` is ignored; nulls and hours without a reading become 0.
    """
    return hourly_features_from(hourly_revenue(till_lines), shops, weather_obs)


def hourly_features_from(hourly: DataFrame, shops: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """The hourly feature table from an already computed hourly revenue table."""
    h = hourly.select("shop_id", "ds", "y")
    stations = shops.select("shop_id", "station_id").dropDuplicates(["shop_id"])
    w = unique_readings(weather_obs, carry=("temp", *HOURLY_WEATHER[1:])).select(
        "station_id", F.col("wall_time").alias("ds"),
        *[F.col(c).cast("double").alias(c) for c in HOURLY_WEATHER])
    d = h.join(stations, "shop_id", "left").join(w, ["station_id", "ds"], "left")
    return d.select("shop_id", "ds", "y",
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in HOURLY_WEATHER])


def shop_day_noon_weather(till_lines: DataFrame, shops: DataFrame,
                          weather_obs: DataFrame) -> DataFrame:
    """Every shop-day with lines, its revenue ``y`` and the station's noon weather.

    Rain is ``rain_1h`` with null as 0 when a reading exists; without a
    reading all weather is null.  No revenue bounds are applied.
    """
    y = daily_revenue(till_lines).select("shop_id", "ds", "y")
    stations = shops.select("shop_id", "station_id").dropDuplicates(["shop_id"])
    n = noon_snapshot(weather_obs).select(
        "station_id", "ds", "temp",
        F.col("humidity").cast("double").alias("humidity"), "wind_speed",
        F.col("wind_deg").cast("double").alias("wind_deg"),
        F.coalesce("rain_1h", F.lit(0.0)).alias("rain"),
        F.col("clouds_all").cast("double").alias("clouds_all"))
    return (y.join(stations, "shop_id", "left").join(n, ["station_id", "ds"], "left")
            .drop("station_id"))


# Temperature bin edges (°C) for the right-closed temperature bins.
TEMP_EDGES = (-10, 0, 10, 15, 20, 25, 30, 35, 40)


def _edge_name(v: int) -> str:
    return f"m{-v}" if v < 0 else str(v)


def bin_column(c: str, edges: tuple[int, ...] = TEMP_EDGES) -> F.Column:
    """Right-closed bin label ``(a, b]`` of a value; null outside the edges or for null."""
    col = F.col(c)
    expr = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (col > F.lit(a)) & (col <= F.lit(b))
        label = F.lit(f"({a}, {b}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def one_hot_bins(df: DataFrame, c: str, label_col: str,
                 edges: tuple[int, ...] = TEMP_EDGES, prefix: str = "b_") -> DataFrame:
    """One 0/1 column per bin of ``edges``; a null label gives all zeros; none dropped."""
    cols = []
    for a, b in zip(edges[:-1], edges[1:]):
        name = f"{prefix}{_edge_name(a)}_{_edge_name(b)}"
        cols.append(F.col(label_col).eqNullSafe(F.lit(f"({a}, {b}]")).cast("int").alias(name))
    return df.select("*", *cols)


def minmax_long(df: DataFrame, keys: list[str], row_keys: list[str],
                features: list[str]) -> DataFrame:
    """Long form ``feature, value, scaled`` with ``(x - min)/(max - min)`` per key group.

    A constant feature scales to 0; nulls stay null.  Group minima and
    maxima are window aggregates over the key, which is one shuffle.
    """
    stacked = df.select(*keys, *[k for k in row_keys if k not in keys], F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("kv")).select("*", "kv.*").drop("kv")
    w = Window.partitionBy(*keys, "feature")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)).otherwise((F.col("value") - lo) / (hi - lo))
    return stacked.withColumn("scaled", scaled)


def robust_scale(df: DataFrame, c: str, keys: list[str] | None = None) -> DataFrame:
    """``scaled = (x - median) / IQR`` with exact interpolated quantiles per key group.

    Null when ``x`` is null or the quartiles coincide.  The quantiles are one
    grouped aggregate joined back on the key columns.
    """
    keys = keys or []
    q = df.groupBy(*keys).agg(F.percentile(c, 0.5).alias("_med"),
                              F.percentile(c, 0.25).alias("_q1"),
                              F.percentile(c, 0.75).alias("_q3"))
    if keys:
        d = df.join(q, keys, "left")
    else:
        # q is a global aggregate: exactly one row.
        d = df.join(F.broadcast(q))
    scaled = F.when(F.col(c).isNotNull() & (F.col("_q3") != F.col("_q1")),
                    (F.col(c) - F.col("_med")) / (F.col("_q3") - F.col("_q1")))
    return d.withColumn("scaled", scaled).drop("_med", "_q1", "_q3")


def one_hot(df: DataFrame, col: str, categories: list, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per category of ``col``; none is dropped and a null gives all zeros."""
    prefix = prefix if prefix is not None else f"{col}_"
    return df.select("*", *[F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(f"{prefix}{v}")
                            for v in categories])


def filter_hours(df: DataFrame, first: int, last: int, col: str = "ds") -> DataFrame:
    """Keep rows whose wall-clock hour lies in ``first``..``last`` (inclusive)."""
    return df.where(F.hour(col).between(first, last))


def daily_transform(df: DataFrame, value: str, keys: list[str], stats: tuple[str, ...] = ("sum",),
                    ts: str = "ds", zero_fill: bool = True) -> DataFrame:
    """Put the day's sum, mean or median of ``value`` on every row of that day.

    With ``zero_fill`` missing values count as 0 first; otherwise they are
    skipped.  The window is partitioned by key and day, so a partition is
    one day of one series.
    """
    w = Window.partitionBy(*keys, F.to_date(ts))
    v = F.coalesce(F.col(value), F.lit(0.0)) if zero_fill else F.col(value)
    funcs = {"sum": F.sum, "mean": F.avg, "median": F.median}
    return df.withColumns({f"{value}_{s}": funcs[s](v).over(w) for s in stats})
