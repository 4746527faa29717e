"""Weather forecast vintages: issue time, valid time and the model's weather columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import exact_mean, exact_sum, round_half_even
from tillcast.functions.parse import utc_wall_clock, wall_date, wall_clock
from tillcast.operators.partitions import dealt_by

_INF = float("inf")
_RAW = ("temperature", "dew_point", "pressure", "humidity", "clouds", "wind_speed",
        "wind_deg", "rain", "snow", "probability")


def expected_rain(amount: str = "rain", probability: str = "probability") -> F.Column:
    """Expected rain: amount times probability (null if either is null)."""
    return F.col(amount) * F.col(probability)


def _lowest_temperature_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: exact copies are equal, differing rows go to the lowest temperature."""
    order = F.struct(F.coalesce(F.col("temperature"), F.lit(_INF)), *[F.col(c) for c in _RAW])
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("r"))
            .select(*keys, "r.*"))


def hourly_vintages(weather_forecasts: DataFrame) -> DataFrame:
    """Forecast slices typed for the hourly model, one per station, issue and valid time.

    ``issued_at`` and ``ds`` are UTC wall clocks read with their offsets.
    """
    f = weather_forecasts.select(
        "station_id",
        utc_wall_clock("forecast_dt_iso").alias("issued_at"),
        utc_wall_clock("slice_dt_iso").alias("ds"), *_RAW)
    f = _lowest_temperature_row(f, ["station_id", "issued_at", "ds"])
    lead = F.timestamp_diff("HOUR", F.col("issued_at"), F.col("ds"))
    return f.select("station_id", "issued_at", "ds", lead.cast("int").alias("lead_hours"),
                    F.col("temperature").alias("temp"), "humidity", "wind_speed",
                    F.col("clouds").alias("clouds_all"), expected_rain().alias("rain_1h"))


def wall_clock_slices(weather_forecasts: DataFrame) -> DataFrame:
    """Slices keyed by the texts as written: run wall clock and slice wall clock.

    Exact copies count once; differing copies go to the lowest temperature.
    """
    f = weather_forecasts.select(
        "station_id", wall_clock("forecast_dt_iso").alias("run_wall"),
        wall_clock("slice_dt_iso").alias("ds"), *_RAW)
    f = _lowest_temperature_row(f, ["station_id", "run_wall", "ds"])
    return f.select("station_id", "run_wall", "ds",
                    F.col("temperature").alias("temp"), "humidity", "wind_speed",
                    F.col("clouds").alias("clouds_all"), expected_rain().alias("rain_1h"))


def daily_vintages(weather_forecasts: DataFrame, run_time: str = "00:00:00",
                   first_hour: int = 8, last_hour: int = 22) -> DataFrame:
    """Roll runs issued at ``run_time`` up to daily weather per station, issue date and day.

    Slices of hours ``first_hour``..``last_hour`` (as written) count; exact
    copies once.  Means of temperature and wind speed are rounded half-even
    to 2 places; humidity, clouds and wind direction are rounded to integers
    per slice and again after averaging; rain is the rounded sum of expected
    rain.  The copy removal and the roll-up share one shuffle: rows are
    partitioned by the roll-up key, which also clusters exact copies.
    """
    hour = F.substring("slice_dt_iso", 12, 2).try_cast("int")
    f = (weather_forecasts
         .where((F.substring("forecast_dt_iso", 12, 8) == F.lit(run_time))
                & hour.between(first_hour, last_hour))
         .withColumn("issue_date", wall_date("forecast_dt_iso"))
         .withColumn("ds", wall_date("slice_dt_iso")))
    keys = ["station_id", "issue_date", "ds"]
    f = f.repartition(*keys).dropDuplicates()

    def int_mean(c: str) -> F.Column:
        return round_half_even(exact_mean(round_half_even(c, 0)), 0)

    return (f.groupBy(*keys).agg(
        round_half_even(exact_mean("temperature"), 2).alias("temp"),
        int_mean("humidity").alias("humidity"),
        int_mean("clouds").alias("clouds"),
        round_half_even(exact_mean("wind_speed"), 2).alias("wind_speed"),
        int_mean("wind_deg").alias("wind_deg"),
        round_half_even(exact_sum(expected_rain()), 2).alias("rain"),
        F.count("*").alias("n_slices")))


#: Measures that both forecasts and observations have, and their columns in each.
FORECAST_MEASURES = {"temp": "temperature", "humidity": "humidity", "wind_speed": "wind_speed", "clouds": "clouds"}
OBSERVED_MEASURES = {"temp": "temp", "humidity": "humidity", "wind_speed": "wind_speed", "clouds": "clouds_all"}


def slice_means(weather_forecasts: DataFrame, measures: dict) -> DataFrame:
    """Forecast measures ``f_<name>`` per station, issue, slice and day ahead; a slice before its issue doesn't count.

    Exact copies count once; differing rows for one slice are averaged, nulls
    skipped.  ``lead_day`` 1 is the first 24 hours after issue.  Rows are
    partitioned by station and slice, which serves the removal of copies, the
    means and a join with readings, so forecasts are shuffled once for all.
    """
    ahead = F.col("slice_dt_unixtime") - F.col("forecast_dt_unixtime")
    return (dealt_by(weather_forecasts.where(ahead >= 0), "station_id", "slice_dt_unixtime").dropDuplicates()
            .groupBy("station_id", "forecast_dt_unixtime", "slice_dt_unixtime",
                     (F.floor(ahead / 86400) + 1).cast("int").alias("lead_day"))
            .agg(*[F.avg(c).alias(f"f_{m}") for m, c in measures.items()]))


def reading_means(weather_obs: DataFrame, measures: dict) -> DataFrame:
    """Observed measures ``o_<name>`` per station and instant ``dt``, averaged in the same way."""
    return dealt_by(weather_obs, "station_id", "dt").dropDuplicates().groupBy("station_id", "dt").agg(*[
        F.avg(c).alias(f"o_{m}") for m, c in measures.items()])


def forecast_errors(weather_forecasts: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Error of forecast weather per station, day ahead and measure.

    A forecast slice meets the observation of its station and instant.  Exact
    copies count once; differing rows for one slice or one instant are
    averaged, nulls skipped.  ``lead_day`` 1 is the first 24 hours after issue.
    """
    f = slice_means(weather_forecasts, FORECAST_MEASURES | {"rain": expected_rain()})
    o = reading_means(weather_obs, OBSERVED_MEASURES | {"rain": F.coalesce("rain_1h", F.lit(0.0))})
    f = f.withColumnRenamed("slice_dt_unixtime", "dt")
    measures = (*FORECAST_MEASURES, "rain")
    miss = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(f"f_{m}") - F.col(f"o_{m}")).alias("miss"))
                              for m in measures]))
    return (f.join(o, ["station_id", "dt"]).select("station_id", "lead_day", miss)
            .groupBy("station_id", "lead_day", "measure")
            .agg(F.count("miss").alias("n"), F.avg("miss").alias("bias"), F.avg(F.abs("miss")).alias("mae"),
                 F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse")))


def corrected_slices(weather_forecasts: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Forecast slices less the station's mean error at the same day ahead, as known when the run was issued.

    The error of a run's lead day is the mean over the station's slices of that
    lead day, of any run, that were valid before the issue; without any it is 0.
    One running sum per station and lead day serves all runs: it goes over the
    errors and the issues in order of time, so no issue meets all earlier errors.
    """
    f = slice_means(weather_forecasts, FORECAST_MEASURES)
    o = reading_means(weather_obs, OBSERVED_MEASURES).withColumnRenamed("dt", "slice_dt_unixtime")
    names, series = list(FORECAST_MEASURES), ["station_id", "lead_day"]
    misses = (f.join(o, ["station_id", "slice_dt_unixtime"])
              .groupBy(*series, F.col("slice_dt_unixtime").alias("at"))
              .agg(*[F.sum(F.col(f"f_{m}") - F.col(f"o_{m}")).alias(f"sum_{m}") for m in names],
                   *[F.count(F.col(f"f_{m}") - F.col(f"o_{m}")).alias(f"n_{m}") for m in names]))
    issues = f.select(*series, F.col("forecast_dt_unixtime").alias("at")).distinct().withColumn("issue", F.lit(True))
    earlier = Window.partitionBy(*series).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = misses.unionByName(issues, allowMissingColumns=True).select(
        *series, F.col("at").alias("forecast_dt_unixtime"), "issue",
        *[F.sum(f"{part}_{m}").over(earlier).alias(f"{part}_{m}") for part in ("sum", "n") for m in names])
    f = f.join(known.where("issue").drop("issue"), [*series, "forecast_dt_unixtime"])

    def corrected(m: str) -> F.Column:
        value = F.col(f"f_{m}") - F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).otherwise(0.0)
        if m != "temp":
            value = F.when(value < 0, 0.0).otherwise(value)
        if m in ("humidity", "clouds"):
            value = F.when(value > 100, 100.0).otherwise(value)
        return value.alias(m)

    return f.select("station_id", "forecast_dt_unixtime", "slice_dt_unixtime", "lead_day", *[corrected(m) for m in names],
                    F.coalesce("n_temp", F.lit(0)).cast("long").alias("n_pairs"))
