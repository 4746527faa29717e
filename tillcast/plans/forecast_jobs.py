"""Forecast jobs: the 16-day, 7-day and hourly forecasts and the request router.

Each distinct shop and origin among the valid requests has one fit, on the
shop's history before the origin, and every request for that shop and origin
is joined back to the result.  A shop's history is shipped once for many of
its origins.  Only weather forecast vintages issued before the
origin feed the horizon.  Results
are written to tables under the shared folder, which also cuts the lineage
of the expensive fitting stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import grouped, presets
from tillcast.models.trend import TrendSpec
from tillcast.operators import evaluate as ev
from tillcast.operators import horizon as hz
from tillcast.operators.covariates import holiday_calendar, known_indicator
from tillcast.operators.features import (add_daily_covariates, daily_features_from, hourly_features_from,
                                         noon_weather)
from tillcast.operators.requests import origin_check
from tillcast.operators.revenue import (daily_from_cube, daily_revenue, hourly_from_cube,
                                       hourly_revenue, in_bounds, revenue_cube)
from tillcast.session import code_version, run_location, stable_location
from tillcast.sources.cache import complete_parts
from tillcast.sources.files import write_table
from tillcast.sources.tables import Tables

FORECAST_COLUMNS = ["request_id", "shop_id", "origin", "ds", "lead", "yhat_lower", "yhat",
                    "yhat_upper", "y_true", "error", "abs_error", "error_pct"]


class Inputs:
    """The raw tables of one source folder and the derived tables the forecasts share.

    ``prepare`` writes the revenue (one pass over the till lines) and the
    request checks once; every later use of daily or hourly revenue, the
    feature tables and the checks reads those small tables instead of the
    lines.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.t = Tables(spark, source_dir)
        self.spark = spark
        self._checked: DataFrame | None = None
        self._cube: DataFrame | None = None
        self._daily: DataFrame | None = None

    def prepare(self, where: str, hourly: bool = False) -> "Inputs":
        """Write the revenue the job needs, then the request checks, once.

        A daily-only job writes the daily revenue table; a job that also needs
        hourly revenue writes the revenue cube, from which both follow.
        """
        if hourly:
            self._cube = write_table(revenue_cube(self.t.till_lines), f"{where}/revenue_cube")
            self._daily = daily_from_cube(self._cube)
        else:
            self._daily = write_table(daily_revenue(self.t.till_lines), f"{where}/daily_revenue")
        self.keep_checks(where)
        return self

    def checked(self) -> DataFrame:
        """Every request with ``valid`` and ``reason``."""
        if self._checked is not None:
            return self._checked
        t = self.t
        days = None if self._daily is None else self._daily.select("shop_id", "ds")
        return origin_check(t.forecast_requests, t.shops, t.till_lines, days=days)

    def keep_checks(self, where: str) -> DataFrame:
        """Write the request checks under ``where`` and serve them from there from now on."""
        self._checked = write_table(self.checked(), f"{where}/checked")
        return self._checked

    def valid(self, granularity: str) -> DataFrame:
        c = self.checked().where(F.col("valid") & (F.col("granularity") == granularity))
        return c.select("request_id", "shop_id", "origin")

    def daily(self) -> DataFrame:
        if self._daily is not None:
            return self._daily.select("shop_id", "ds", "y")
        return daily_revenue(self.t.till_lines).select("shop_id", "ds", "y")

    def hourly(self) -> DataFrame:
        if self._cube is not None:
            return hourly_from_cube(self._cube).select("shop_id", "ds", "y")
        return hourly_revenue(self.t.till_lines).select("shop_id", "ds", "y")

    def features(self, lo: float | None = 60.0, hi: float | None = 2300.0) -> DataFrame:
        """Daily feature rows with revenue within ``lo``..``hi``; without bounds, of every day with lines."""
        t = self.t
        return daily_features_from(self.daily(), t.shops, t.weather_obs, t.holiday_sheet,
                                   t.econ_readings, t.lockdowns, lo, hi)

    def hourly_features(self) -> DataFrame:
        t = self.t
        return hourly_features_from(self.hourly(), t.shops, t.weather_obs)

    def daily_horizon(self, requests: DataFrame, horizon: int) -> DataFrame:
        """Horizon days with forecast weather (never observed) and calendar covariates."""
        t = self.t
        f = hz.daily_frame(requests, t.shops, t.weather_forecasts, horizon)
        f = add_daily_covariates(f, t.shops, t.holiday_sheet, t.econ_readings, t.lockdowns)
        return f.withColumn("holiday", F.coalesce("holiday", F.lit(0)).cast("double"))


# Forecasts are fitted once per shop and origin: requests that ask for the
# same shop and origin share one fit, and are joined back to it afterwards.
FIT_KEYS = ("shop_id", "origin")


def history_rows(origins: DataFrame, series: DataFrame, cols: list[str],
                 before: F.Column | None = None, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Training rows of each group: the shop's series strictly before the origin.

    ``before`` may replace the default ``ds < origin`` test; it sees the
    origin as ``_origin``.
    """
    r = origins.select(*keys, F.col("shop_id").alias("_shop"),
                       F.col("origin").alias("_origin")).distinct()
    s = series.select(F.col("shop_id").alias("_s_shop"), "ds", "y", *cols)
    cond = (F.col("_shop") == F.col("_s_shop")) & (
        (F.col("ds") < F.col("_origin")) if before is None else before)
    return (r.join(s, cond).select(*keys, "ds", "y", F.lit(False).alias("_future"),
                                   F.lit(None).cast("int").alias("lead"), *cols))


def horizon_rows(horizon: DataFrame, cols: list[str], keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Horizon rows of each group, with regressor values as doubles and no ``y``."""
    return horizon.select(*keys, "ds", F.lit(None).cast("double").alias("y"),
                          F.lit(True).alias("_future"), "lead",
                          *[F.col(c).cast("double").alias(c) for c in cols])


def fit_origins(requests: DataFrame) -> DataFrame:
    """The distinct shop and origin pairs to fit."""
    return requests.select(*FIT_KEYS).distinct()


def finish(fc: DataFrame, requests: DataFrame, actuals: DataFrame, clip: float | None,
           fill_actual: float | None = None) -> DataFrame:
    """Join each request to its shop-and-origin forecast, attach ``y_true``, clip, then score."""
    f = requests.select("request_id", *FIT_KEYS).join(fc, list(FIT_KEYS))
    f = f.join(actuals.select("shop_id", "ds", F.col("y").alias("y_true")), ["shop_id", "ds"], "left")
    if fill_actual is not None:
        f = f.withColumn("y_true", F.coalesce("y_true", F.lit(fill_actual)))
    if clip is not None:
        f = ev.clip_forecast(f, clip)
    return ev.error_columns(f).select(*FORECAST_COLUMNS, *[c for c in fc.columns if c == "trend"])


def daily16_forecasts(inp: Inputs, requests: DataFrame, horizon: int = 16) -> DataFrame:
    """16-day forecasts of the given requests (``request_id``, ``shop_id``, ``origin``) by the flagship model.

    It learns from every day with lines, and no forecast is below 0.
    """
    return _daily_forecasts(inp, requests, inp.features(None, None), presets.DAILY16, horizon, 0.0)


def tuned_forecasts(inp: Inputs, requests: DataFrame, horizon: int = 16) -> DataFrame:
    """The same horizons by the tuned daily model, from the daily feature table."""
    return _daily_forecasts(inp, requests, inp.features(), presets.DAILY_TUNED, horizon, None)


def _daily_forecasts(inp: Inputs, requests: DataFrame, features: DataFrame, spec: TrendSpec, horizon: int,
                     clip: float | None) -> DataFrame:
    regs = spec.regressor_names
    origins = fit_origins(requests)
    fut = horizon_rows(inp.daily_horizon(origins, horizon), regs, keys=FIT_KEYS)
    fc = grouped.forecast_origins(features, fut, list(FIT_KEYS), spec)
    return finish(fc, requests, inp.daily(), clip)


def baseline_forecasts(inp: Inputs, requests: DataFrame, horizon: int = 7) -> DataFrame:
    """Default-model forecasts without regressors, trained on every day with lines."""
    origins = fit_origins(requests)
    fut = horizon_rows(hz.future_days(origins, horizon), [], keys=FIT_KEYS)
    fc = grouped.forecast_origins(inp.daily(), fut, list(FIT_KEYS), presets.BASELINE)
    return finish(fc, requests, inp.daily(), None)


def too_few_days(inp: Inputs, requests: DataFrame, least: int = 2) -> DataFrame:
    """Requests with fewer training days than a fit takes, and how many they have."""
    first = inp.daily().groupBy("shop_id").agg(F.slice(F.array_sort(F.collect_list("ds")), 1, least).alias("_first"))
    before = F.size(F.filter(F.coalesce("_first", F.array().cast("array<date>")), lambda d: d < F.col("origin")))
    return (requests.join(first, "shop_id", "left").select("request_id", *FIT_KEYS, before.cast("long").alias("n_train"))
            .where(F.col("n_train") < least))


def hourly_forecasts(inp: Inputs, requests: DataFrame, spec: TrendSpec = presets.HOURLY,
                     cap: float | None = None) -> DataFrame:
    """Hours 12-22 of the origin day from hourly history and the previous morning's run.

    A saturating ``spec`` grows towards ``cap``; its trend is a column of the result.
    """
    t = inp.t
    regs = spec.regressor_names
    origins = fit_origins(requests)
    series = inp.hourly_features().where(F.hour("ds").between(12, 23) & (F.col("y") <= 500.0))
    fut = horizon_rows(hz.hourly_frame(origins, t.shops, t.weather_forecasts), regs, keys=FIT_KEYS)
    fc = grouped.forecast_origins(series, fut, list(FIT_KEYS), spec, cap, trend=cap is not None)
    return finish(fc, requests, inp.hourly(), 0.0, fill_actual=0.0)


def _write_rejected(inp: Inputs, where: str, granularity: str | None) -> None:
    c = inp.prepare(where, hourly=granularity == "hourly").checked().where(~F.col("valid"))
    if granularity:
        c = c.where(F.col("granularity") == granularity)
    c.write.mode("overwrite").parquet(f"{where}/rejected")


def forecast_daily_16d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: each daily16 request's next 16 days, with weather known at the origin.

    Every request gets the model fitted on its shop's history before its
    origin; requests for the same shop and origin share that one fit.
    Rejected requests, and those with too few training days for a forecast,
    are listed next to the written forecasts.
    """
    inp = Inputs(spark, source_dir)
    where = run_location(spark, "forecast_daily_16d")
    _write_rejected(inp, where, "daily16")
    too_few_days(inp, inp.valid("daily16")).write.parquet(f"{where}/too_few_days")
    return write_table(daily16_forecasts(inp, inp.valid("daily16")), f"{where}/forecasts")


def forecast_baseline_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline: each daily7 request's next 7 days from the default model, no regressors."""
    inp = Inputs(spark, source_dir)
    where = run_location(spark, "forecast_baseline_7d")
    _write_rejected(inp, where, "daily7")
    return write_table(baseline_forecasts(inp, inp.valid("daily7")), f"{where}/forecasts")


def forecast_hourly_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hourly request's hours 12-22 of the origin day."""
    inp = Inputs(spark, source_dir)
    where = run_location(spark, "forecast_hourly_day")
    _write_rejected(inp, where, "hourly")
    return write_table(hourly_forecasts(inp, inp.valid("hourly")), f"{where}/forecasts")


def forecast_hourly_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hourly request's hours 12-22 of the origin day, with growth that saturates between 0 and 500."""
    inp = Inputs(spark, source_dir)
    where = run_location(spark, "forecast_hourly_logistic")
    _write_rejected(inp, where, "hourly")
    fc = hourly_forecasts(inp, inp.valid("hourly"), presets.HOURLY_SATURATING, presets.HOURLY_CAP)
    return write_table(fc.select("request_id", "shop_id", "ds", "lead", "trend", "yhat_lower", "yhat", "yhat_upper",
                                 "y_true", "error"), f"{where}/forecasts")


def closing_revenue(day_closings: DataFrame) -> DataFrame:
    """Revenue per shop and day by the day's last closing that has a total; ties go to the larger total."""
    last = F.max_by("total_cents", F.struct("printed_at", "total_cents"))
    return (day_closings.where(F.col("total_cents").isNotNull()).groupBy("shop_id", F.col("business_day").alias("ds"))
            .agg((last / 100.0).alias("y")))


def future_forecasts(closings: DataFrame, t: Tables, horizon: int = 16, lo: float = 60.0, hi: float = 2300.0,
                     clip: float = 200.0) -> DataFrame:
    """Forecast the days after each shop's last closing, from what was known on the morning after it.

    ``closings`` has ``shop_id``, ``ds`` and ``y``.  No actual revenue is needed
    on the days ahead.  A shop with fewer than two days within ``lo``..``hi``
    keeps its rows, without a forecast.
    """
    spec, keys = presets.DAILY16, list(FIT_KEYS)
    shops = t.shops.select("shop_id", "station_id", "region_code").dropDuplicates(["shop_id"])
    counts = closings.groupBy("shop_id").agg(
        F.date_add(F.max("ds"), 1).alias("origin"), F.count_if(F.col("y").between(lo, hi)).alias("n_train"))
    origins = counts.join(shops.select("shop_id"), "shop_id")
    days = in_bounds(closings, lo, hi).join(origins.select(*keys), "shop_id").join(shops, "shop_id")
    days = days.join(noon_weather(t.weather_obs), ["station_id", "ds"], "left").withColumn("_future", F.lit(False))
    ahead = hz.daily_frame(origins.select(*keys), t.shops, t.weather_forecasts, horizon)
    ahead = ahead.join(shops.select("shop_id", "region_code"), "shop_id").withColumn("_future", F.lit(True))
    rows = days.unionByName(ahead, allowMissingColumns=True)
    rows = rows.join(holiday_calendar(t.holiday_sheet), ["region_code", "ds"], "left")
    rows = rows.withColumn("holiday", F.coalesce("holiday", F.lit(0)))
    rows = known_indicator(rows, t.econ_readings, "inflation_rate", "origin")
    # A gap counts as 0 in the history; ahead it stays null and takes the training mean.
    regs = [F.when(F.col("_future"), F.col(c)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("double").alias(c)
            for c in spec.regressor_names]
    fc = grouped.forecast(rows.select(*keys, "ds", "y", "_future", "lead", *regs), keys, spec)
    found = ahead.select("shop_id", "ds", F.col("vintage_found").alias("weather_found"))
    out = ev.clip_forecast(fc.join(found, ["shop_id", "ds"]).join(counts.drop("origin"), "shop_id"), clip)
    return out.select("shop_id", "origin", "ds", "lead", "n_train", "weather_found", "yhat_lower", "yhat", "yhat_upper")


def forecast_next_16d(spark: SparkSession, source_dir: str) -> DataFrame:
    """The real future: each shop's revenue for the 16 days after its last closing.

    Shops with too few training days are listed next to the written forecasts.
    """
    t, where = Tables(spark, source_dir), run_location(spark, "forecast_next_16d")
    closings = write_table(closing_revenue(t.day_closings), f"{where}/closings")
    out = write_table(future_forecasts(closings, t), f"{where}/forecasts")
    out.where(F.col("n_train") < 2).select("shop_id", "n_train").distinct().write.parquet(f"{where}/too_few_days")
    return out


SERVE_COLUMNS = ["request_id", "granularity", "ds", "lead", "yhat_lower", "yhat", "yhat_upper",
                 "y_true", "error"]


def serve_requests(spark: SparkSession, source_dir: str, where: str) -> DataFrame:
    """Route every valid, unanswered request to its forecast and append to one result table.

    Rejected requests are listed with their reason.  Requests already in the
    result table at ``where`` are skipped, so a rerun after a stop finishes
    the rest without answering anything twice.  Each run writes a part of the
    table, which counts only once it is complete.
    """
    inp, run = Inputs(spark, source_dir), uuid.uuid4().hex
    inp.prepare(f"{where}/run-{run}", hourly=True)
    inp.checked().where(~F.col("valid")).write.mode("overwrite").parquet(f"{where}/rejected")
    valid = inp.checked().where("valid").select("request_id", "shop_id", "origin", "granularity")
    done = complete_parts(spark, f"{where}/answers")
    if done:
        valid = valid.join(spark.read.parquet(*done).select("request_id").distinct(), "request_id", "left_anti")
    parts = [
        (daily16_forecasts(inp, valid.where(F.col("granularity") == "daily16")), "daily16"),
        (baseline_forecasts(inp, valid.where(F.col("granularity") == "daily7")), "daily7"),
        (hourly_forecasts(inp, valid.where(F.col("granularity") == "hourly")), "hourly"),
    ]
    out = None
    for df, g in parts:
        df = df.select("request_id", F.lit(g).alias("granularity"),
                       F.col("ds").cast("timestamp_ntz").alias("ds"), "lead", "yhat_lower", "yhat",
                       "yhat_upper", "y_true", "error")
        out = df if out is None else out.unionByName(df)
    out.write.parquet(f"{where}/answers/{run}")
    return spark.read.parquet(*done, f"{where}/answers/{run}").select(*SERVE_COLUMNS)


def serve_forecast_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry point: validate, route and answer all forecast requests into one table.

    The result table lives at a location fixed by the source folder and the
    code version, so a rerun (after a stop, or with more requests) answers
    only what is still open.
    """
    return serve_requests(spark, source_dir, stable_location(
        spark, "serve_forecast_requests", source_dir, code_version()))


def serve_forecast_requests_fresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The router answering every request again into a new result table."""
    return serve_requests(spark, source_dir, run_location(spark, "serve_forecast_requests"))


def forecast_interval_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of actual days inside the 80% interval of the 16-day forecast, per shop and lead.

    Also the number of scored days and the mean interval width, so a too
    narrow or too wide interval shows per lead.
    """
    where = run_location(spark, "forecast_interval_coverage")
    inp = Inputs(spark, source_dir).prepare(where)
    fc = write_table(daily16_forecasts(inp, inp.valid("daily16")), f"{where}/forecasts")
    scored = fc.where(F.col("y_true").isNotNull() & F.col("yhat").isNotNull())
    inside = ((F.col("yhat_lower") <= F.col("y_true")) & (F.col("y_true") <= F.col("yhat_upper")))
    return scored.groupBy("shop_id", "lead").agg(
        F.count("*").alias("n"), F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"))
