"""Daily covariates: holidays, economic step series, lockdown periods, foot traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.parse import day_first_date, decimal_comma, utc_wall_clock
from tillcast.operators.joins import broadcast_if_small

SEVERITIES = ("hard", "partial")


def holiday_lines(holiday_sheet: DataFrame) -> DataFrame:
    """The data lines of the holiday export as ``(region_code, ds, flag)``, repeats kept.

    Line 1 is a title and the next non-blank line is the header; each later
    non-blank line, trimmed, is ``date,flag,region``.  The header position is
    a one-row aggregate, so the export is never ordered as a whole.
    """
    text = F.trim("line_text")
    header = (holiday_sheet.where((F.col("line_no") > 1) & (text != ""))
              .agg(F.min("line_no").alias("header_no")))
    # header is a global aggregate: exactly one row.
    body = (holiday_sheet.join(F.broadcast(header), F.col("line_no") > F.col("header_no"))
            .where(text != "")
            .select(F.split(text, ",").alias("p")))
    parsed = body.select(
        F.trim(F.element_at("p", 3)).alias("region_code"),
        F.try_to_date(F.trim(F.element_at("p", 1)), "yyyy-MM-dd").alias("ds"),
        F.trim(F.element_at("p", 2)).try_cast("int").alias("flag"))
    return parsed.where(F.col("ds").isNotNull() & F.col("region_code").isNotNull()
                        & (F.col("region_code") != ""))


def holiday_calendar(holiday_sheet: DataFrame) -> DataFrame:
    """Holiday flags ``(region_code, ds, holiday)``; a repeated pair keeps its largest flag.

    Days not listed are not holidays.
    """
    return (holiday_lines(holiday_sheet).groupBy("region_code", "ds")
            .agg(F.max(F.coalesce("flag", F.lit(0))).cast("int").alias("holiday")))


def latest_readings(econ_readings: DataFrame, divisor: float = 1.0) -> DataFrame:
    """One reading per indicator, region and report date: the latest published revision.

    ``value`` is the decimal-comma text read as a number and divided by ``divisor``.
    """
    r = econ_readings.select(
        "indicator", "region_code", day_first_date("reported_on").alias("reported"),
        (decimal_comma("value_text") / F.lit(float(divisor))).alias("value"), "published_at")
    order = F.struct(F.col("published_at"), F.coalesce(F.col("value"), F.lit(float("-inf"))))
    return (r.where(F.col("reported").isNotNull())
            .groupBy("indicator", "region_code", "reported")
            .agg(F.max_by("value", order).alias("value")))


def step_series(readings: DataFrame) -> DataFrame:
    """Daily step series from sparse readings, from the first to the last reading.

    Each reading holds until the day before the next one; there are no rows
    after the last reading.  The window is partitioned by series, and a
    series is a few hundred readings, so no partition grows with the data.
    """
    w = Window.partitionBy("indicator", "region_code").orderBy("reported")
    nxt = F.lead("reported").over(w)
    spans = readings.withColumn("until", F.coalesce(F.date_sub(nxt, 1), F.col("reported")))
    return spans.select("indicator", "region_code",
                        F.explode(F.sequence("reported", "until")).alias("ds"), "value")


def econ_step_series(econ_readings: DataFrame) -> DataFrame:
    """Daily series per indicator and region; values are fractions ('8,5' gives 0.085)."""
    return step_series(latest_readings(econ_readings, divisor=100.0))


def asof_indicator(days: DataFrame, econ_readings: DataFrame, indicator: str,
                   region_col: str | None, name: str) -> DataFrame:
    """Attach to each row the ``indicator`` reading with the latest date on or before ``ds``.

    National readings (region null) are used when ``region_col`` is None,
    otherwise the reading of the row's region.  Days after a series' last
    reading keep the last value: the lookup date is capped at it, so both
    joins are equi-joins on the series key against tables whose size is set
    by the readings, not by the data.
    """
    readings = latest_readings(econ_readings).where(F.col("indicator") == indicator)
    if region_col is None:
        readings = readings.where(F.col("region_code").isNull())
        keys = ["indicator"]
    else:
        readings = readings.where(F.col("region_code").isNotNull())
        readings = readings.withColumnRenamed("region_code", region_col)
        keys = ["indicator", region_col]
    daily = step_series(readings.withColumnRenamed(region_col or "region_code", "region_code"))
    if region_col is not None:
        daily = daily.withColumnRenamed("region_code", region_col)
    bounds = readings.groupBy(*keys).agg(F.min("reported").alias("_first"),
                                         F.max("reported").alias("_last"))
    lookup = daily.select(*keys, F.col("ds").alias("_lk"), F.col("value").alias(name))
    had_indicator = "indicator" in days.columns
    d = days if had_indicator else days.withColumn("indicator", F.lit(indicator))
    # One row per series (national: one; regional: one per region).
    d = d.join(F.broadcast(bounds), keys, "left")
    d = d.withColumn("_lk", F.when(F.col("ds") >= F.col("_first"),
                                   F.least(F.col("ds"), F.col("_last"))))
    out = d.join(lookup, [*keys, "_lk"], "left").drop("_lk", "_first", "_last")
    return out if had_indicator else out.drop("indicator")


def steps_known_at(econ_readings: DataFrame, indicator: str, origin: dt.date, last: dt.date, by_region: bool) -> DataFrame:
    """Daily values of ``indicator`` up to ``last`` as they were known at the start of ``origin``.

    Only readings published before that day count, each in its latest revision
    then; the last one holds on.  Columns are ``ds``, the indicator and, if
    ``by_region``, ``region_code``; otherwise the national readings are taken.
    """
    region = F.col("region_code")
    known = latest_readings(econ_readings.where(
        (F.col("indicator") == indicator) & (F.col("published_at") < F.lit(origin).cast("timestamp_ntz"))
        & (region.isNotNull() if by_region else region.isNull()))).where(F.col("reported") <= F.lit(last))
    # A series is a few readings a month, so no window grows with the data.
    following = F.lead("reported").over(Window.partitionBy("region_code").orderBy("reported"))
    known = known.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(last)))
    days = known.select("region_code", F.explode(F.sequence("reported", "until")).alias("ds"), F.col("value").alias(indicator))
    return days if by_region else days.drop("region_code")


def known_indicator(days: DataFrame, econ_readings: DataFrame, indicator: str, known_by: str) -> DataFrame:
    """Attach the national ``indicator`` as it was known at the start of each row's ``known_by`` day.

    That is the reading with the latest date on or before ``ds`` among those
    published by then, in its latest revision at that time.  All readings of
    one indicator (a few per month) travel as one array.
    """
    r = econ_readings.where((F.col("indicator") == indicator) & F.col("region_code").isNull()).select(
        day_first_date("reported_on").alias("reported"), "published_at", decimal_comma("value_text").alias("value"))
    # A global aggregate: exactly one row.
    readings = r.where(F.col("reported").isNotNull()).agg(
        F.collect_set(F.struct("reported", "published_at", "value")).alias("_readings"))
    moments = days.select("ds", known_by).distinct().join(F.broadcast(readings))
    known = F.filter("_readings", lambda x: (x["reported"] <= F.col("ds"))
                     & (x["published_at"] < F.col(known_by).cast("timestamp_ntz")))
    moments = moments.select("ds", known_by, F.array_max(known)["value"].alias(indicator))
    return days.join(moments, ["ds", known_by], "left")


def period_day_flags(lockdowns: DataFrame) -> DataFrame:
    """Lockdown periods expanded to days: ``(region_code, ds, hard, partial)``.

    Overlapping periods collapse to one row per region and day, so joining
    the result never multiplies rows.  Its size is the total length of the
    periods, independent of the revenue data.
    """
    days = lockdowns.select("region_code", "severity",
                            F.explode(F.sequence("starts_on", "ends_on")).alias("ds"))
    return (days.groupBy("region_code", "ds")
            .agg(F.max((F.col("severity") == "hard").cast("int")).alias("hard"),
                 F.max((F.col("severity") == "partial").cast("int")).alias("partial")))


def lockdown_flags(days: DataFrame, lockdowns: DataFrame, region_col: str = "region_code") -> DataFrame:
    """Add ``lockdown``, ``hard`` and ``partial`` 0/1 flags to rows keyed by ``ds`` and region.

    A period with a null region applies everywhere.
    """
    flags = period_day_flags(lockdowns)
    national = flags.where(F.col("region_code").isNull()).select(
        "ds", F.col("hard").alias("_nh"), F.col("partial").alias("_np"))
    regional = flags.where(F.col("region_code").isNotNull()).select(
        F.col("region_code").alias(region_col), "ds",
        F.col("hard").alias("_rh"), F.col("partial").alias("_rp"))
    d = days.join(national, "ds", "left").join(regional, [region_col, "ds"], "left")
    hard = F.greatest(F.coalesce("_nh", F.lit(0)), F.coalesce("_rh", F.lit(0))).cast("int")
    partial = F.greatest(F.coalesce("_np", F.lit(0)), F.coalesce("_rp", F.lit(0))).cast("int")
    return (d.withColumn("hard", hard).withColumn("partial", partial)
            .withColumn("lockdown", F.greatest("hard", "partial").cast("int"))
            .drop("_nh", "_np", "_rh", "_rp"))


def applicable_periods(shops: DataFrame, lockdowns: DataFrame) -> DataFrame:
    """Each shop with each period of its region and each period without a region.

    Regional periods meet their shops by region; only national ones, which
    apply to every shop, are paired with all of them.
    """
    s = shops.select("shop_id", "region_code")
    national = lockdowns.where(F.col("region_code").isNull()).drop("region_code")
    return (s.join(lockdowns, "region_code").select("shop_id", *national.columns)
            .unionByName(s.select("shop_id").crossJoin(broadcast_if_small(national))))


def period_revenue(daily: DataFrame, shops: DataFrame, lockdowns: DataFrame) -> DataFrame:
    """Revenue of each shop inside each lockdown period that applies to it.

    Revenue days are matched to period days by an equi-join on the day.
    """
    periods = lockdowns.select("period_id", "region_code", "severity", "starts_on", "ends_on")
    pairs = applicable_periods(shops, periods)
    pday = periods.select("period_id", F.explode(F.sequence("starts_on", "ends_on")).alias("ds"))
    sums = (daily.select("shop_id", "ds", "y").join(pday, "ds")
            .groupBy("shop_id", "period_id")
            .agg(F.count("*").alias("n_days"), F.sum("y").alias("revenue")))
    out = pairs.join(sums, ["shop_id", "period_id"], "left")
    n = F.coalesce("n_days", F.lit(0)).cast("long")
    return out.select("shop_id", "period_id", "severity", n.alias("n_days"),
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.when(n > 0, F.col("revenue") / n).alias("mean_daily"))


def foot_traffic_days(foot_traffic: DataFrame) -> DataFrame:
    """Daily pedestrian counts per counter, by the UTC date of each measurement.

    Exact copies count once; the count is null when a day has no non-null reading.
    """
    f = foot_traffic.dropDuplicates()
    day = F.to_date(utc_wall_clock("measured_at"))
    return (f.groupBy("counter_id", day.alias("ds"))
            .agg(F.sum("pedestrians_count").alias("pedestrians")))
