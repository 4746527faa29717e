"""Small hand-built cases for the operators, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.functions.numeric import clip_lower, round_half_even
from tillcast.functions.parse import day_first_date, decimal_comma, sale_hour, utc_wall_clock, wall_clock
from tillcast.operators import covariates as cov
from tillcast.operators import evaluate as ev
from tillcast.operators import features as fx
from tillcast.operators import weather as wx
from tillcast.operators.requests import origin_check
from tillcast.operators.revenue import daily_revenue, in_bounds
from tillcast.sources.tables import SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["till_lines"])


def _line(line_id, shop, date, time="12:00:00", price=100, year=2022):
    return (line_id, shop, "CUP", date, time, price, "cash", year, dt.datetime(2023, 1, 1))


def test_revenue_sums_cents_across_files_and_counts_copies_once(spark):
    a = _lines(spark, [_line(1, 7, "2022-05-01", price=250)])
    b = _lines(spark, [_line(2, 7, "01.05.2022", price=350), _line(2, 7, "01.05.2022", price=350)])
    out = daily_revenue(a.unionByName(b)).collect()
    assert len(out) == 1 and out[0].y == 6.0 and out[0].n_lines == 2


def test_null_price_counts_zero_and_refunds_subtract(spark):
    rows = [_line(1, 7, "2022-05-01", price=None), _line(2, 7, "2022-05-01", price=-120),
            _line(3, 7, "2022-05-01", price=500)]
    out = daily_revenue(_lines(spark, rows)).collect()[0]
    assert out.y == 3.8 and out.n_lines == 3


def test_hour_is_text_before_first_colon(spark):
    df = spark.createDataFrame([("9:05:00",), ("13:59:59",), ("25:00:00",), ("x",)], "t string")
    assert [r.h for r in df.select(sale_hour("t").alias("h")).collect()] == [9, 13, None, None]


def test_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in (59.99, 60.0, 2300.0, 2300.01)], "y double")
    assert sorted(r.y for r in in_bounds(df, 60, 2300).collect()) == [60.0, 2300.0]


def _obs(spark, rows):
    full = []
    for station, dtv, iso, temp, rain in rows:
        full.append((station, dtv, iso, temp, temp, 1000, 50, 2.0, 90, rain, None, 10, 800,
                     "Clear", "clear sky"))
    return spark.createDataFrame(full, SCHEMAS["weather_obs"])


def test_noon_snapshot_keeps_exactly_noon_and_first_reading(spark):
    obs = _obs(spark, [(1, 100, "2022-08-01 11:00:00 +0200 UTC", 20.0, None),
                       (1, 200, "2022-08-01 12:00:00 +0200 UTC", 21.0, None),
                       (1, 300, "2022-08-01 12:00:00 +0200 UTC", 19.0, None),
                       (1, 400, "2022-08-01 12:30:00 +0200 UTC", 22.0, None)])
    out = wx.noon_snapshot(obs).collect()
    assert len(out) == 1 and out[0].temp == 21.0 and out[0].ds == dt.date(2022, 8, 1)


def test_daily_rain_stats_example(spark):
    obs = _obs(spark, [(1, 1, "2022-08-01 07:00:00 +0200 UTC", 20.0, 1.0),
                       (1, 2, "2022-08-01 12:00:00 +0200 UTC", 20.0, 2.0),
                       (1, 3, "2022-08-01 13:00:00 +0200 UTC", 20.0, None),
                       (1, 4, "2022-08-01 22:00:00 +0200 UTC", 20.0, 3.0)])
    r = wx.daily_rain_stats(obs).collect()[0]
    assert (r.rain_sum, r.noon_rain, r.rain_mean, r.rain_median) == (5.0, 2.0, 2.5, 2.5)


def test_step_series_holds_until_next_reading_and_stops_at_last(spark):
    ts = dt.datetime(2016, 1, 1)
    econ = spark.createDataFrame([
        ("unemployment", "BER", "01/01/2016", "1,0", ts),
        ("unemployment", "BER", "03/01/2016", None, ts),
        ("unemployment", "BER", "05/01/2016", "3,0", ts),
        ("unemployment", "BER", "05/01/2016", "9,0", ts - dt.timedelta(days=1)),
    ], SCHEMAS["econ_readings"])
    out = sorted((r.ds, r.value) for r in cov.econ_step_series(econ).collect())
    assert [v for _, v in out] == [0.01, 0.01, None, None, 0.03]
    assert out[-1][0] == dt.date(2016, 1, 5)


def test_lockdown_flags_include_both_ends(spark):
    periods = spark.createDataFrame([(1, None, "hard", dt.date(2020, 3, 22), dt.date(2020, 5, 3)),
                                     (2, None, "partial", dt.date(2020, 4, 1), dt.date(2020, 4, 30))],
                                    SCHEMAS["lockdowns"])
    days = spark.createDataFrame([(1, dt.date(2020, 3, 21), "BER"), (1, dt.date(2020, 3, 22), "BER"),
                                  (1, dt.date(2020, 5, 3), "BER"), (1, dt.date(2020, 5, 4), "BER"),
                                  (1, dt.date(2020, 4, 10), "BER")],
                                 "shop_id long, ds date, region_code string")
    out = {r.ds: (r.lockdown, r.hard, r.partial) for r in cov.lockdown_flags(days, periods).collect()}
    assert out[dt.date(2020, 3, 21)] == (0, 0, 0)
    assert out[dt.date(2020, 3, 22)] == (1, 1, 0)
    assert out[dt.date(2020, 5, 3)] == (1, 1, 0)
    assert out[dt.date(2020, 5, 4)] == (0, 0, 0)
    assert out[dt.date(2020, 4, 10)] == (1, 1, 1)
    assert len(out) == 5


def test_holiday_export_past_title_with_repeats_and_blanks(spark):
    sheet = spark.createDataFrame([(1, "Holidays"), (2, ""), (3, "ds,Holiday,region"),
                                   (4, "2022-01-01,1,BER "), (5, "2022-01-01,1,BER"), (6, "   "),
                                   (7, "2022-01-02,0,BER"), (8, "2022-01-02,1,BER")],
                                  SCHEMAS["holiday_sheet"])
    out = sorted((r.ds, r.holiday) for r in cov.holiday_calendar(sheet).collect())
    assert out == [(dt.date(2022, 1, 1), 1), (dt.date(2022, 1, 2), 1)]


def test_text_parsers(spark):
    df = spark.createDataFrame([("8,5", "01/02/2016", "2022-08-01 12:00:00 +0200 UTC",
                                 "2021-06-01T00:30:00+02:00")], "v string, d string, w string, f string")
    r = df.select((decimal_comma("v") / 100).alias("v"), day_first_date("d").alias("d"),
                  wall_clock("w").alias("wall"), utc_wall_clock("w").alias("utc"),
                  F.to_date(utc_wall_clock("f")).alias("fday")).collect()[0]
    assert r.v == pytest.approx(0.085) and r.d == dt.date(2016, 2, 1)
    assert r.wall == dt.datetime(2022, 8, 1, 12) and r.utc == dt.datetime(2022, 8, 1, 10)
    assert r.fday == dt.date(2021, 5, 31)


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),)], "ds date")
    r = df.select(F.year("ds").alias("y"), cal.season(F.col("ds")).alias("s"),
                  cal.month_name(F.col("ds")).alias("m"), cal.iso_week(F.col("ds")).alias("w"),
                  cal.weekday_name(F.col("ds")).alias("d")).collect()[0]
    assert tuple(r) == (2022, "Winter", "January", 52, "Saturday")


def test_half_even_rounding_of_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()] == [0.12, 1.01, 2.68]


def test_right_closed_bins_and_one_hot(spark):
    df = spark.createDataFrame([(-10.0,), (10.0,), (10.01,), (41.0,), (None,)], "temp double")
    b = fx.one_hot_bins(df.withColumn("temp_bin", fx.bin_column("temp")), "temp", "temp_bin")
    rows = b.collect()
    assert [r.temp_bin for r in rows] == [None, "(0, 10]", "(10, 15]", None, None]
    assert rows[1].b_0_10 == 1 and rows[2].b_10_15 == 1 and sum(rows[0][2:]) == 0


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(150.0,), (None,), (250.0,)], "y double")
    assert [r.c for r in df.select(clip_lower("y", 200).alias("c")).collect()] == [200.0, None, 250.0]


def test_error_pct_is_null_for_zero_actual(spark):
    df = spark.createDataFrame([(10.0, 0.0)], "yhat double, y_true double")
    r = ev.error_columns(df).collect()[0]
    assert r.error == 10.0 and r.error_pct is None


def test_origin_without_revenue_is_rejected(spark):
    req = spark.createDataFrame([(1, 7, dt.date(2022, 5, 1), "daily16", dt.datetime(2022, 4, 30)),
                                 (2, 7, dt.date(2022, 5, 2), "daily16", dt.datetime(2022, 4, 30)),
                                 (3, 8, dt.date(2022, 5, 1), "hourly", dt.datetime(2022, 4, 30))],
                                SCHEMAS["forecast_requests"])
    shops = spark.createDataFrame([(7, "a", "BER", 1, None, "kiosk", dt.date(2016, 1, 1), None, False)],
                                  SCHEMAS["shops"])
    lines = _lines(spark, [_line(1, 7, "2022-05-01", price=None), _line(2, 8, "2022-05-01")])
    out = {r.request_id: (r.valid, r.reason) for r in origin_check(req, shops, lines).collect()}
    assert out == {1: (True, None), 2: (False, "closed_origin"), 3: (False, "unknown_shop")}


# Invented forecasts and actuals (lower, yhat, upper, actual), with errors that are easy to add up by hand.
SAMPLE = [(80.0, 100.0, 130.0, 110.0), (90.0, 120.0, 150.0, 100.0), (100.0, 130.0, 160.0, 200.0), (50.0, 80.0, 110.0, 80.0),
          (60.0, 90.0, 120.0, 75.0), (40.0, 70.0, 100.0, 50.0), (100.0, 150.0, 200.0, 125.0)]


def _sample(spark):
    rows = [Row(request_id=1, lead=i, ds=dt.date(2021, 5, i), yhat_lower=lo, yhat=y, yhat_upper=hi, y_true=a)
            for i, (lo, y, hi, a) in enumerate(SAMPLE, 1)]
    return spark.createDataFrame(rows)


def test_accuracy_of_hand_checked_sample(spark):
    r = ev.accuracy(_sample(spark), ["request_id"]).collect()[0]
    assert r.n == 7 and r.mae == pytest.approx(160 / 7)
    assert r.rmse == pytest.approx(math.sqrt(950)) and r.mape == pytest.approx((1 / 11 + 1.35) / 7)
    assert r.coverage == pytest.approx(6 / 7)


def test_running_errors_of_hand_checked_sample(spark):
    r = sorted(ev.running_errors(_sample(spark)).collect(), key=lambda x: x.lead)
    assert [x.running_mae for x in r[:3]] == pytest.approx([10, 15, 100 / 3])


def test_horizon_with_closed_day_scores_by_date(spark):
    rows = [Row(request_id=1, lead=1, ds=dt.date(2022, 1, 1), yhat_lower=0.0, yhat=10.0, yhat_upper=20.0,
                y_true=12.0),
            Row(request_id=1, lead=2, ds=dt.date(2022, 1, 2), yhat_lower=0.0, yhat=10.0, yhat_upper=20.0,
                y_true=None),
            Row(request_id=1, lead=3, ds=dt.date(2022, 1, 3), yhat_lower=0.0, yhat=10.0, yhat_upper=20.0,
                y_true=14.0)]
    df = spark.createDataFrame(rows, "request_id long, lead int, ds date, yhat_lower double, "
                                     "yhat double, yhat_upper double, y_true double")
    r = ev.accuracy(df, ["request_id"]).collect()[0]
    assert r.n == 2 and math.isclose(r.mae, 3.0)


def test_tables_of_other_layouts_conform_to_a_schema(spark):
    from pyspark.sql import types as T

    from tillcast.operators.clean import conform
    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("_2nd", T.DoubleType()),
                           T.StructField("paid_by", T.StringType()), T.StructField("day", T.DateType())])
    df = spark.createDataFrame([("7", "x", "1,5", 3), ("8.x", None, "2.5", 4)], ["\ufeff Line_ID ", "PAID by", "2nd", "more"])
    found = conform(df, schema)
    assert found.schema == schema
    assert [tuple(r) for r in found.collect()] == [(7, None, "x", None), (None, 2.5, None, None)]
    with pytest.raises(ValueError, match="same name"):
        conform(df.select(df.columns[1], F.lit(1).alias("paid_by")), schema)


def test_rules_split_a_table_and_count_what_they_reject(spark, tmp_path):
    from tillcast.operators.rules import Rule, clean_records
    nan = float("nan")
    rows = [(1, 5.0), (1, 5.0), (1, 5.0), (2, nan), (2, None), (3, 99.0), (None, 99.0), (None, None), (4, 10.0), (4, -0.1)]
    df = spark.createDataFrame(rows, "a long, b double").repartition(3)
    counts = clean_records(df, [Rule("b"), Rule("b", 0, 10), Rule("a")], str(tmp_path / "t"))
    assert counts == {"repeat": 3, "null:b": 2, "range:b": 3, "null:a": 0, "clean": 2}
    written = spark.read.parquet(str(tmp_path / "t"))
    assert sorted((r.a, r.b) for r in written.where("rule = 'clean'").collect()) == [(1, 5.0), (4, 10.0)]
    assert {(r.rule, r.a, r.n_rows) for r in written.where("rule = 'repeat'").collect()} == {("repeat", 1, 2), ("repeat", 2, 1)}
    assert sum(clean_records(df.limit(0), [Rule("b")], str(tmp_path / "none")).values()) == 0


def test_smoothed_horizon_metrics_against_row_level_window(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    rows = []
    for r in range(32):
        for lead in range(1, 17):
            y = float(rng.integers(50, 150))
            yh = y + float(rng.normal(0, 10 + lead))
            rows.append(Row(request_id=r, lead=lead, yhat_lower=yh - 15, yhat=yh, yhat_upper=yh + 15, y_true=y))
    df = spark.createDataFrame(rows)
    # 512 rows: a window of 0.125 holds exactly the rows of two whole leads.
    got = {r.lead: r for r in ev.smoothed_horizon_metrics(df, rolling_window=0.125).collect()}
    errs = sorted(((x.lead, abs(x.yhat - x.y_true)) for x in rows), key=lambda t: t[0])
    w = int(0.125 * len(errs))
    for lead in range(1, 17):
        last = max(i for i, (ld, _) in enumerate(errs) if ld == lead)
        if last + 1 < w:
            assert lead not in got
            continue
        want = np.mean([e for _, e in errs[last + 1 - w:last + 1]])
        assert got[lead].mae == pytest.approx(want, rel=1e-9)
    pooled = ev.smoothed_horizon_metrics(df, rolling_window=1.0).collect()
    assert len(pooled) == 1 and pooled[0].lead == 16
    assert pooled[0].mae == pytest.approx(np.mean([e for _, e in errs]))


def test_generic_feature_helpers(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2022, 8, 1, 7), 1.0, 800), (1, dt.datetime(2022, 8, 1, 12), 2.0, 500),
        (1, dt.datetime(2022, 8, 1, 13), None, None), (1, dt.datetime(2022, 8, 1, 22), 3.0, 800)],
        "k long, ds timestamp_ntz, rain double, code long")
    day = fx.filter_hours(df, 8, 22)
    assert day.count() == 3
    t = fx.daily_transform(day, "rain", ["k"], ("sum", "mean")).collect()
    assert {r.rain_sum for r in t} == {5.0} and {r.rain_mean for r in t} == {5.0 / 3}
    t2 = fx.daily_transform(day, "rain", ["k"], ("mean", "median"), zero_fill=False).collect()
    assert {r.rain_mean for r in t2} == {2.5} and {r.rain_median for r in t2} == {2.5}
    oh = fx.one_hot(df, "code", [500, 800]).collect()
    assert [(r.code_500, r.code_800) for r in oh] == [(0, 1), (1, 0), (0, 0), (0, 1)]
