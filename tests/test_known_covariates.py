"""Corrected weather forecasts, covariates as known on one day, and repaired takings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillcast.operators.covariates import steps_known_at
from tillcast.operators.joins import enrich
from tillcast.operators.takings import repair_takings
from tillcast.operators.vintages import corrected_slices
from tillcast.sources.tables import SCHEMAS, Tables

DAY = 86400


def _slice(issue, at, temp):
    return (1, issue, "", at, "", temp, 0.0, 1000.0, 50.0, 50.0, 2.0, 90.0, 0.0, 0.0, 0.0)


def _reading(at, temp):
    return (1, at, "", temp, temp, 1000, 60, 5.0, 90, None, None, 99, 800, "Clear", "clear sky")


def test_a_forecast_is_corrected_by_errors_seen_before_its_issue(spark):
    forecasts = spark.createDataFrame(
        [_slice(0, 3600, 12.0), _slice(0, DAY, 15.0), _slice(DAY, DAY + 3600, 20.0), _slice(DAY, 3600, 0.0)], SCHEMAS["weather_forecasts"])
    readings = spark.createDataFrame([_reading(3600, 10.0), _reading(DAY, 5.0), _reading(DAY + 3600, 0.0)], SCHEMAS["weather_obs"])
    rows = {(r.forecast_dt_unixtime, r.slice_dt_unixtime): r for r in corrected_slices(forecasts, readings).collect()}
    assert len(rows) == 3, "a slice before its issue doesn't count"
    assert rows[0, 3600].temp == 12.0 and rows[0, 3600].n_pairs == 0
    assert rows[0, DAY].lead_day == 2 and rows[0, DAY].temp == 15.0
    later = rows[DAY, DAY + 3600]
    # Only the error of 2 degrees at the same day ahead was known; wind would fall to 5 and clouds exceed 98.
    assert (later.temp, later.n_pairs, later.wind_speed, later.humidity, later.clouds) == (18.0, 1, 5.0, 60.0, 99.0)


def test_correction_lowers_the_temperature_error(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    keys = ["station_id", "forecast_dt_unixtime", "slice_dt_unixtime"]
    raw = t.weather_forecasts.groupBy(*keys).agg(F.avg("temperature").alias("raw"))
    seen = t.weather_obs.groupBy("station_id", F.col("dt").alias("slice_dt_unixtime")).agg(F.avg("temp").alias("seen"))
    e = corrected_slices(t.weather_forecasts, t.weather_obs).join(raw, keys).join(seen, keys[::2]).agg(
        F.avg(F.abs(F.col("temp") - F.col("seen"))).alias("after"), F.avg(F.abs(F.col("raw") - F.col("seen"))).alias("before")).first()
    assert e.after < e.before


def test_readings_published_or_revised_later_are_not_known(spark):
    rows = [("unemployment", "NRW", "01/05/2022", "5,0", dt.datetime(2022, 5, 20)),
            ("unemployment", "NRW", "01/05/2022", "9,9", dt.datetime(2022, 6, 10)),
            ("unemployment", "NRW", "01/06/2022", "7,0", dt.datetime(2022, 6, 1)),
            ("unemployment", None, "01/05/2022", "1,0", dt.datetime(2022, 5, 1))]
    econ = spark.createDataFrame(rows, SCHEMAS["econ_readings"])
    got = steps_known_at(econ, "unemployment", dt.date(2022, 6, 1), dt.date(2022, 6, 3), by_region=True).collect()
    assert len(got) == 34 and {r.unemployment for r in got} == {5.0}


def test_enrich_joins_on_all_shared_columns(spark):
    left = spark.createDataFrame([(1, "a", 10), (1, "b", 20), (None, "a", 30)], "k int, r string, v int")
    right = spark.createDataFrame([(1, "a", 0.5), (None, "a", 0.7)], "k int, r string, w double")
    got = {(r.k, r.r): r.w for r in enrich(left, right).collect()}
    assert got == {(1, "a"): 0.5, (1, "b"): None, (None, "a"): None}
    with pytest.raises(ValueError):
        enrich(left, right.select("w"))


def test_lost_high_and_low_takings_are_replaced_by_the_usual_ones(spark):
    monday, at = dt.date(2022, 5, 2), dt.datetime(2022, 12, 1)
    cents = {0: 10000, 7: None, 14: 10200, 21: 99999, 28: 10100, 35: 100, 42: 10300, 1: 5}
    rows = [(7, monday + dt.timedelta(days=d), c, at) for d, c in cents.items()]
    # A later closing that lost its total leaves the earlier total in force; copies change nothing.
    rows += [(7, monday, None, at + dt.timedelta(days=1)), rows[0]]
    got = {(r.business_day - monday).days: r for r in repair_takings(spark.createDataFrame(rows, SCHEMAS["day_closings"])).collect()}
    assert {d: r.status for d, r in got.items()} == {0: "ok", 7: "lost", 14: "ok", 21: "high", 28: "ok", 35: "low", 42: "ok", 1: "ok"}
    assert got[7].total is None and got[7].y == got[7].usual == 101.0
    assert got[21].y == 101.0 and got[1].usual is None and got[1].y == 0.05
    assert repair_takings(spark.createDataFrame([], SCHEMAS["day_closings"])).count() == 0
