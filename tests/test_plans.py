"""Plan checks: relational jobs stay in the JVM, push filters and columns to the scan."""

import os

import pytest

from tillcast.operators.lines import unique_lines
from tillcast.operators.rules import different_rows
from tillcast.operators.vintages import FORECAST_MEASURES, slice_means
from tillcast.plans import revenue_jobs as rj
from tillcast.plans import weather_jobs as wj
from tillcast.sources.tables import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(rj.daily_revenue(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    cols = scan.split("[", 1)[1].split("]", 1)[0]
    names = sorted(c.split("#")[0] for c in cols.split(","))
    assert names == ["item_price", "line_id", "sale_date", "shop_id"]


def test_request_filter_reaches_the_scan(spark, data_root):
    plan = _plan(wj.future_daily_frame(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(granularity), EqualTo(granularity,daily16)" in plan


@pytest.mark.parametrize("without_copies", [lambda df: unique_lines(df, "shop_id"), different_rows], ids=["lines", "rows"])
def test_rows_are_dealt_out_before_copies_are_looked_for(spark, without_copies):
    rows = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "line_id long, shop_id long")
    found = without_copies(rows)
    assert "Aggregate" not in _plan(found).rpartition("Exchange")[2]
    assert sorted(r[:2] for r in found.collect()) == [(1, 7), (2, 7)]


def test_adaptive_execution_does_not_merge_partitions_of_forecast_slices(spark):
    forecasts = spark.createDataFrame([], SCHEMAS["weather_forecasts"])
    assert "REPARTITION_BY_NUM" in _plan(slice_means(forecasts, FORECAST_MEASURES))
