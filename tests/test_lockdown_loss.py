"""Revenue lost to lockdowns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillcast.models.counterfactual import expected_in_periods
from tillcast.models.trend import TrendSpec
from tillcast.plans.revenue_jobs import LOCKDOWN_TAKINGS_SQL, lockdown_revenue_loss, lost_revenue
from tillcast.sources.tables import SCHEMAS, Tables

PERIOD = "shop_id long, period_id long, severity string, starts_on date, ends_on date"


def test_a_summer_without_lockdown_is_expected_to_bring_what_it_brought(spark, data_root):
    summer = [(1, None, "hard", dt.date(2019, 7, 1), dt.date(2019, 9, 30))]
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    e = lost_revenue(t, spark.createDataFrame(summer, SCHEMAS["lockdowns"])).agg(F.sum("expected").alias("e"), F.sum("revenue").alias("r")).first()
    assert e.e == pytest.approx(e.r, rel=0.2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_takings_in_lockdowns_equal_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    out = lockdown_revenue_loss(spark, source)
    assert_same(out.select("shop_id", "period_id", "severity", "n_days", "revenue"), duck(source, LOCKDOWN_TAKINGS_SQL))
    assert out.where("expected_lower > expected or expected > expected_upper or expected_lower < 0").count() == 0


def test_expectation_rests_on_days_outside_all_periods(spark):
    first = dt.date(2021, 1, 1)
    periods = [(1, 1, "hard", dt.date(2021, 3, 1), dt.date(2021, 3, 14)), (1, 2, "partial", dt.date(2021, 3, 10), dt.date(2021, 3, 20)),
               (1, 3, "hard", dt.date(2030, 1, 1), dt.date(2030, 1, 2)), (2, 1, "hard", first, dt.date(2022, 1, 1)),
               (3, 1, "hard", first, first)]

    def losses(taken):
        days = [(s, first + dt.timedelta(days=i), 100.0 if not 59 <= i < 79 else taken) for s in (1, 2, 4) for i in range(200)]
        out = expected_in_periods(spark.createDataFrame(days, "shop_id long, ds date, y double"), spark.createDataFrame(periods, PERIOD), TrendSpec())
        return {(r.shop_id, r.period_id): r for r in out.collect()}

    closed, busy = losses(0.0), losses(5000.0)
    assert set(closed) == {(1, 1), (1, 2), (2, 1)}
    assert closed[1, 1].expected == busy[1, 1].expected == pytest.approx(1400, rel=0.01)
    assert closed[1, 1].lost == pytest.approx(1400, rel=0.01) and closed[1, 2].n_days == 11
    assert closed[2, 1].expected is None and closed[2, 1].n_days == 200
