"""Forecasts of newly opened shops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillcast.models.newcomer import newcomer_forecast
from tillcast.plans.forecast_jobs import closing_revenue
from tillcast.plans.series_jobs import NEW_SHOP_DAYS_SQL, forecast_new_shops
from tillcast.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_new_shop_is_forecast_better_than_by_the_mean(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    out = forecast_new_shops(spark, source)
    assert_same(out.select("shop_id", "ds", "lead", "n_shops", "y_true"), duck(source, NEW_SHOP_DAYS_SQL))
    assert out.where("not (0 <= yhat_lower and yhat_lower <= yhat and yhat <= yhat_upper)").count() == 0
    t = Tables(spark, source)
    others = closing_revenue(t.day_closings).select(F.col("shop_id").alias("other"), F.col("ds").alias("day"), "y")
    mean = (t.shops.join(others, (F.col("other") != F.col("shop_id")) & (F.col("day") < F.col("opened_on")))
            .groupBy("shop_id").agg(F.avg("y").alias("mean")))
    e = out.where("y_true is not null").join(mean, "shop_id").agg(
        F.avg(F.abs(F.col("yhat") - F.col("y_true"))).alias("ours"), F.avg(F.abs(F.col("mean") - F.col("y_true"))).alias("plain")).first()
    assert e.ours is None or e.ours < e.plain


def test_only_others_takings_before_the_opening_count(spark):
    opened = dt.date(2022, 5, 2)
    shops = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, opened), (3, opened)], "shop_id long, opened_on date")
    days = [(1, opened - dt.timedelta(days=i), 100.0 + i) for i in range(-20, 40)]

    def forecast(extra):
        rows = newcomer_forecast(spark.createDataFrame(days + extra, "shop_id long, ds date, y double"), shops).collect()
        return {(r.shop_id, r.lead): (r.n_shops, r.yhat_lower, r.yhat, r.yhat_upper) for r in rows}

    plain = forecast([])
    assert len(plain) == 32 and {v[0] for v in plain.values()} == {1}
    # Takings dated before a shop's own opening, as after a move, and later ones of anybody.
    moved = forecast([(2, opened - dt.timedelta(days=3), 7777.7), (2, opened, 9.0), (3, opened, 1e6)])
    assert all(moved[2, lead] == plain[2, lead] for lead in range(1, 17))
    assert {moved[3, lead][0] for lead in range(1, 17)} == {2}
