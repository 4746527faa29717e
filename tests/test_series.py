"""Forecasts of many series, of the days after the last closing, and the comparison of model families."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.models import grouped, presets
from tillcast.models.recency import recency_forecast
from tillcast.operators.covariates import known_indicator
from tillcast.plans.forecast_jobs import closing_revenue, forecast_next_16d, future_forecasts
from tillcast.plans.series_jobs import region_forecast_daily
from tillcast.sources.tables import Tables

D = dt.date


def test_recency_forecast_matches_plain_loops(spark):
    origin, rng = D(2022, 8, 1), np.random.default_rng(5)
    days = [(s, origin - dt.timedelta(days=i)) for s in (1, 2) for i in range(-3, 60) if (i * s) % 9]
    sales = [(s, p, d, float(rng.integers(-3, 20))) for s, d in days for p in ("a", "b", "c") if rng.random() < 0.4]
    got = recency_forecast(spark.createDataFrame(sales, "shop_id long, product string, ds date, y double"),
                           spark.createDataFrame(days, "shop_id long, ds date"), ["shop_id", "product"], origin)
    rows = {(r.shop_id, r.product, r.ds): r.yhat for r in got.collect()}
    series = {(s, p) for s, p, d, _ in sales if d < origin}
    assert len(rows) == 16 * len(series)

    def weight(d):
        return 2.0 ** ((d - origin).days / 28)

    def mean(pairs):
        pairs = list(pairs)
        return sum(weight(d) * y for d, y in pairs) / sum(weight(d) for d, _ in pairs)

    for (s, p, ds), yhat in rows.items():
        mine = {d: y for s_, p_, d, y in sales if (s_, p_) == (s, p) and d < origin}
        open_days = [d for s_, d in days if s_ == s and d < origin]
        total = [(d, sum(y for s_, _, d_, y in sales if (s_, d_) == (s, d))) for d in open_days]
        same = [x for x in total if x[0].weekday() == ds.weekday()]
        factor = max(mean(same), 0) / mean(total) if same and mean(total) > 0 else 1.0
        level = mean((d, mine.get(d, 0.0)) for d in open_days if d >= min(mine))
        assert yhat == pytest.approx(max(level * factor, 0.0))


def test_regions_add_up(spark, data_root):
    r = region_forecast_daily(spark, f"{data_root}/sf0.01").toPandas()
    for c in ("yhat", "y_true"):
        by_level = r.pivot_table(index="ds", columns="level", values=c, aggfunc="sum")
        assert np.allclose(by_level["shop"], by_level["region"]) and np.allclose(by_level["shop"], by_level["total"])
    assert (r.yhat_lower <= r.yhat).all() and (r.yhat <= r.yhat_upper).all()


def test_last_closing_with_a_total_counts(spark):
    t = dt.datetime
    rows = [(1, D(2022, 1, 1), 100, t(2022, 1, 1, 20)), (1, D(2022, 1, 1), 300, t(2022, 1, 1, 22)),
            (1, D(2022, 1, 1), 200, t(2022, 1, 1, 22)), (1, D(2022, 1, 1), None, t(2022, 1, 1, 23)),
            (1, D(2022, 1, 2), None, t(2022, 1, 2, 20))]
    got = closing_revenue(spark.createDataFrame(rows, "shop_id long, business_day date, total_cents long, printed_at timestamp_ntz"))
    assert [tuple(r) for r in got.collect()] == [(1, D(2022, 1, 1), 3.0)]


def test_indicator_is_taken_as_known_on_the_day(spark):
    t = dt.datetime
    econ = spark.createDataFrame([
        ("inflation_rate", None, "01/01/2022", "1,0", t(2022, 1, 10)), ("inflation_rate", None, "01/01/2022", "2,0", t(2022, 3, 10)),
        ("inflation_rate", None, "01/02/2022", "3,0", t(2022, 2, 10)), ("inflation_rate", "NRW", "01/02/2022", "9,0", t(2022, 1, 1))],
        "indicator string, region_code string, reported_on string, value_text string, published_at timestamp_ntz")
    cases = [(D(2022, 1, 5), D(2022, 2, 1), 1.0), (D(2022, 1, 5), D(2022, 4, 1), 2.0), (D(2022, 2, 5), D(2022, 2, 10), 1.0),
             (D(2022, 2, 5), D(2022, 2, 11), 3.0), (D(2021, 1, 1), D(2022, 4, 1), None), (D(2022, 2, 5), D(2022, 1, 1), None)]
    days = spark.createDataFrame(cases, "ds date, origin date, want double")
    got = known_indicator(days, econ, "inflation_rate", "origin").collect()
    assert len(got) == len(cases) and all(r.inflation_rate == r.want for r in got)


def test_next_days_beat_the_week_before_on_withheld_closings(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    c = closing_revenue(t.day_closings)
    c = c.join(c.groupBy("shop_id").agg(F.date_sub(F.max("ds"), 15).alias("cut")), "shop_id")
    fc = future_forecasts(c.where("ds < cut").select("shop_id", "ds", "y"), t).toPandas()
    y = {(r.shop_id, r.ds): r.y for r in c.collect()}
    scored = [(r.yhat - y[r.shop_id, r.ds], y.get((r.shop_id, r.ds - dt.timedelta(days=7 * math.ceil(r.lead / 7))), 0.0)
               - y[r.shop_id, r.ds]) for r in fc.itertuples() if (r.shop_id, r.ds) in y]
    model, naive = np.abs(np.array(scored)).mean(axis=0)
    assert model < naive


def test_next_days_need_no_revenue_after_the_last_closing(spark, data_root):
    got = forecast_next_16d(spark, f"{data_root}/sf0.001").toPandas()
    assert len(got) and (got.groupby("shop_id").size() == 16).all()
    fitted = got[got.n_train >= 2]
    assert fitted.yhat.notna().all() and got[got.n_train < 2].yhat.isna().all()
    assert (fitted.yhat_lower <= fitted.yhat).all() and (fitted.yhat <= fitted.yhat_upper).all()


def test_stored_saturating_trend_follows_its_formula(spark):
    days = [D(2019, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    rows = [(1, d, 300.0 / (1 + math.exp(-(i - 300) / 90)) + 60 + 5 * math.sin(i)) for i, d in enumerate(days)]
    df = spark.createDataFrame([*rows, (2, days[0], 80.0)], "shop_id long, ds date, y double")
    found = {r.shop_id: r for r in grouped.fit_table(df, ["shop_id"], presets.LOGISTIC).collect()}
    short, r = found[2], found[1]
    assert short.status == "too_short" and short.n_train == 1
    assert short.k is None and short.m is None and short.delta is None and short.terms is None
    t = (np.array([d.toordinal() - D(1970, 1, 1).toordinal() for d in days]) - r.t_start) / r.t_scale
    # The usual form: slope changes delta, and offsets gamma that keep the trend continuous.
    rate, offset = np.full(len(t), r.k), np.full(len(t), r.m)
    slope, shift = r.k, r.m
    for s, delta in zip(r.cp_t, r.delta):
        gamma = (s - shift) * (1 - slope / (slope + delta))
        slope, shift = slope + delta, shift + gamma
        rate[t >= s], offset[t >= s] = slope, shift
    want = grouped.tr.components(grouped.model_from_record(r.asDict()), np.array(days, "datetime64[D]"), None)["trend"]
    assert np.allclose(r.cap / (1 + np.exp(-rate * (t - offset))), want, rtol=1e-6)
