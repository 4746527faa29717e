"""The forecaster against planted series, and its Spark plumbing against NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.models import grouped
from tillcast.models import trend as tr


def _days(start="2016-01-01", end="2019-06-01"):
    return np.arange(np.datetime64(start), np.datetime64(end))


def test_recovers_planted_linear_series_and_coefficient():
    rng = np.random.default_rng(1)
    ds = _days()
    d = tr.epoch_days(ds)
    t = (d - d[0]) / (d[-1] - d[0])
    temp = 10 + 8 * np.sin(2 * np.pi * d / 365.25) + rng.normal(0, 2, len(ds))
    y = 500 + 200 * t + 80 * np.sin(2 * np.pi * d / 7) + 120 * np.cos(2 * np.pi * d / 365.25) + 15 * temp
    spec = tr.TrendSpec(regressors=(tr.Regressor("temp", 10.0, "additive"),))
    m = tr.fit(ds, y, temp[:, None], spec)
    assert m.status == "ok" and len(m.delta) == len(m.cp_t) <= 25
    assert np.max(np.abs(tr.predict(m, ds, temp[:, None]) - y)) < 1.0
    j = m.terms.index("temp")
    assert m.beta[j] * m.y_scale / m.term_scale[j] == pytest.approx(15.0, rel=1e-3)


def test_recovers_multiplicative_amplitude_and_stays_under_cap():
    rng = np.random.default_rng(2)
    ds = _days()
    d = tr.epoch_days(ds)
    t = (d - d[0]) / (d[-1] - d[0])
    g = 1000 / (1 + np.exp(-(4 * t - 1)))
    y = g * (1 + 0.2 * np.sin(2 * np.pi * d / 7)) + rng.normal(0, 10, len(ds))
    spec = tr.TrendSpec(growth="logistic", seasonality_mode="multiplicative", yearly=12,
                        changepoint_prior=0.1, seasonality_prior=0.1)
    m = tr.fit(ds, y, None, spec)
    c = tr.components(m, ds, None)
    assert np.max(c["weekly"]) == pytest.approx(0.2, rel=0.1)
    fut = _days("2019-06-01", "2025-01-01")
    trend = tr.components(m, fut, None)["trend"]
    assert np.all(trend >= 0) and np.all(trend <= m.cap + 1e-9)
    assert np.allclose(c["yhat"], c["trend"] * (1 + c["multiplicative_terms"]) + c["additive_terms"])


def test_search_takes_few_steps(monkeypatch):
    rng, evaluate, calls = np.random.default_rng(3), tr._Problem.evaluate, []
    ds = _days("2016-01-01", "2018-06-01")
    t = np.linspace(0, 1, len(ds))
    y = 100 + 50 * np.abs(t - 0.4) + 10 * np.sin(2 * np.pi * tr.epoch_days(ds) / 7) + rng.normal(0, 8, len(ds))
    monkeypatch.setattr(tr._Problem, "evaluate", lambda *a: calls.append(1) or evaluate(*a))
    spec = tr.TrendSpec(changepoint_prior=0.1, seasonality_prior=0.1, seasonality_mode="multiplicative", yearly=12, weekly=3)
    assert tr.fit(ds, y, None, spec).converged
    assert len(calls) <= 16


def test_degenerate_series():
    assert tr.fit(_days("2020-01-01", "2020-01-02"), [5.0], None, tr.TrendSpec()).status == "too_short"
    ds = _days("2020-01-01", "2020-03-01")
    const = np.full(len(ds), 7.0)
    spec = tr.TrendSpec(regressors=(tr.Regressor("x", 10.0, "additive"),))
    m = tr.fit(ds, const, np.full((len(ds), 1), 3.0), spec)
    assert m.status == "ok"
    assert m.beta[m.terms.index("x")] == pytest.approx(0.0, abs=1e-12)
    assert np.allclose(tr.predict(m, ds, np.full((len(ds), 1), 3.0)), 7.0, atol=1e-2)
    m2 = tr.fit(ds, const, np.full((len(ds), 1), np.nan), spec)
    assert m2.status == "ok"


def test_noise_regressor_gets_small_coefficient():
    rng = np.random.default_rng(3)
    ds = _days()
    d = tr.epoch_days(ds)
    noise = rng.normal(0, 1, len(ds))
    y = 300 + 50 * np.sin(2 * np.pi * d / 7) + rng.normal(0, 5, len(ds))
    spec = tr.TrendSpec(regressors=(tr.Regressor("noise", 10.0, "additive"),))
    m = tr.fit(ds, y, noise[:, None], spec)
    j = m.terms.index("noise")
    assert abs(m.beta[j] * m.y_scale / m.term_scale[j]) < 1.0


def test_only_regressors_named_binary_are_left_unscaled():
    ds, rng = _days(), np.random.default_rng(8)
    x = (rng.random((len(ds), 2)) < 0.2).astype(float)
    y = 300 + 40 * x[:, 0] + 40 * x[:, 1] + rng.normal(0, 5, len(ds))
    spec = tr.TrendSpec(regressors=(tr.Regressor("flag", binary=True), tr.Regressor("share")))
    m = tr.fit(ds, y, x, spec)
    flag, share = m.terms.index("flag"), m.terms.index("share")
    assert (m.term_center[flag], m.term_scale[flag]) == (0.0, 1.0)
    assert m.term_center[share] == pytest.approx(x[:, 1].mean()) and m.term_scale[share] < 1
    assert m.beta[flag] * m.y_scale == pytest.approx(40, abs=2)
    assert m.beta[share] * m.y_scale / m.term_scale[share] == pytest.approx(40, abs=2)
    assert m.converged


def test_a_search_stopped_at_its_last_step_says_so(monkeypatch):
    ds = _days()
    y = 300 + 50 * np.sin(2 * np.pi * tr.epoch_days(ds) / 7)
    search = tr._optimise
    monkeypatch.setattr(tr, "_optimise", lambda pb, th: search(pb, th, max_iter=2))
    m = tr.fit(ds, y, None, tr.TrendSpec())
    assert m.status == "ok" and not m.converged


def test_interval_coverage_near_width():
    rng = np.random.default_rng(4)
    ds = _days("2018-01-01", "2021-01-01")
    d = tr.epoch_days(ds)
    y = 400 + 30 * np.sin(2 * np.pi * d / 7) + rng.normal(0, 20, len(ds))
    m = tr.fit(ds[:-60], y[:-60], None, tr.TrendSpec())
    lo, hi = tr.intervals(m, ds[-60:], None, tr.seed_of(9), 0.8, 1000)
    inside = np.mean((y[-60:] >= lo) & (y[-60:] <= hi))
    assert 0.65 <= inside <= 0.95


def _series_frame(spark, shops=(1, 2), days=900, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for s in shops:
        ds = _days("2019-01-01", "2023-01-01")[:days]
        d = tr.epoch_days(ds)
        temp = 15 + 10 * np.sin(2 * np.pi * d / 365.25)
        y = 100 * s + 20 * np.sin(2 * np.pi * d / 7) + 2 * temp + rng.normal(0, 3, days)
        for a, b, c in zip(ds, y, temp):
            rows.append((s, a.astype(dt.date), float(b), float(c)))
    return spark.createDataFrame(rows, "shop_id long, ds date, y double, temp double")


SPEC = tr.TrendSpec(regressors=(tr.Regressor("temp", 10.0, "additive"),))


def _forecast_rows(df, origin):
    train = df.where(F.col("ds") < F.lit(origin)).select(
        F.col("shop_id").alias("request_id"), "ds", "y", F.lit(False).alias("_future"),
        F.lit(None).cast("int").alias("lead"), "temp")
    fut = df.where((F.col("ds") >= F.lit(origin)) & (F.col("ds") < F.lit(origin + dt.timedelta(days=7)))).select(
        F.col("shop_id").alias("request_id"), "ds", F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("_future"), (F.datediff("ds", F.lit(origin)) + 1).cast("int").alias("lead"),
        "temp")
    return train.unionByName(fut)


def test_forecast_ignores_future_actuals_and_other_series(spark):
    df = _series_frame(spark)
    origin = dt.date(2021, 1, 1)
    base = grouped.forecast(_forecast_rows(df, origin), ["request_id"], SPEC).toPandas()
    bumped = df.withColumn("y", F.when(F.col("ds") >= F.lit(origin), F.col("y") * 10).otherwise(F.col("y")))
    other = bumped.withColumn("y", F.when(F.col("shop_id") == 2, F.col("y") + 500).otherwise(F.col("y")))
    again = grouped.forecast(_forecast_rows(other, origin), ["request_id"], SPEC).toPandas()
    k = ["request_id", "ds"]
    a = base.sort_values(k).reset_index(drop=True)
    b = again.sort_values(k).reset_index(drop=True)
    s1 = a.request_id == 1
    assert np.allclose(a[s1].yhat, b[s1].yhat) and np.allclose(a[s1].yhat_lower, b[s1].yhat_lower)
    assert (a.yhat_lower <= a.yhat).all() and (a.yhat <= a.yhat_upper).all()
    assert len(a) == 14


def test_beats_seasonal_naive_on_structured_series():
    rng = np.random.default_rng(11)
    ds = _days("2017-01-01", "2021-01-01")
    d = tr.epoch_days(ds)
    t = (d - d[0]) / (d[-1] - d[0])
    y = 600 + 300 * t + 120 * np.sin(2 * np.pi * d / 365.25) + 60 * np.sin(2 * np.pi * d / 7) \
        + rng.normal(0, 25, len(ds))
    errs_model, errs_naive = [], []
    for cut in range(len(ds) - 16 * 8, len(ds) - 16, 16):
        m = tr.fit(ds[:cut], y[:cut], None, tr.TrendSpec())
        h = slice(cut, cut + 16)
        errs_model.append(np.abs(tr.predict(m, ds[h], None) - y[h]))
        lead = np.arange(1, 17)
        naive = y[cut + lead - 1 - 7 * np.ceil(lead / 7).astype(int)]
        errs_naive.append(np.abs(naive - y[h]))
    assert np.mean(errs_model) < np.mean(errs_naive)


def test_folds_are_cut_from_one_history(spark):
    days, rng = _days("2020-01-01", "2020-12-01"), np.random.default_rng(4)
    rows = [(shop, d.astype(object), float(50 * shop + i / 9 + rng.normal()), float(i % 5)) for shop in (1, 2) for i, d in enumerate(days)]
    series = spark.createDataFrame(rows, "shop_id long, ds date, y double, x double")
    cuts = [dt.date(2020, 9, 1), dt.date(2020, 10, 1), dt.date(2020, 11, 28)]
    folds = spark.createDataFrame([(1, c) for c in cuts] + [(2, cuts[0])], "shop_id long, cutoff date")
    configs = [(0, tr.TrendSpec(regressors=(tr.Regressor("x"),))), (1, tr.TrendSpec(regressors=(tr.Regressor("x"),), seasonality=False))]
    found = grouped.forecast_folds(series, folds, ["shop_id"], 7, configs).toPandas()
    assert found.groupby(["shop_id", "cutoff", "config_id"]).size().to_dict() == {
        (s, c, k): 2 if c == cuts[2] else 7 for s, c in [*((1, c) for c in cuts), (2, cuts[0])] for k in (0, 1)}
    table = pd.DataFrame(rows, columns=["shop_id", "ds", "y", "x"])
    for (shop, cutoff, config), fold in found.groupby(["shop_id", "cutoff", "config_id"]):
        own = table[table.shop_id == shop]
        train, ahead = own[own.ds <= cutoff], own[(own.ds > cutoff) & (own.ds <= cutoff + dt.timedelta(days=7))]
        ds = lambda t: pd.to_datetime(t.ds).to_numpy("datetime64[us]")
        model = tr.fit(ds(train), train.y.to_numpy(), train[["x"]].to_numpy(), configs[config][1])
        fold = fold.sort_values("lead")
        assert np.allclose(fold.yhat, tr.predict(model, ds(ahead), ahead[["x"]].to_numpy())) and np.allclose(fold.y, ahead.y)


@pytest.mark.parametrize("growth", ["linear", "logistic"])
def test_search_sums_equal_those_over_every_row_and_parameter(growth):
    rng = np.random.default_rng(3)
    n, mult = 2011, np.array([False, True, True, False])
    t = np.sort(np.append(rng.uniform(0, 1, n - 3), [0.0, 0.0, 1.0]))
    cp_t, X, y = t[tr.changepoint_indexes(n)], rng.normal(size=(n, 4)), rng.normal(size=n)
    pb = tr._Problem(t, y, cp_t, X[None], mult, growth, 1.3, np.array([0.1]), np.ones((1, 4)))
    th = rng.normal(size=2 + len(cp_t) + 4) * 0.2
    k, m, delta, beta = pb.split(th)
    z = k * t + m + tr._hinges(t, cp_t) @ delta
    s = 1 / (1 + np.exp(-z))
    g, dz = (1.3 * s, 1.3 * s * (1 - s)) if growth == "logistic" else (z, np.ones(n))
    scale = 1 + X[:, mult] @ beta[mult]
    J = np.column_stack([(dz * scale)[:, None] * np.column_stack([t, np.ones(n), tr._hinges(t, cp_t)]),
                         g[:, None] * X[:, mult], X[:, ~mult]])
    r = y - g * scale - X[:, ~mult] @ beta[~mult]
    rss, parts = pb.evaluate(th[None], np.arange(1))
    H, gradient = pb.normal(th[None], np.arange(1), parts)
    assert np.isclose(rss[0], r @ r)
    assert np.allclose(H[0], J.T @ J) and np.allclose(gradient[0], J.T @ r)
    # What an iteration reads is one value a row and term, whatever the number of changepoints.
    assert max(v.size for v in vars(pb).values() if isinstance(v, np.ndarray)) < 5 * n


def test_models_of_one_series_are_searched_together_and_equal_single_fits(monkeypatch):
    rng = np.random.default_rng(4)
    ds, temp = _days(end="2018-03-01"), rng.normal(size=(790, 1))
    y = 100 + 20 * np.sin(2 * np.pi * np.arange(790) / 7) + 5 * temp[:, 0] + rng.normal(0, 3, 790)
    base = tr.TrendSpec(seasonality_mode="multiplicative", regressors=(tr.Regressor("temp"),))
    specs = [base.with_priors(c, s) for c in (0.01, 1.0) for s in (0.1, 10.0)] + [tr.TrendSpec()]
    alone = [tr.fit(ds, y, temp if s.regressors else None, s) for s in specs]
    sizes, search = [], tr._optimise
    monkeypatch.setattr(tr, "_optimise", lambda pb, th: sizes.append(len(th)) or search(pb, th))
    together = tr.fit_each(ds, y, [temp if s.regressors else None for s in specs], specs)
    assert sizes == [4, 1]
    for a, b in zip(alone, together):
        regs = temp if "temp" in a.terms else None
        assert a.converged == b.converged and np.allclose(tr.predict(a, ds, regs), tr.predict(b, ds, regs), rtol=1e-7)


def test_a_history_shipped_once_gives_each_origin_its_own_forecast(spark):
    df, keys = _series_frame(spark), ["request_id", "origin"]
    origins = [dt.date(2020, 6, 1), dt.date(2020, 6, 2), dt.date(2021, 1, 1)]
    rows = [_forecast_rows(df, o).withColumn("origin", F.lit(o)) for o in origins]
    each = rows[0].unionByName(rows[1]).unionByName(rows[2])
    series = df.withColumnRenamed("shop_id", "request_id")
    want = grouped.forecast(each, keys, SPEC).toPandas().sort_values([*keys, "ds"])
    found = grouped.forecast_origins(series, each.where("_future"), keys, SPEC).toPandas().sort_values([*keys, "ds"])
    pd.testing.assert_frame_equal(found.reset_index(drop=True), want.reset_index(drop=True))
    models = grouped.fit_origins(series, each.select(*keys).distinct(), keys, SPEC)
    assert {(r.request_id, r.origin, r.n_train) for r in models.collect()} == {
        (s, o, (o - dt.date(2019, 1, 1)).days) for s in (1, 2) for o in origins}


def test_steps_of_a_linear_fit_need_no_pass_over_the_rows():
    rng = np.random.default_rng(5)
    t, X = np.sort(rng.uniform(size=300)), rng.normal(size=(2, 300, 4))
    y, cp_t, tau, scales = rng.normal(size=300), t[[40, 90, 200]], np.full(2, 0.1), np.ones((2, 4))
    rows = tr._Problem(t, y, cp_t, X, np.zeros(4), "linear", None, tau, scales)
    sums, th, both = tr._LinearProblem(t, y, cp_t, X, tau, scales), rng.normal(size=(2, 9)), np.arange(2)
    for problem in (rows, sums):
        problem.found = problem.evaluate(th, both)
    assert np.allclose(rows.found[0], sums.found[0])
    assert all(np.allclose(a, b) for a, b in zip(rows.normal(th, both, rows.found[1]), sums.normal(th, both, sums.found[1])))
    assert max(part.size for part in sums.found[1]) == th.size
    # A perfect fit has no error left, whatever the size of the sums.
    exact = tr._LinearProblem(t, 1e3 + t + X[0] @ th[0, 5:], cp_t, X[:1], tau[:1], scales[:1])
    assert exact.evaluate(np.array([[1.0, 1e3, 0, 0, 0, *th[0, 5:]]]), both[:1])[0][0] < 1e-18


def test_fits_on_parts_of_a_series_share_its_seasonal_terms(monkeypatch):
    taken, wave = [], tr.fourier_value
    monkeypatch.setattr(tr, "fourier_value", lambda *a: taken.append(a[1]) or wave(*a))
    ds = np.datetime64("2020-01-01", "us") + np.arange(900) * np.timedelta64(1, "D")
    y, spec = 50 + 10 * np.sin(np.arange(900) / 58.0), tr.TrendSpec()
    waves = tr.Waves(ds)
    shared = [tr.fit(ds[:n], y[:n], None, spec, waves=waves.of(slice(n))) for n in (800, 850, 900)]
    assert len(taken) == len(set(taken)) == 26
    assert np.allclose(shared[0].beta, tr.fit(ds[:800], y[:800], None, spec).beta)
