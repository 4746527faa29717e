"""What a series would have brought on days when something held it back, judged from its other days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.models import trend as tr
from tillcast.models.grouped import spread

LOST = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("period_id", T.LongType()), T.StructField("severity", T.StringType()),
    T.StructField("n_days", T.LongType()), T.StructField("revenue", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in ("expected_lower", "expected", "expected_upper", "lost")]])


def sum_errors(errors: np.ndarray, n: int, width: float = 0.8) -> tuple[float, float]:
    """Bounds of the error of a sum over ``n`` days in a row.

    They are quantiles of the errors summed over all runs of days seen, so days
    that miss together widen them.  Runs are at most a quarter of the errors
    long; longer sums are scaled up from them.
    """
    run = max(min(n, len(errors) // 4), 1)
    sums = np.convolve(errors, np.ones(run), "valid") * np.sqrt(n / run)
    low, high = np.quantile(sums, [(1 - width) / 2, (1 + width) / 2])
    return min(float(low), 0.0), max(float(high), 0.0)


def expected_in_periods(days: DataFrame, periods: DataFrame, spec: tr.TrendSpec) -> DataFrame:
    """Revenue of each shop in each of its periods, and what a model of its days outside all of them expects.

    ``days`` has one row per shop and day with ``y`` and the regressors of
    ``spec``; ``periods`` has ``shop_id``, ``period_id``, ``severity``, ``starts_on``
    and ``ends_on``.  A period that shares no day with ``days`` has no row, and one
    of a shop with fewer than two days outside has no expectation.  A task holds
    one shop's days.
    """
    names = spec.regressor_names

    def run(rows: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds", kind="stable")
        at = pd.to_datetime(rows["ds"]).to_numpy("datetime64[D]")
        spans = spans.sort_values("period_id", kind="stable")
        inside = [(at >= np.datetime64(s, "D")) & (at <= np.datetime64(e, "D")) for s, e in zip(spans["starts_on"], spans["ends_on"])]
        free = ~np.any(inside, axis=0) if inside else np.ones(len(rows), bool)
        y, x = rows["y"].to_numpy(float), rows[names].to_numpy(float, na_value=np.nan)
        model = tr.fit(at[free], y[free], x[free], spec) if inside and len(rows) else None
        guess = np.maximum(tr.predict(model, at, x), 0.0) if model and model.status == "ok" else None
        out = []
        for (_, span), days_in in zip(spans.iterrows(), inside):
            if not days_in.any():
                continue
            n, revenue = int(days_in.sum()), float(y[days_in].sum())
            found = (None, None, None, None)
            if guess is not None:
                expected = float(guess[days_in].sum())
                low, high = sum_errors((y - guess)[free], n, spec.interval_width)
                found = (max(expected + low, 0.0), expected, expected + high, expected - revenue)
            out.append((span["shop_id"], span["period_id"], span["severity"], n, revenue, *found))
        return pd.DataFrame(out, columns=LOST.names)

    key = ["shop_id"]
    return (spread(days.select("shop_id", "ds", "y", *[F.col(c).cast("double").alias(c) for c in names]), key).groupBy(*key)
            .cogroup(spread(periods.select("shop_id", "period_id", "severity", "starts_on", "ends_on"), key).groupBy(*key))
            .applyInPandas(run, LOST))
