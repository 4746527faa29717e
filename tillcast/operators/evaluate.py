"""Forecast scoring: error columns, accuracy summaries, running and per-lead errors.

Forecast rows carry ``request_id``, ``lead``, ``ds``, ``yhat_lower``,
``yhat``, ``yhat_upper`` and ``y_true`` (null on a closed day).  Every
summary is a grouped aggregate or a window partitioned by forecast, so no
step collects a horizon to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import clip_lower, pct_of, round_half_even, trunc_long, two_decimals


def error_columns(fc: DataFrame) -> DataFrame:
    """Add ``error = yhat - y_true``, ``abs_error`` and ``error_pct`` (null when y_true is 0 or null)."""
    err = F.col("yhat") - F.col("y_true")
    return (fc.withColumn("error", err).withColumn("abs_error", F.abs(err))
            .withColumn("error_pct", pct_of(err, "y_true")))


def clip_forecast(fc: DataFrame, lower: float,
                  cols: tuple[str, ...] = ("yhat_lower", "yhat", "yhat_upper")) -> DataFrame:
    """Raise forecast columns below ``lower`` to it; nulls stay null."""
    return fc.withColumns({c: clip_lower(c, lower) for c in cols})


def _scored(fc: DataFrame) -> DataFrame:
    e = F.col("yhat") - F.col("y_true")
    return (fc.where(F.col("y_true").isNotNull())
            .withColumn("_ae", F.abs(e)).withColumn("_se", e * e)
            .withColumn("_ape", F.when(F.col("y_true") != 0, F.abs(e) / F.abs(F.col("y_true"))))
            .withColumn("_in", F.when((F.col("yhat_lower") <= F.col("y_true"))
                                      & (F.col("y_true") <= F.col("yhat_upper")), 1.0)
                        .otherwise(0.0)))


def accuracy(fc: DataFrame, by: list[str]) -> DataFrame:
    """MAE, RMSE, MAPE (fraction and rounded percentage) and interval coverage per group."""
    s = _scored(fc)
    return (s.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg("_ae").alias("mae"), F.sqrt(F.avg("_se")).alias("rmse"),
        F.avg("_ape").alias("mape"), F.avg("_in").alias("coverage"))
        .withColumn("mape_pct", round_half_even(F.col("mape") * 100.0, 2)))


def accuracy_at(fc: DataFrame, leads: tuple[int, ...] = (7, 10, 14),
                by: str = "request_id") -> DataFrame:
    """MAE over the first ``k`` leads for each ``k``; leads count from 1 at the origin."""
    s = _scored(fc)
    ks = F.explode(F.array(*[F.lit(k) for k in leads])).alias("k")
    return (s.select(by, "lead", "_ae", ks).where(F.col("lead") <= F.col("k"))
            .groupBy(by, "k").agg(F.count("*").alias("n"), F.avg("_ae").alias("mae"))
            .select(by, F.col("k").cast("int").alias("k"), "n", "mae"))


def running_errors(fc: DataFrame, by: str = "request_id") -> DataFrame:
    """Expanding mean of absolute and absolute percentage error along each horizon."""
    s = _scored(fc)
    w = (Window.partitionBy(by).orderBy("lead")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(by, F.col("lead").cast("int").alias("lead"),
                    F.avg("_ae").over(w).alias("running_mae"),
                    F.avg("_ape").over(w).alias("running_ape"))


def horizon_metrics(fc: DataFrame) -> DataFrame:
    """Error per lead pooled over all forecasts: n, MAE, RMSE, MAPE and coverage."""
    s = _scored(fc)
    return s.groupBy(F.col("lead").cast("int").alias("lead")).agg(
        F.count("*").alias("n"), F.avg("_ae").alias("mae"), F.sqrt(F.avg("_se")).alias("rmse"),
        F.avg("_ape").alias("mape"), F.avg("_in").alias("coverage"))


def forecast_kpis(fc: DataFrame, by: str = "request_id") -> DataFrame:
    """First-day and horizon totals of predicted and actual revenue, truncated to whole numbers."""
    has = F.col("y_true").isNotNull()
    g = fc.groupBy(by).agg(
        F.max(F.when(F.col("lead") == 1, F.col("yhat"))).alias("fy"),
        F.max(F.when(F.col("lead") == 1, F.col("y_true"))).alias("ft"),
        F.sum(F.when(has, F.col("yhat"))).alias("ty"),
        F.sum(F.when(has, F.col("y_true"))).alias("tt"))
    return g.select(by, trunc_long("fy").alias("first_yhat"), trunc_long("ft").alias("first_y_true"),
                    trunc_long(pct_of(F.col("fy") - F.col("ft"), "ft")).alias("first_dev_pct"),
                    trunc_long("ty").alias("total_yhat"), trunc_long("tt").alias("total_y_true"),
                    trunc_long(pct_of(F.col("ty") - F.col("tt"), "tt")).alias("dev_pct"))


def report_rows(fc: DataFrame, floor: float = 200.0) -> DataFrame:
    """Clip at ``floor``, score, and add two-decimal display texts."""
    c = clip_forecast(fc, floor)
    err = F.col("yhat") - F.col("y_true")
    return c.select("request_id", "ds", "yhat_lower", "yhat", "yhat_upper", "y_true",
                    err.alias("error"), round_half_even(pct_of(err, "y_true"), 2).alias("error_pct"),
                    two_decimals("yhat").alias("yhat_text"),
                    two_decimals("y_true").alias("y_true_text"))


def _trailing_mean(sums: "np.ndarray", counts: "np.ndarray", w: float) -> "np.ndarray":
    """Mean over the last ``w`` rows ending at each lead, with leads in order.

    Whole leads are taken from the current one backwards; the earliest lead
    needed contributes only the share of its rows that fills ``w`` (at its
    own mean).  Leads with fewer than ``w`` rows up to them give NaN.
    """
    import numpy as np
    out = np.full(len(sums), np.nan)
    for i in range(len(sums)):
        need, total = w, 0.0
        for j in range(i, -1, -1):
            if counts[j] <= 0:
                continue
            take = min(counts[j], need)
            total += sums[j] / counts[j] * take
            need -= take
            if need <= 1e-12:
                out[i] = total / w
                break
    return out


def smoothed_horizon_metrics(fc: DataFrame, keys: list[str] | None = None,
                             rolling_window: float = 0.1) -> DataFrame:
    """Per-lead MAE, RMSE, MAPE and coverage over a trailing window of all errors.

    The window holds ``rolling_window`` of the scored rows of each key group,
    ordered by lead; ``rolling_window = 1`` pools everything at the last lead
    and ``0`` gives each lead on its own.  Spark sums errors per key and lead;
    the window then runs over those per-lead sums (one row per lead), so only
    the horizon's length reaches Python, never the errors themselves.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    keys = keys or []
    s = _scored(fc)
    per = s.groupBy(*keys, "lead").agg(
        F.count("*").alias("n"), F.sum("_ae").alias("ae"), F.sum("_se").alias("se"),
        F.count("_ape").alias("n_ape"), F.sum("_ape").alias("ape"), F.sum("_in").alias("inside"))
    schema = T.StructType([*(per.schema[k] for k in keys), T.StructField("lead", T.IntegerType()),
                           T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
                           T.StructField("mape", T.DoubleType()), T.StructField("coverage", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lead")
        n = pdf["n"].to_numpy(float)
        w = max(float(np.floor(rolling_window * n.sum())), 1.0)
        out = pdf[[*keys, "lead"]].copy()
        out["lead"] = out["lead"].astype("int32")
        out["mae"] = _trailing_mean(pdf["ae"].to_numpy(float), n, w)
        out["rmse"] = np.sqrt(_trailing_mean(pdf["se"].to_numpy(float), n, w))
        na = pdf["n_ape"].to_numpy(float)
        wa = max(float(np.floor(rolling_window * na.sum())), 1.0)
        out["mape"] = _trailing_mean(pdf["ape"].fillna(0).to_numpy(float), na, wa)
        out["coverage"] = _trailing_mean(pdf["inside"].to_numpy(float), n, w)
        return out.dropna(subset=["mae"])[schema.names]

    if keys:
        return per.groupBy(*keys).applyInPandas(run, schema)
    return per.withColumn("_all", F.lit(1)).groupBy("_all").applyInPandas(
        lambda p: run(p.drop(columns="_all")), schema)
