"""Point forecasts from a stored model table, computed as Spark column expressions.

Scoring does not need Python: the model row's arrays (changepoints, slope
changes, coefficients and term descriptions) are combined with each row's
time and regressor values by ``zip_with``, ``transform`` and ``aggregate``
inside whole-stage code generation.  This is the path for scoring many rows
with reloaded models; the grouped fit in ``tillcast.models.grouped`` scores
its own horizon directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def epoch_days(ds: Column) -> Column:
    """Days since 1970-01-01 of a date or wall-clock timestamp, time of day as a fraction."""
    day = F.datediff(F.to_date(ds), F.lit("1970-01-01").cast("date")).cast("double")
    secs = (F.coalesce(F.hour(ds), F.lit(0)) * 3600 + F.coalesce(F.minute(ds), F.lit(0)) * 60
            + F.coalesce(F.second(ds), F.lit(0))).cast("double")
    return day + secs / F.lit(86400.0)


def with_yhat(joined: DataFrame, regressors: list[str], ds: str = "ds") -> DataFrame:
    """Add ``yhat`` to rows that carry a model row's columns and regressor values.

    A missing regressor value takes the regressor's centre.
    """
    d = epoch_days(F.col(ds))
    t = (d - F.col("t_start")) / F.col("t_scale")
    hinge = F.aggregate(F.zip_with("cp_t", "delta", lambda c, dl: dl * F.greatest(t - c, F.lit(0.0))),
                        F.lit(0.0), lambda a, x: a + x)
    saturating = F.col("growth") == "logistic"
    z = F.col("k") * t + F.when(saturating, -F.col("k") * F.col("m")).otherwise(F.col("m")) + hinge
    cap_s = (F.col("cap") - F.col("floor")) / F.col("y_scale")
    g = F.when(saturating, cap_s / (F.lit(1.0) + F.exp(-z))).otherwise(z)
    regs = F.array(*[F.col(r).cast("double") for r in regressors]) if regressors else F.array().cast(
        "array<double>")
    n_season = F.size(F.filter("term_period", lambda p: p > 0))

    def feature(i: Column) -> Column:
        period = F.element_at("term_period", i + 1)
        arg = F.lit(2 * math.pi) * F.element_at("term_order", i + 1) * d / period
        center = F.element_at("term_center", i + 1)
        x = F.coalesce(F.element_at(regs, i - n_season + 1), center)
        four = F.when(F.element_at("term_group", i + 1).isNotNull()
                      & F.element_at("terms", i + 1).contains("_sin_"), F.sin(arg)).otherwise(F.cos(arg))
        return F.when(period > 0, four).otherwise((x - center) / F.element_at("term_scale", i + 1))

    idx = F.sequence(F.lit(0), F.size("beta") - 1)
    contrib = F.transform(F.when(F.size("beta") > 0, idx).otherwise(F.array().cast("array<int>")),
                          lambda i: F.struct((feature(i) * F.element_at("beta", i + 1)).alias("v"),
                                             F.element_at("term_mode", i + 1).alias("mode")))
    mult = F.aggregate(contrib, F.lit(0.0),
                       lambda a, c: a + F.when(c["mode"] == "multiplicative", c["v"]).otherwise(0.0))
    add = F.aggregate(contrib, F.lit(0.0),
                      lambda a, c: a + F.when(c["mode"] != "multiplicative", c["v"]).otherwise(0.0))
    yhat = (g * (F.lit(1.0) + mult) + add) * F.col("y_scale") + F.col("floor")
    return joined.withColumn("yhat", F.when(F.col("status") == "ok", yhat))


def score(models: DataFrame, rows: DataFrame, keys: list[str], regressors: list[str]) -> DataFrame:
    """Join ``rows`` to their model by ``keys`` and add ``yhat``; model columns are dropped."""
    model_cols = [c for c in models.columns if c not in keys]
    joined = rows.join(models, keys, "inner")
    return with_yhat(joined, regressors).drop(*model_cols)
