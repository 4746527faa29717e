"""The forecaster's design matrix as Spark columns, in long form.

Per series (sorted by day): scaled time ``t``, changepoint hinges at evenly
spaced row positions, and yearly and weekly Fourier terms on days since
1970-01-01.  Windows are partitioned by series, which spans a bounded
calendar, so no partition grows with the number of series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.models.trend import WEEKLY_ORDER, WEEKLY_PERIOD, YEARLY_ORDER, YEARLY_PERIOD


def design_long(days: DataFrame, key: str, n_changepoints: int = 25,
                changepoint_range: float = 0.8) -> DataFrame:
    """``(key, ds, term, value)`` for every training day of every series."""
    w = Window.partitionBy(key)
    wo = w.orderBy("ds")
    d = (days.select(key, "ds").distinct()
         .withColumn("_rn", F.row_number().over(wo) - 1)
         .withColumn("_n", F.count("*").over(w))
         .withColumn("_first", F.min("ds").over(w))
         .withColumn("_last", F.max("ds").over(w)))
    span = F.datediff("_last", "_first")
    d = d.withColumn("t", F.when(span > 0, F.datediff("ds", "_first") / span).otherwise(F.lit(0.0)))
    h = F.floor(F.col("_n") * F.lit(changepoint_range)).cast("int")
    c = F.least(F.lit(n_changepoints), h - 1)
    stats = (d.select(key, "_n").distinct().withColumn("_h", h).withColumn("_c", c)
             .where(F.col("_h") >= 2))
    cps = stats.select(key, "_h", "_c", F.explode(F.sequence(F.lit(1), F.col("_c"))).alias("j"))
    cps = cps.withColumn("_rn", F.rint(F.col("j") * (F.col("_h") - 1) / F.col("_c")).cast("long"))
    cps = cps.join(d.select(key, "_rn", F.col("t").alias("_tj")), [key, "_rn"]).select(key, "j", "_tj")
    trend = d.select(key, "ds", F.lit("trend").alias("term"), F.col("t").alias("value"))
    hinges = d.select(key, "ds", "t").join(cps, key).select(
        key, "ds", F.concat(F.lit("cp_"), F.col("j").cast("string")).alias("term"),
        F.greatest(F.col("t") - F.col("_tj"), F.lit(0.0)).alias("value"))
    day = F.unix_date("ds").cast("double")
    four = []
    for name, period, order, min_span in (("yearly", YEARLY_PERIOD, YEARLY_ORDER, 730),
                                          ("weekly", WEEKLY_PERIOD, WEEKLY_ORDER, 14)):
        for n in range(1, order + 1):
            arg = F.lit(2 * math.pi * n / period) * day
            four.append(F.when(span >= min_span, F.array(
                F.struct(F.lit(f"{name}_sin_{n}").alias("term"), F.sin(arg).alias("value")),
                F.struct(F.lit(f"{name}_cos_{n}").alias("term"), F.cos(arg).alias("value")))))
    seasonal = d.select(key, "ds", F.flatten(F.array(*[F.coalesce(x, F.array().cast(
        "array<struct<term:string,value:double>>")) for x in four])).alias("_f"))
    seasonal = seasonal.select(key, "ds", F.inline("_f"))
    return trend.unionByName(hinges).unionByName(seasonal)
