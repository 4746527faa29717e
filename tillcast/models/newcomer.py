"""Forecasts of shops without takings of their own, from what others took before they opened.

A new shop's day is forecast by the typical takings of the other shops' days
like it.  Likeness has three scopes, tried in turn: the same month and weekday,
the same weekday in the last weeks, and any day.  Takings are first added up per
calendar day, so the work after that depends on the length of the calendar and
the number of new shops, not on pairs of shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.recency import Z80

# Logarithms are added up in whole millionths, so taking a shop's own days out of a sum leaves no trace of them.
UNIT = 1e6
SUMS = ("n", "total", "squares")


def _scopes(day: F.Column) -> F.Column:
    """A day's key in each scope, the most alike first."""
    month, weekday = F.month(day), F.weekday(day)
    return F.posexplode(F.array(F.concat_ws("-", month, weekday), weekday.cast("string"), F.lit("any"))).alias("scope", "like")


def _earlier(days: DataFrame, openings: DataFrame, keys: list[str], weeks: int) -> DataFrame:
    """Sums of the days before each opening in each scope; ``openings`` has ``opened_on``, ``scope`` and ``like``."""
    d = days.select("*", _scopes(F.col("ds")))
    shared = [k for k in keys if k in days.columns]
    return (openings.join(d, [*shared, "scope", "like"])
            .where((F.col("ds") < F.col("opened_on")) & ((F.col("scope") != 1) | (F.col("ds") >= F.date_sub("opened_on", 7 * weeks))))
            .groupBy(*keys, "scope", "like").agg(*[F.sum(c).alias(c) for c in SUMS]))


def newcomer_forecast(takings: DataFrame, shops: DataFrame, horizon: int = 16, weeks: int = 8) -> DataFrame:
    """The first ``horizon`` days of each shop before whose opening another shop took something.

    ``takings`` has ``shop_id``, ``ds`` and ``y``; a negative day counts as 0.
    ``n_shops`` is the number of other shops with takings before the opening.
    ``yhat`` is the geometric mean of the days like it, near their median, and
    the bounds hold 80% of them if they spread as logarithms do.
    """
    log = F.log1p(F.greatest("y", F.lit(0.0)))
    logs = takings.select("shop_id", "ds", F.lit(1).alias("n"), F.round(log * UNIT).cast("long").alias("total"),
                          F.round(log * log * UNIT).cast("long").alias("squares"))
    calendar = logs.groupBy("ds").agg(*[F.sum(c).alias(c) for c in SUMS])
    ahead = (shops.select("shop_id", "opened_on", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead"))
             .withColumn("ds", F.date_add("opened_on", F.col("lead") - 1)))
    wanted = ahead.select("shop_id", "opened_on", "lead", "ds", _scopes(F.col("ds")))
    everyone = _earlier(calendar, wanted.select("opened_on", "scope", "like").distinct(), ["opened_on"], weeks)
    own = _earlier(logs, wanted.select("shop_id", "opened_on", "scope", "like").distinct(), ["shop_id", "opened_on"], weeks)
    own = own.select("shop_id", "scope", "like", *[F.col(c).alias(f"own_{c}") for c in SUMS])
    others = wanted.join(everyone, ["opened_on", "scope", "like"]).join(own, ["shop_id", "scope", "like"], "left")
    others = others.select("shop_id", "ds", "lead", "scope", *[(F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in SUMS])
    best = others.where(F.col("n") > 0).groupBy("shop_id", "ds", "lead").agg(F.min_by(F.struct(*SUMS), "scope").alias("s")).select(
        "shop_id", "ds", "lead", "s.*")

    # Other shops seen before the opening, counted by the calendar too.
    first = takings.groupBy("shop_id").agg(F.min("ds").alias("first_ds"))
    starts = first.groupBy("first_ds").agg(F.count("*").alias("started")).withColumn("like", F.lit("any"))
    seen = (shops.select("opened_on", F.lit("any").alias("like")).distinct().join(starts, "like").where(F.col("first_ds") < F.col("opened_on"))
            .groupBy("opened_on").agg(F.sum("started").alias("started")))
    counts = shops.select("shop_id", "opened_on").join(seen, "opened_on").join(first, "shop_id", "left").select(
        "shop_id", (F.col("started") - F.coalesce((F.col("first_ds") < F.col("opened_on")).cast("int"), F.lit(0))).alias("n_shops"))

    mean = F.col("total") / F.col("n") / UNIT
    sd = F.sqrt(F.greatest(F.col("squares") / F.col("n") / UNIT - mean * mean, F.lit(0.0)))
    return best.join(counts, "shop_id").select(
        "shop_id", "ds", F.col("lead").cast("int").alias("lead"), "n_shops", F.expm1(F.greatest(mean - Z80 * sd, F.lit(0.0))).alias("yhat_lower"),
        F.expm1(mean).alias("yhat"), F.expm1(mean + Z80 * sd).alias("yhat_upper"))
