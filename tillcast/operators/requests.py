"""Forecast requests: validation, growth ceilings and horizon frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.lines import shop_days
from tillcast.operators.revenue import in_bounds


def origin_check(requests: DataFrame, shops: DataFrame, till_lines: DataFrame,
                 days: DataFrame | None = None) -> DataFrame:
    """One row per request: ``valid`` and a ``reason`` when it cannot be served.

    Valid means the shop exists and has at least one till line on the origin
    day (any price).  The rule is the same for every granularity.  ``days``
    may give the shop-days with lines when they are already at hand.
    """
    known = shops.select("shop_id", F.lit(True).alias("_known")).dropDuplicates(["shop_id"])
    days = shop_days(till_lines) if days is None else days.select("shop_id", "ds").distinct()
    open_days = days.select("shop_id", F.col("ds").alias("origin"), F.lit(True).alias("_open"))
    r = requests.join(known, "shop_id", "left").join(open_days, ["shop_id", "origin"], "left")
    valid = F.col("_known").isNotNull() & F.col("_open").isNotNull()
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_shop"))
              .when(F.col("_open").isNull(), F.lit("closed_origin")))
    return r.select("request_id", "shop_id", "origin", "granularity",
                    valid.alias("valid"), reason.alias("reason"))


def valid_requests(requests: DataFrame, shops: DataFrame, till_lines: DataFrame,
                   granularity: str | None = None) -> DataFrame:
    """Requests that can be served, optionally of one granularity."""
    checked = origin_check(requests, shops, till_lines).where("valid")
    if granularity is not None:
        checked = checked.where(F.col("granularity") == granularity)
    return checked.select("request_id", "shop_id", "origin", "granularity")


def capacity_ceiling(requests: DataFrame, shops: DataFrame, daily: DataFrame,
                     factor: float = 1.2, lo: float = 60.0, hi: float = 2300.0,
                     granularity: str = "daily16") -> DataFrame:
    """``cap = factor x`` the shop's largest in-bounds daily revenue before each origin.

    Only days before the origin count, so later revenue never moves the cap.
    """
    known = shops.select("shop_id").dropDuplicates()
    r = (requests.where(F.col("granularity") == granularity)
         .join(known, "shop_id", "left_semi")
         .select("request_id", "shop_id", "origin"))
    d = in_bounds(daily.select("shop_id", "ds", "y"), lo, hi)
    # One ordered pass per shop over its days and its requests: a request row
    # sorts before a day on the same date, so it sees exactly the days before
    # its origin.  No request is paired with every history row.
    events = (d.select("shop_id", F.col("ds").alias("t"), F.lit(1).alias("kind"), "y",
                       F.lit(None).cast("long").alias("request_id"))
              .unionByName(r.select("shop_id", F.col("origin").alias("t"), F.lit(0).alias("kind"),
                                    F.lit(None).cast("double").alias("y"), "request_id")))
    w = (Window.partitionBy("shop_id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (events.withColumn("_max", F.max("y").over(w)).withColumn("_n", F.count("y").over(w))
            .where(F.col("kind") == 0).select("request_id", "_max", "_n"))
    out = r.join(seen, "request_id", "left")
    return out.select("request_id", "shop_id", "origin",
                      (F.lit(factor) * F.col("_max")).alias("cap"),
                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_days"))
