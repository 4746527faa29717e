"""Daily takings as the shops' tills totalled them, with lost and implausible totals replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_totals(day_closings: DataFrame) -> DataFrame:
    """``shop_id``, ``business_day`` and ``cents`` of the day's last closing that has a total; ties go to the larger.

    A day whose every total is lost keeps its row, with null cents.
    """
    known = F.when(F.col("total_cents").isNotNull(), F.struct("printed_at", "total_cents"))
    return day_closings.groupBy("shop_id", "business_day").agg(F.max(known)["total_cents"].alias("cents"))


def repair_takings(day_closings: DataFrame, weeks: int = 4, least: int = 3, high: float = 3.0,
                   low: float = 5.0) -> DataFrame:
    """Each closed-up day with its total, the usual total, a status and the value to train on.

    ``usual`` is the median total of the same weekday up to ``weeks`` weeks
    before and after, null with fewer than ``least`` of them.  A total
    more than ``high`` times the usual one, or less than its ``low``-th part, is
    replaced by it, as is a lost one.  A shop's days are compared per weekday, so a window holds one row for
    each week of its history.
    """
    day = F.datediff("business_day", F.lit("1970-01-01").cast("date"))
    days = last_totals(day_closings).withColumn("weekday", F.pmod(day, F.lit(7))).withColumn(
        "week", F.floor(day / 7).cast("int"))
    # The week itself is left out by two frames, one on each side of it.
    weekday = Window.partitionBy("shop_id", "weekday").orderBy("week")
    near = F.array_sort(F.concat(F.collect_list("cents").over(weekday.rangeBetween(-weeks, -1)),
                                 F.collect_list("cents").over(weekday.rangeBetween(1, weeks))))
    n = F.size("near")
    middle = (F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int"))) / 2.0
    days = days.withColumn("near", near).withColumn("usual", F.when(n >= least, middle))
    status = (F.when(F.col("cents").isNull(), "lost").when(F.col("cents") > F.col("usual") * high, "high")
              .when(F.col("cents") * low < F.col("usual"), "low").otherwise("ok"))
    days = days.withColumn("status", status)
    return days.select("shop_id", "business_day", (F.col("cents") / 100.0).alias("total"), (F.col("usual") / 100.0).alias("usual"),
                       "status", (F.when(F.col("status") == "ok", F.col("cents")).otherwise(F.col("usual")) / 100.0).alias("y"))
