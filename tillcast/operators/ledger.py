"""Daily revenue that grows batch by batch, with every till line counted once.

Each batch is one version of a table with two kinds of rows: the lines that it
added, partitioned by sale month, and their sums per shop and day.  A copy of a
line has the same sale month, so a batch is compared only with lines of the
months that it touches.  Revenue is the sum of the day sums; the lines are not
read again for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.lines import typed_lines, unique_lines
from tillcast.session import run_location
from tillcast.sources.warehouse import APPEND, WarehouseTable

LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("shop_id", T.LongType()), T.StructField("ds", T.DateType()),
    T.StructField("cents", T.LongType()), T.StructField("month", T.DateType())])
DAYS = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("ds", T.DateType()), T.StructField("cents", T.LongType()),
    T.StructField("n_lines", T.LongType())])


class RevenueLedger:
    """Lines and day sums under the folder ``where``."""

    def __init__(self, spark: SparkSession, where: str):
        self.spark, self.table = spark, WarehouseTable(spark, where, "revenue")

    def counted(self, months: list) -> DataFrame:
        """month and line_id of the lines counted so far in some months; other months are not read."""
        return self.table.read(LINES, kind="lines").where(F.col("month").isin(months)).select("month", "line_id")

    def add(self, raw_lines: DataFrame, label: str) -> int:
        """Count the lines that are new and return the version they are in.

        A batch whose ``label`` was added before is left alone.  Lines without a
        readable day are left out.
        """
        for version in self.table.versions():
            if version.label == label:
                return version.number
        lines = unique_lines(typed_lines(raw_lines).where(F.col("ds").isNotNull()), "shop_id", "ds", "cents")
        staged = run_location(self.spark, "revenue_batch")
        lines.select("line_id", "shop_id", "ds", F.col("cents").cast("long"), F.trunc("ds", "month").alias("month")).write.parquet(staged)
        lines = self.spark.read.schema(LINES).parquet(staged)
        # One value for each calendar month of the batch.
        months = [r.month for r in lines.select("month").distinct().collect()]
        fresh = lines.join(self.counted(months), ["month", "line_id"], "left_anti")
        days = fresh.groupBy("shop_id", "ds").agg(F.sum("cents").cast("long").alias("cents"), F.count("*").alias("n_lines"))
        return self.table.publish({"lines": fresh.repartition("month"), "days": days}, APPEND, label, {"lines": ["month"]}).number

    def daily(self, since: int | None = None) -> DataFrame:
        """Revenue per shop and day; ``changed`` marks days with lines from version ``since`` on."""
        later = [v.part for v in self.table.versions() if since is not None and v.number >= since]
        return (self.table.read(DAYS, kind="days").groupBy("shop_id", "ds")
                .agg((F.sum("cents").cast("double") / 100.0).alias("y"), F.sum("n_lines").cast("long").alias("n_lines"),
                     F.max(F.col("part").isin(later)).alias("changed")))
