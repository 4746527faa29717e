"""Weekly scores of daily forecasts, kept current from a stream of till closings.

Each micro-batch is reduced to one total per shop and day and added to a table of
totals under its own label.  A day's total is that of its latest closing, whatever
order closings arrive in, so a correction counts however late it comes, and a
repeated or replayed one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import code_version, stable_location
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.warehouse import APPEND, WarehouseTable

TOTALS = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("business_day", T.DateType()),
    T.StructField("printed_at", T.TimestampNTZType()), T.StructField("total_cents", T.LongType())])


def latest_totals(closings: DataFrame) -> DataFrame:
    """The latest closing with a total of each shop and day; ties go to the larger total."""
    latest = F.max(F.struct("printed_at", "total_cents")).alias("last")
    return (closings.where(F.col("total_cents").isNotNull()).groupBy("shop_id", "business_day").agg(latest)
            .select("shop_id", "business_day", "last.*"))


def weekly_scores(totals: DataFrame, usual_weeks: int = 8) -> DataFrame:
    """Mean absolute error of the forecast "as a week ago" per shop and week, against that of the weeks before.

    Errors are summed as whole cents, so the scores don't depend on the order of rows.
    """
    day = F.datediff("business_day", F.lit("1970-01-01").cast("date"))
    weekday = Window.partitionBy("shop_id", F.pmod(day, F.lit(7))).orderBy(F.floor(day / 7))
    # At most one day lies exactly a week earlier.
    missed = F.abs(F.col("total_cents") - F.max("total_cents").over(weekday.rangeBetween(-1, -1)))
    weeks = (totals.select("shop_id", F.trunc("business_day", "week").alias("week_start"), missed.alias("missed"))
             .where(F.col("missed").isNotNull()).groupBy("shop_id", "week_start")
             .agg(F.count("*").alias("n_days"), F.sum("missed").alias("missed")))
    before = (Window.partitionBy("shop_id").orderBy(F.datediff("week_start", F.lit("1970-01-01").cast("date")))
              .rangeBetween(-7 * usual_weeks, -1))
    mae, usual = F.col("missed") / F.col("n_days") / 100.0, F.sum("missed").over(before) / F.sum("n_days").over(before) / 100.0
    return weeks.select("shop_id", "week_start", "n_days", mae.alias("mae"), usual.alias("usual_mae")).withColumn(
        "ratio", F.when(F.col("usual_mae") > 0, F.col("mae") / F.col("usual_mae")))


def run_closing_stream(spark: SparkSession, source_folder: str, state_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Take in every file of closings that is new in ``source_folder`` and return the weekly scores.

    Progress lies in a checkpoint under ``state_dir``; stopping and restarting at any point gives the same scores.
    """
    table = WarehouseTable(spark, state_dir, "totals")

    def add(batch: DataFrame, number: int) -> None:
        if f"batch {number}" not in {v.label for v in table.versions()}:
            table.publish(latest_totals(batch), APPEND, f"batch {number}")

    stream = spark.readStream.schema(SCHEMAS["day_closings"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_folder)
    stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return weekly_scores(latest_totals(table.read(TOTALS)))


def forecast_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which shops' daily forecasts have turned bad, by the closings that have arrived so far.

    A later call goes on from the stream's checkpoint and reads only files that are new.
    """
    state = stable_location(spark, "forecast_watch", source_dir, code_version())
    return run_closing_stream(spark, f"{source_dir.rstrip('/')}/day_closings.parquet*", state)


FORECAST_WATCH_SQL = """
WITH days AS (
  SELECT shop_id, business_day AS ds, arg_max(total_cents, (printed_at, total_cents)) AS cents
  FROM day_closings WHERE total_cents IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT d.shop_id, d.ds, date_trunc('week', d.ds)::DATE AS week_start, abs(d.cents - p.cents) AS missed
  FROM days d JOIN days p ON p.shop_id = d.shop_id AND p.ds = d.ds - 7),
weeks AS (SELECT shop_id, week_start, count(*) AS n_days, avg(missed) / 100 AS mae FROM e GROUP BY 1, 2),
usual AS (
  SELECT w.shop_id, w.week_start, avg(e.missed) / 100 AS usual_mae
  FROM weeks w JOIN e ON e.shop_id = w.shop_id AND e.ds >= w.week_start - 56 AND e.ds < w.week_start
  GROUP BY 1, 2)
SELECT shop_id, week_start, n_days, mae, usual_mae, CASE WHEN usual_mae > 0 THEN mae / usual_mae END AS ratio
FROM weeks LEFT JOIN usual USING (shop_id, week_start)"""
