"""Jobs on the daily totals of the shops' tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.takings import repair_takings
from tillcast.session import run_location
from tillcast.sources.files import write_table
from tillcast.sources.tables import Tables


def repaired_takings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shop's daily takings, ready for training: lost, far too high and far too low totals are replaced.

    The replaced days are listed in a table of their own next to the result.
    """
    where = run_location(spark, "repaired_takings")
    out = write_table(repair_takings(Tables(spark, source_dir).day_closings), f"{where}/takings")
    out.where(F.col("status") != "ok").write.parquet(f"{where}/replaced")
    return out


REPAIRED_TAKINGS_SQL = """
WITH days AS (
  SELECT shop_id, business_day,
         arg_max(total_cents, (printed_at, total_cents)) FILTER (total_cents IS NOT NULL) AS cents
  FROM day_closings GROUP BY 1, 2),
near AS (
  SELECT d.shop_id, d.business_day, CASE WHEN count(n.cents) >= 3 THEN median(n.cents) END AS usual
  FROM days d CROSS JOIN unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS o(days_off)
  LEFT JOIN days n ON n.shop_id = d.shop_id AND n.business_day = d.business_day + o.days_off::INTEGER
  GROUP BY 1, 2),
judged AS (
  SELECT *, CASE WHEN cents IS NULL THEN 'lost' WHEN cents > 3 * usual THEN 'high'
                 WHEN cents * 5 < usual THEN 'low' ELSE 'ok' END AS status
  FROM days JOIN near USING (shop_id, business_day))
SELECT shop_id, business_day, cents / 100 AS total, usual / 100 AS usual, status,
       CASE WHEN status = 'ok' THEN cents ELSE usual END / 100 AS y
FROM judged"""
