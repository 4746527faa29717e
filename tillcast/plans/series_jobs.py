"""Forecasts of many series at once: products, shops that add up to regions, and newly opened shops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.newcomer import newcomer_forecast
from tillcast.models.recency import interval_columns, recency_forecast
from tillcast.operators.revenue import daily_revenue, product_daily_revenue
from tillcast.plans.forecast_jobs import closing_revenue
from tillcast.session import run_location
from tillcast.sources.files import write_table
from tillcast.sources.tables import Tables

ORIGIN = dt.date(2022, 8, 1)


def product_forecast_daily(spark: SparkSession, source_dir: str, origin: dt.date = ORIGIN) -> DataFrame:
    """16-day revenue forecasts of every product of every shop.

    ``y_true`` is 0 on days when only other products sold, and null when the shop was closed.
    """
    where, keys = run_location(spark, "product_forecast_daily"), ["shop_id", "product"]
    sales = write_table(product_daily_revenue(Tables(spark, source_dir).till_lines), f"{where}/sales")
    open_days = sales.select("shop_id", "ds").distinct()
    fc = recency_forecast(sales, open_days, keys, origin)
    actual = sales.select(*keys, "ds", F.col("y").alias("_y"))
    fc = fc.join(open_days.withColumn("_open", F.lit(True)), ["shop_id", "ds"], "left").join(
        actual, [*keys, "ds"], "left")
    y_true = F.when(F.col("_open"), F.coalesce("_y", F.lit(0.0))).alias("y_true")
    return write_table(fc.select(*keys, "ds", "lead", *interval_columns(), y_true), f"{where}/forecasts")


def region_forecast_daily(spark: SparkSession, source_dir: str, origin: dt.date = ORIGIN) -> DataFrame:
    """16-day revenue forecasts of every shop, every region and the whole business that add up.

    Shops are forecast and summed.  A day without lines counts as 0.  The
    deviation of a sum takes the shops as independent.
    """
    t, where = Tables(spark, source_dir), run_location(spark, "region_forecast_daily")
    geo = t.shops.select("shop_id", "region_code").dropDuplicates(["shop_id"])
    sales = write_table(daily_revenue(t.till_lines).join(geo, "shop_id").select("shop_id", "region_code", "ds", "y"),
                        f"{where}/sales")
    first = sales.where(F.col("ds") < F.lit(origin)).groupBy("shop_id").agg(F.min("ds").alias("first_ds"))
    days = first.select("shop_id", F.explode(F.sequence("first_ds", F.date_sub(F.lit(origin), 1))).alias("ds"))
    fc = recency_forecast(sales, days, ["shop_id", "region_code"], origin)
    fc = fc.join(sales.select("shop_id", "ds", F.col("y").alias("_y")), ["shop_id", "ds"], "left")
    # Each row counts for its shop, its region and the whole business.
    region, shop = F.col("region_code"), F.col("shop_id")
    nodes = F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), r.cast("string").alias("node_region"), s.cast("long").alias("node_shop"))
        for level, r, s in (("shop", region, shop), ("region", region, F.lit(None)), ("total", F.lit(None), F.lit(None)))]))
    sums = (fc.select("ds", "lead", "yhat", "sd", "_y", nodes).groupBy("level", "node_region", "node_shop", "ds", "lead")
            .agg(F.sum("yhat").alias("yhat"), F.sqrt(F.sum(F.col("sd") * F.col("sd"))).alias("sd"),
                 F.sum(F.coalesce("_y", F.lit(0.0))).alias("y_true")))
    return write_table(sums.select("level", F.col("node_region").alias("region_code"), F.col("node_shop").alias("shop_id"),
                                   "ds", "lead", *interval_columns(), "y_true"), f"{where}/forecasts")


def forecast_new_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 days of each newly opened shop, from the takings of the other shops before that."""
    t, where = Tables(spark, source_dir), run_location(spark, "forecast_new_shops")
    takings = write_table(closing_revenue(t.day_closings), f"{where}/takings")
    fc = newcomer_forecast(takings, t.shops)
    return write_table(fc.join(takings.withColumnRenamed("y", "y_true"), ["shop_id", "ds"], "left").select(
        *fc.columns, "y_true"), f"{where}/forecasts")


# The rows to forecast, with the number of other shops known by then and the actual takings.
NEW_SHOP_DAYS_SQL = """
WITH y AS (
  SELECT shop_id, business_day AS ds, arg_max(total_cents, (printed_at, total_cents)) / 100 AS y
  FROM day_closings WHERE total_cents IS NOT NULL GROUP BY 1, 2),
n AS (
  SELECT s.shop_id, s.opened_on, count(DISTINCT y.shop_id) AS n_shops
  FROM shops s JOIN y ON y.shop_id <> s.shop_id AND y.ds < s.opened_on GROUP BY 1, 2)
SELECT n.shop_id, n.opened_on + (h.lead - 1)::INTEGER AS ds, h.lead::INTEGER AS lead, n.n_shops, y.y AS y_true
FROM n CROSS JOIN range(1, 17) h(lead) LEFT JOIN y ON y.shop_id = n.shop_id AND y.ds = n.opened_on + (h.lead - 1)::INTEGER"""
