"""Revenue series jobs: daily, hourly, per product and per region, and request checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.counterfactual import expected_in_periods
from tillcast.models.trend import Regressor, TrendSpec
from tillcast.operators import covariates as cov
from tillcast.operators import revenue as rev
from tillcast.operators import weather as wx
from tillcast.operators.joins import enrich
from tillcast.operators.lines import shop_days
from tillcast.operators.profile import first_n
from tillcast.operators.requests import capacity_ceiling, origin_check
from tillcast.plans.sql_common import LINES_CTE
from tillcast.session import run_location
from tillcast.sources.files import write_table
from tillcast.sources.tables import Tables


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per shop: the target series of every daily forecast."""
    t = Tables(spark, source_dir)
    return rev.daily_revenue(t.till_lines).select("shop_id", "ds", "y", "n_lines")


DAILY_REVENUE_SQL = f"WITH {LINES_CTE} SELECT shop_id, ds, y, n_lines FROM daily"


def hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly revenue per shop: the target series of the hourly forecast."""
    t = Tables(spark, source_dir)
    return rev.hourly_revenue(t.till_lines).select("shop_id", "ds", "y", "n_lines")


HOURLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT shop_id, ds::TIMESTAMP + hour * INTERVAL 1 HOUR AS ds,
       sum(cents)::DOUBLE / 100 AS y, count(*)::BIGINT AS n_lines
FROM lines WHERE ds IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY 1, 2"""


def product_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per shop and product, for forecasting many product series at once."""
    t = Tables(spark, source_dir)
    return rev.product_daily_revenue(t.till_lines).select("shop_id", "product", "ds", "y",
                                                          "n_lines")


PRODUCT_DAILY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT shop_id, product, ds, sum(cents)::DOUBLE / 100 AS y, count(*)::BIGINT AS n_lines
FROM lines WHERE ds IS NOT NULL GROUP BY 1, 2, 3"""


def region_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per region and the number of its shops that sold."""
    t = Tables(spark, source_dir)
    return rev.region_daily_revenue(rev.daily_revenue(t.till_lines), t.shops).select(
        "region_code", "ds", "y", "n_shops")


REGION_DAILY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT s.region_code, d.ds, sum(d.y) AS y, count(*)::BIGINT AS n_shops
FROM daily d JOIN shops s USING (shop_id) GROUP BY 1, 2"""


def recent_revenue_days(spark: SparkSession, source_dir: str, n: int = 7) -> DataFrame:
    """The last ``n`` days with sales of each shop, newest first (a top-k report)."""
    t = Tables(spark, source_dir)
    d = rev.daily_revenue(t.till_lines)
    return first_n(d, ["shop_id"], [F.col("ds").desc()], n).select("shop_id", "pos", "ds", "y")


RECENT_REVENUE_DAYS_SQL = f"""WITH {LINES_CTE}
SELECT shop_id, pos, ds, y FROM (
  SELECT shop_id, ds, y, row_number() OVER (PARTITION BY shop_id ORDER BY ds DESC)::INTEGER AS pos
  FROM daily) WHERE pos <= 7"""


def origin_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every forecast request can be served, and why not."""
    t = Tables(spark, source_dir)
    return origin_check(t.forecast_requests, t.shops, t.till_lines)


ORIGIN_CHECK_SQL = """
WITH days AS (
  SELECT DISTINCT shop_id, coalesce(try_strptime(sale_date, '%Y-%m-%d'),
                                    try_strptime(sale_date, '%d.%m.%Y'))::DATE AS ds
  FROM till_lines)
SELECT r.request_id, r.shop_id, r.origin, r.granularity,
       (s.shop_id IS NOT NULL AND d.ds IS NOT NULL) AS valid,
       CASE WHEN s.shop_id IS NULL THEN 'unknown_shop'
            WHEN d.ds IS NULL THEN 'closed_origin' END AS reason
FROM forecast_requests r
LEFT JOIN shops s ON s.shop_id = r.shop_id
LEFT JOIN days d ON d.shop_id = r.shop_id AND d.ds = r.origin"""


def capacity_ceiling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth ceiling of each daily16 request: 1.2 x the largest in-bounds revenue before origin."""
    t = Tables(spark, source_dir)
    return capacity_ceiling(t.forecast_requests, t.shops, rev.daily_revenue(t.till_lines))


CAPACITY_CEILING_SQL = f"""WITH {LINES_CTE}
SELECT r.request_id, r.shop_id, r.origin, 1.2 * max(d.y) AS cap, count(d.ds)::BIGINT AS n_days
FROM forecast_requests r JOIN shops s ON s.shop_id = r.shop_id
LEFT JOIN daily d ON d.shop_id = r.shop_id AND d.ds < r.origin AND d.y BETWEEN 60 AND 2300
WHERE r.granularity = 'daily16'
GROUP BY 1, 2, 3"""


def lockdown_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lockdown flags of every shop-day with sales, overall and by severity."""
    t = Tables(spark, source_dir)
    geo = t.shops.select("shop_id", "region_code")
    d = cov.lockdown_flags(shop_days(t.till_lines).join(geo, "shop_id", "left"), t.lockdowns)
    return d.select("shop_id", "ds", "lockdown", "hard", "partial")


LOCKDOWN_FLAGS_SQL = f"""WITH {LINES_CTE}
SELECT d.shop_id, d.ds,
  coalesce(max(CASE WHEN l.period_id IS NOT NULL THEN 1 END), 0)::INTEGER AS lockdown,
  coalesce(max(CASE WHEN l.severity = 'hard' THEN 1 END), 0)::INTEGER AS hard,
  coalesce(max(CASE WHEN l.severity = 'partial' THEN 1 END), 0)::INTEGER AS partial
FROM daily d LEFT JOIN shops s ON s.shop_id = d.shop_id
LEFT JOIN lockdowns l ON (l.region_code IS NULL OR l.region_code = s.region_code)
                      AND d.ds BETWEEN l.starts_on AND l.ends_on
GROUP BY 1, 2"""


def lockdown_period_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each shop inside each lockdown period that applies to it."""
    t = Tables(spark, source_dir)
    return cov.period_revenue(rev.daily_revenue(t.till_lines), t.shops, t.lockdowns)


LOCKDOWN_PERIOD_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT s.shop_id, l.period_id, l.severity, count(d.ds)::BIGINT AS n_days,
       coalesce(sum(d.y), 0) AS revenue,
       CASE WHEN count(d.ds) > 0 THEN sum(d.y) / count(d.ds) END AS mean_daily
FROM shops s JOIN lockdowns l ON l.region_code IS NULL OR l.region_code = s.region_code
LEFT JOIN daily d ON d.shop_id = s.shop_id AND d.ds BETWEEN l.starts_on AND l.ends_on
GROUP BY 1, 2, 3"""


#: Revenue outside lockdowns: growth, season, weekday, holidays and the day's weather.
UNDISTURBED = TrendSpec(changepoint_prior=0.05, seasonality_prior=1.0, seasonality_mode="multiplicative", yearly=6, weekly=3,
                        regressors=(Regressor("temp", 1.0), Regressor("rain_1h", 1.0), Regressor("holiday", 1.0, binary=True)))


def lost_revenue(t: Tables, lockdowns: DataFrame) -> DataFrame:
    """What each of ``lockdowns`` cost each shop it applied to.

    A shop's days run from its first to its last day with lines; a day between
    them without lines brought nothing.
    """
    daily = rev.daily_revenue(t.till_lines).select("shop_id", "ds", "y")
    # Written once, as both the days and their span come from it.
    daily = write_table(daily, run_location(t.spark, "lost_revenue_days"))
    span = daily.groupBy("shop_id").agg(F.sequence(F.min("ds"), F.max("ds")).alias("ds"))
    days = span.join(t.shops.select("shop_id", "station_id", "region_code"), "shop_id").withColumn("ds", F.explode("ds"))
    days = enrich(days, daily, wx.observed_days(t.weather_obs).select("station_id", "ds", "temp", "rain_1h"),
                  cov.holiday_calendar(t.holiday_sheet)).fillna(0, ["y", "holiday"])
    return expected_in_periods(days, cov.applicable_periods(t.shops, lockdowns), UNDISTURBED)


def lockdown_revenue_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate what each lockdown cost each shop: the revenue expected without it, against what the shop took."""
    t = Tables(spark, source_dir)
    return write_table(lost_revenue(t, t.lockdowns), run_location(spark, "lockdown_revenue_loss"))


# The taken side of the losses; what was expected comes from a fitted model.
LOCKDOWN_TAKINGS_SQL = f"""WITH {LINES_CTE},
span AS (SELECT shop_id, min(ds) AS first_ds, max(ds) AS last_ds FROM daily GROUP BY 1),
pairs AS (
  SELECT s.shop_id, l.period_id, l.severity, greatest(l.starts_on, p.first_ds) AS a, least(l.ends_on, p.last_ds) AS b
  FROM shops s JOIN span p USING (shop_id) JOIN lockdowns l ON l.region_code IS NULL OR l.region_code = s.region_code)
SELECT p.shop_id, p.period_id, p.severity, (p.b - p.a + 1)::BIGINT AS n_days, coalesce(sum(d.y), 0) AS revenue
FROM pairs p LEFT JOIN daily d ON d.shop_id = p.shop_id AND d.ds BETWEEN p.a AND p.b
WHERE p.a <= p.b GROUP BY ALL"""


def foot_traffic_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pedestrian counts of each shop's counter next to its daily revenue."""
    t = Tables(spark, source_dir)
    d = rev.daily_revenue(t.till_lines).select("shop_id", "ds", "y")
    counters = t.shops.where(F.col("counter_id").isNotNull()).select("shop_id", "counter_id")
    ft = cov.foot_traffic_days(t.foot_traffic)
    return (d.join(counters, "shop_id").join(ft, ["counter_id", "ds"], "left")
            .select("shop_id", "ds", "y", "pedestrians"))


FOOT_TRAFFIC_DAILY_SQL = f"""WITH {LINES_CTE},
ft AS (SELECT DISTINCT * FROM foot_traffic),
fd AS (
  SELECT counter_id,
         (strptime(substr(measured_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
          - (CASE WHEN substr(measured_at, 20, 1) = '-' THEN -1 ELSE 1 END)
            * (TRY_CAST(substr(measured_at, 21, 2) AS INTEGER) * INTERVAL 1 HOUR
               + TRY_CAST(substr(measured_at, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE))::DATE AS ds,
         sum(pedestrians_count)::BIGINT AS pedestrians
  FROM ft GROUP BY 1, 2)
SELECT d.shop_id, d.ds, d.y, fd.pedestrians
FROM daily d JOIN shops s ON s.shop_id = d.shop_id AND s.counter_id IS NOT NULL
LEFT JOIN fd ON fd.counter_id = s.counter_id AND fd.ds = d.ds"""
