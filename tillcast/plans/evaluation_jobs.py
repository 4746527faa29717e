"""Scoring jobs over seasonal-naive forecasts of the daily16 requests.

The seasonal-naive forecast (revenue whole weeks earlier) is a model in its
own right and the yardstick of the model comparison; these jobs score it the
way every other forecast is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.naive import seasonal_naive
from tillcast.operators import evaluate as ev
from tillcast.operators.revenue import daily_revenue
from tillcast.plans.sql_common import LINES_CTE, NAIVE_CTE
from tillcast.sources.tables import Tables


def naive_daily16(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal-naive 16-day forecasts of the daily16 requests of known shops."""
    t = Tables(spark, source_dir)
    r = (t.forecast_requests.where(F.col("granularity") == "daily16")
         .join(t.shops.select("shop_id"), "shop_id", "left_semi"))
    return seasonal_naive(r, daily_revenue(t.till_lines), horizon=16)


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal-naive forecasts of every daily16 request: revenue whole weeks earlier."""
    return naive_daily16(spark, source_dir)


SEASONAL_NAIVE_FORECAST_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE}
SELECT request_id, shop_id, origin, ds, lead, yhat_lower, yhat, yhat_upper, y_true FROM naive"""


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and coverage of each forecast over its days with actuals."""
    return ev.accuracy(naive_daily16(spark, source_dir), ["request_id"]).select(
        "request_id", "n", "mae", "rmse", "mape", "mape_pct", "coverage")


FORECAST_ACCURACY_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE}
SELECT request_id, count(*)::BIGINT AS n, avg(ae) AS mae, sqrt(avg(se)) AS rmse, avg(ape) AS mape,
       round_even(avg(ape) * 100 * 100, 0) / 100 AS mape_pct, avg(inside) AS coverage
FROM scored GROUP BY request_id"""


def accuracy_at_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE of each forecast over its first 7, 10 and 14 days."""
    return ev.accuracy_at(naive_daily16(spark, source_dir), (7, 10, 14))


ACCURACY_AT_LEADS_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE}
SELECT request_id, k.k::INTEGER AS k, count(*)::BIGINT AS n, avg(ae) AS mae
FROM scored JOIN (VALUES (7), (10), (14)) k(k) ON lead <= k.k
GROUP BY 1, 2"""


def running_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding mean absolute and absolute percentage error along each horizon."""
    return ev.running_errors(naive_daily16(spark, source_dir))


RUNNING_ERRORS_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE}
SELECT request_id, lead,
  avg(ae) OVER (PARTITION BY request_id ORDER BY lead ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mae,
  avg(ape) OVER (PARTITION BY request_id ORDER BY lead ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_ape
FROM scored"""


def horizon_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error by lead pooled over all forecasts."""
    return ev.horizon_metrics(naive_daily16(spark, source_dir))


HORIZON_METRICS_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE}
SELECT lead, count(*)::BIGINT AS n, avg(ae) AS mae, sqrt(avg(se)) AS rmse, avg(ape) AS mape,
       avg(inside) AS coverage
FROM scored GROUP BY lead"""


def forecast_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline first-day and horizon figures of each forecast, as whole numbers."""
    return ev.forecast_kpis(naive_daily16(spark, source_dir))


FORECAST_KPIS_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE},
g AS (
  SELECT request_id,
         max(CASE WHEN lead = 1 THEN yhat END) AS fy, max(CASE WHEN lead = 1 THEN y_true END) AS ft,
         sum(CASE WHEN y_true IS NOT NULL THEN yhat END) AS ty, sum(y_true) AS tt
  FROM naive GROUP BY request_id)
SELECT request_id, trunc(round(fy, 6))::BIGINT AS first_yhat, trunc(round(ft, 6))::BIGINT AS first_y_true,
       trunc(round(CASE WHEN ft <> 0 THEN (fy - ft) / ft * 100 END, 6))::BIGINT AS first_dev_pct,
       trunc(round(ty, 6))::BIGINT AS total_yhat, trunc(round(tt, 6))::BIGINT AS total_y_true,
       trunc(round(CASE WHEN tt <> 0 THEN (ty - tt) / tt * 100 END, 6))::BIGINT AS dev_pct
FROM g"""


def forecast_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows: clipped at 200, scored, with two-decimal display texts."""
    return ev.report_rows(naive_daily16(spark, source_dir), floor=200.0)


FORECAST_REPORT_ROWS_SQL = f"""WITH {LINES_CTE}, {NAIVE_CTE},
c AS (
  SELECT request_id, ds, greatest(yhat_lower, 200) AS yhat_lower, greatest(yhat, 200) AS yhat,
         greatest(yhat_upper, 200) AS yhat_upper, y_true FROM naive)
SELECT request_id, ds, yhat_lower, yhat, yhat_upper, y_true, yhat - y_true AS error,
       round_even(CASE WHEN y_true <> 0 THEN (yhat - y_true) / y_true * 100 END * 100, 0) / 100 AS error_pct,
       printf('%.2f', round_even(yhat * 100, 0) / 100) AS yhat_text,
       CASE WHEN y_true IS NOT NULL THEN printf('%.2f', round_even(y_true * 100, 0) / 100) END AS y_true_text
FROM c"""
