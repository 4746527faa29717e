"""Weather jobs: observed readings, duplicates, rain, forecast vintages and horizon frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import horizon as hz
from tillcast.operators import vintages as vt
from tillcast.operators import weather as wx
from tillcast.plans.sql_common import READINGS_CTE
from tillcast.session import run_location
from tillcast.sources.files import write_csv
from tillcast.sources.tables import Tables


def noon_weather_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One observed reading per station and day, taken at exactly 12:00:00 wall clock."""
    return wx.noon_snapshot(Tables(spark, source_dir).weather_obs)


NOON_WEATHER_SNAPSHOT_SQL = f"WITH {READINGS_CTE} SELECT * FROM noon"


def weather_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station wall-clock times with more than one reading, and whether they differ."""
    return wx.duplicate_report(Tables(spark, source_dir).weather_obs)


WEATHER_DUPLICATE_REPORT_SQL = """
WITH w AS (SELECT *, strptime(substr(dt_iso, 1, 19), '%Y-%m-%d %H:%M:%S') AS wall_time FROM weather_obs),
d AS (SELECT station_id, wall_time, count(*) AS c FROM (SELECT DISTINCT * FROM w) GROUP BY 1, 2)
SELECT w.station_id, w.wall_time, count(*)::BIGINT AS n_rows, any_value(d.c)::BIGINT AS n_distinct,
       any_value(d.c) > 1 AS differing, count(DISTINCT w.dt)::BIGINT AS n_instants
FROM w JOIN d USING (station_id, wall_time)
GROUP BY 1, 2 HAVING count(*) >= 2"""


def daily_rain_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daytime rain per station and day: zero-filled sum, mean, median, noon value."""
    return wx.daily_rain_stats(Tables(spark, source_dir).weather_obs)


DAILY_RAIN_STATS_SQL = f"""WITH {READINGS_CTE}
SELECT station_id, wall_time::DATE AS ds, sum(coalesce(rain_1h, 0)) AS rain_sum,
       avg(rain_1h) AS rain_mean, quantile_cont(rain_1h, 0.5) AS rain_median,
       max(CASE WHEN strftime(wall_time, '%H:%M:%S') = '12:00:00' THEN rain_1h END) AS noon_rain
FROM readings WHERE hour(wall_time) BETWEEN 8 AND 22
GROUP BY 1, 2"""


def weather_condition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each weather condition per station, most frequent first."""
    return wx.condition_counts(Tables(spark, source_dir).weather_obs)


WEATHER_CONDITION_COUNTS_SQL = """
WITH c AS (SELECT station_id, weather_main, count(*)::BIGINT AS n FROM weather_obs
           WHERE weather_main IS NOT NULL GROUP BY 1, 2)
SELECT station_id, weather_main, n, n / sum(n) OVER (PARTITION BY station_id) AS share,
       row_number() OVER (PARTITION BY station_id ORDER BY n DESC, weather_main)::INTEGER AS rank
FROM c"""


def temperature_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest and highest of air and felt temperature per station."""
    return wx.temperature_range(Tables(spark, source_dir).weather_obs)


TEMPERATURE_RANGE_SQL = """
SELECT station_id, min(least(temp, feels_like)) AS low, max(greatest(temp, feels_like)) AS high,
       count(*)::BIGINT AS n_rows
FROM weather_obs GROUP BY 1"""


def hourly_forecast_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast runs as typed vintages for the hourly model."""
    return vt.hourly_vintages(Tables(spark, source_dir).weather_forecasts)


def _utc_sql(c: str) -> str:
    return (f"(strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') - "
            f"(CASE WHEN substr({c}, 21, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(TRY_CAST(substr({c}, 22, 2) AS INTEGER) * INTERVAL 1 HOUR + "
            f"TRY_CAST(substr({c}, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE))")


_FORECAST_ORDER = ("temperature NULLS LAST, temperature NULLS FIRST, dew_point NULLS FIRST, "
                   "pressure NULLS FIRST, humidity NULLS FIRST, clouds NULLS FIRST, "
                   "wind_speed NULLS FIRST, wind_deg NULLS FIRST, rain NULLS FIRST, "
                   "snow NULLS FIRST, probability NULLS FIRST")

HOURLY_FORECAST_VINTAGES_SQL = f"""
WITH f AS (SELECT *, {_utc_sql('forecast_dt_iso')} AS issued_at, {_utc_sql('slice_dt_iso')} AS ds
           FROM weather_forecasts),
p AS (SELECT *, row_number() OVER (PARTITION BY station_id, issued_at, ds ORDER BY {_FORECAST_ORDER}) AS rn FROM f)
SELECT station_id, issued_at, ds, date_diff('hour', issued_at, ds)::INTEGER AS lead_hours,
       temperature AS temp, humidity, wind_speed, clouds AS clouds_all, rain * probability AS rain_1h
FROM p WHERE rn = 1"""


def daily_forecast_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Midnight runs rolled up to daily weather per station, issue date and day.

    The roll-up is also exported as headed CSV under the shared folder.
    """
    out = vt.daily_vintages(Tables(spark, source_dir).weather_forecasts)
    return write_csv(out, run_location(spark, "daily_forecast_vintages"))


DAILY_FORECAST_VINTAGES_SQL = """
WITH f AS (SELECT DISTINCT * FROM weather_forecasts
           WHERE substr(forecast_dt_iso, 12, 8) = '00:00:00'
             AND TRY_CAST(substr(slice_dt_iso, 12, 2) AS INTEGER) BETWEEN 8 AND 22)
SELECT station_id, substr(forecast_dt_iso, 1, 10)::DATE AS issue_date, substr(slice_dt_iso, 1, 10)::DATE AS ds,
       round_even(avg(temperature::DECIMAL(30,8))::DOUBLE * 100, 0) / 100 AS temp,
       round_even(avg(round_even(humidity, 0)::DECIMAL(30,8))::DOUBLE, 0) AS humidity,
       round_even(avg(round_even(clouds, 0)::DECIMAL(30,8))::DOUBLE, 0) AS clouds,
       round_even(avg(wind_speed::DECIMAL(30,8))::DOUBLE * 100, 0) / 100 AS wind_speed,
       round_even(avg(round_even(wind_deg, 0)::DECIMAL(30,8))::DOUBLE, 0) AS wind_deg,
       round_even(sum((rain * probability)::DECIMAL(30,8))::DOUBLE * 100, 0) / 100 AS rain,
       count(*)::BIGINT AS n_slices
FROM f GROUP BY 1, 2, 3"""


def _known_requests(t: Tables, granularity: str) -> DataFrame:
    return (t.forecast_requests.where(F.col("granularity") == granularity)
            .join(t.shops.select("shop_id"), "shop_id", "left_semi")
            .select("request_id", "shop_id", "origin"))


def future_daily_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """16 future days of each daily16 request with the origin day's midnight forecast."""
    t = Tables(spark, source_dir)
    f = hz.daily_frame(_known_requests(t, "daily16"), t.shops, t.weather_forecasts, 16)
    return f.select("request_id", "shop_id", "origin", "ds", "lead", *hz.DAILY_VINTAGE_COLS,
                    "vintage_found")


FUTURE_DAILY_FRAME_SQL = f"""
WITH v AS ({DAILY_FORECAST_VINTAGES_SQL}),
r AS (SELECT r.request_id, r.shop_id, r.origin, s.station_id, h.lead::INTEGER AS lead,
             r.origin + (h.lead - 1)::INTEGER AS ds
      FROM forecast_requests r JOIN shops s USING (shop_id) CROSS JOIN range(1, 17) h(lead)
      WHERE r.granularity = 'daily16')
SELECT r.request_id, r.shop_id, r.origin, r.ds, r.lead, v.temp, v.humidity, v.clouds, v.wind_speed,
       v.wind_deg, v.rain, v.station_id IS NOT NULL AS vintage_found
FROM r LEFT JOIN v ON v.station_id = r.station_id AND v.issue_date = r.origin AND v.ds = r.ds"""


def future_hourly_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours 12-22 of each hourly request with the 06:00 UTC run of the day before."""
    t = Tables(spark, source_dir)
    f = hz.hourly_frame(_known_requests(t, "hourly"), t.shops, t.weather_forecasts)
    return f.select("request_id", "shop_id", "ds", "lead", *hz.HOURLY_VINTAGE_COLS,
                    "vintage_found")


FUTURE_HOURLY_FRAME_SQL = f"""
WITH f AS (SELECT *, strptime(substr(forecast_dt_iso, 1, 19), '%Y-%m-%d %H:%M:%S') AS run_wall,
                  strptime(substr(slice_dt_iso, 1, 19), '%Y-%m-%d %H:%M:%S') AS ds FROM weather_forecasts),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, run_wall, ds
                                                  ORDER BY {_FORECAST_ORDER}) AS rn FROM f) WHERE rn = 1),
r AS (SELECT r.request_id, r.shop_id, s.station_id, h.lead::INTEGER AS lead,
             r.origin::TIMESTAMP + (11 + h.lead) * INTERVAL 1 HOUR AS ds,
             (r.origin - 1)::TIMESTAMP + INTERVAL 6 HOUR AS run_wall
      FROM forecast_requests r JOIN shops s USING (shop_id) CROSS JOIN range(1, 12) h(lead)
      WHERE r.granularity = 'hourly')
SELECT r.request_id, r.shop_id, r.ds, r.lead, p.temperature AS temp, p.humidity, p.wind_speed,
       p.clouds AS clouds_all, p.rain * p.probability AS rain_1h, p.station_id IS NOT NULL AS vintage_found
FROM r LEFT JOIN p ON p.station_id = r.station_id AND p.run_wall = r.run_wall AND p.ds = r.ds"""


def weather_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far forecast weather misses the observed weather, per station, day ahead and measure."""
    t = Tables(spark, source_dir)
    return vt.forecast_errors(t.weather_forecasts, t.weather_obs)


WEATHER_FORECAST_ERROR_SQL = """
WITH f AS (
  SELECT station_id, slice_dt_unixtime AS dt, (slice_dt_unixtime - forecast_dt_unixtime) // 86400 + 1 AS lead_day,
         avg(temperature) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
         avg(clouds) AS clouds, avg(rain * probability) AS rain
  FROM (SELECT DISTINCT * FROM weather_forecasts) WHERE slice_dt_unixtime >= forecast_dt_unixtime
  GROUP BY station_id, forecast_dt_unixtime, slice_dt_unixtime),
o AS (
  SELECT station_id, dt, avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
         avg(clouds_all) AS clouds, avg(coalesce(rain_1h, 0)) AS rain
  FROM (SELECT DISTINCT * FROM weather_obs) GROUP BY station_id, dt),
e AS (
  SELECT f.station_id, f.lead_day, unnest(['temp', 'humidity', 'wind_speed', 'clouds', 'rain']) AS measure,
         unnest([f.temp - o.temp, f.humidity - o.humidity, f.wind_speed - o.wind_speed,
                 f.clouds - o.clouds, f.rain - o.rain]) AS miss
  FROM f JOIN o USING (station_id, dt))
SELECT station_id, lead_day::INTEGER AS lead_day, measure, count(miss) AS n, avg(miss) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM e GROUP BY ALL"""


def corrected_weather_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every weather forecast less what the station's earlier forecasts missed by, on which better revenue forecasts can rest."""
    t = Tables(spark, source_dir)
    return vt.corrected_slices(t.weather_forecasts, t.weather_obs)


CORRECTED_WEATHER_FORECASTS_SQL = """
WITH f AS (
  SELECT station_id, forecast_dt_unixtime, slice_dt_unixtime,
         (slice_dt_unixtime - forecast_dt_unixtime) // 86400 + 1 AS lead_day,
         avg(temperature) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(clouds) AS clouds
  FROM (SELECT DISTINCT * FROM weather_forecasts) WHERE slice_dt_unixtime >= forecast_dt_unixtime GROUP BY ALL),
o AS (
  SELECT station_id, dt, avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
         avg(clouds_all) AS clouds
  FROM (SELECT DISTINCT * FROM weather_obs) GROUP BY ALL),
misses AS (
  SELECT f.station_id, f.lead_day, o.dt, f.temp - o.temp AS temp, f.humidity - o.humidity AS humidity,
         f.wind_speed - o.wind_speed AS wind_speed, f.clouds - o.clouds AS clouds
  FROM f JOIN o ON o.station_id = f.station_id AND o.dt = f.slice_dt_unixtime),
bias AS (
  SELECT i.station_id, i.lead_day, i.forecast_dt_unixtime, avg(m.temp) AS temp, avg(m.humidity) AS humidity,
         avg(m.wind_speed) AS wind_speed, avg(m.clouds) AS clouds, count(m.temp) AS n_pairs
  FROM (SELECT DISTINCT station_id, lead_day, forecast_dt_unixtime FROM f) i
  JOIN misses m ON m.station_id = i.station_id AND m.lead_day = i.lead_day AND m.dt < i.forecast_dt_unixtime
  GROUP BY ALL),
c AS (
  SELECT f.station_id, f.forecast_dt_unixtime, f.slice_dt_unixtime, f.lead_day::INTEGER AS lead_day,
         f.temp - coalesce(b.temp, 0) AS temp, f.humidity - coalesce(b.humidity, 0) AS humidity,
         f.wind_speed - coalesce(b.wind_speed, 0) AS wind_speed, f.clouds - coalesce(b.clouds, 0) AS clouds,
         coalesce(b.n_pairs, 0) AS n_pairs
  FROM f LEFT JOIN bias b USING (station_id, lead_day, forecast_dt_unixtime))
SELECT station_id, forecast_dt_unixtime, slice_dt_unixtime, lead_day, temp,
       CASE WHEN humidity < 0 THEN 0 WHEN humidity > 100 THEN 100 ELSE humidity END AS humidity,
       CASE WHEN wind_speed < 0 THEN 0 ELSE wind_speed END AS wind_speed,
       CASE WHEN clouds < 0 THEN 0 WHEN clouds > 100 THEN 100 ELSE clouds END AS clouds, n_pairs
FROM c"""
