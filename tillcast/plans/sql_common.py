"""Shared SQL fragments (DuckDB dialect) for the SQL statements of the jobs."""

# Till lines counted once, with the sale day read in either date form.
LINES_CTE = """
lines AS (
  SELECT line_id,
         any_value(shop_id) AS shop_id,
         any_value(coalesce(try_strptime(sale_date, '%Y-%m-%d'),
                            try_strptime(sale_date, '%d.%m.%Y'))::DATE) AS ds,
         any_value(TRY_CAST(split_part(sale_time, ':', 1) AS INTEGER)) AS hour,
         any_value(upper(trim(product_code))) AS product,
         any_value(coalesce(item_price, 0)) AS cents
  FROM till_lines
  GROUP BY line_id
),
daily AS (
  SELECT shop_id, ds, sum(cents)::DOUBLE / 100 AS y, count(*)::BIGINT AS n_lines
  FROM lines WHERE ds IS NOT NULL
  GROUP BY shop_id, ds
)"""

# One observed reading per station and wall-clock time, and the noon readings.
READINGS_CTE = """
readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, strptime(substr(dt_iso, 1, 19), '%Y-%m-%d %H:%M:%S') AS wall_time,
           row_number() OVER (PARTITION BY station_id, substr(dt_iso, 1, 19)
                              ORDER BY dt, temp NULLS LAST, feels_like NULLS FIRST,
                                       pressure NULLS FIRST, humidity NULLS FIRST,
                                       wind_speed NULLS FIRST, wind_deg NULLS FIRST,
                                       rain_1h NULLS FIRST, snow_1h NULLS FIRST,
                                       clouds_all NULLS FIRST, weather_id NULLS FIRST,
                                       weather_main NULLS FIRST,
                                       weather_description NULLS FIRST) AS rn
    FROM weather_obs) WHERE rn = 1
),
noon AS (
  SELECT station_id, wall_time::DATE AS ds, temp, humidity, wind_speed, wind_deg, rain_1h,
         clouds_all
  FROM readings WHERE strftime(wall_time, '%H:%M:%S') = '12:00:00'
)"""

# Seasonal-naive forecast of each daily16 request of a known shop.
NAIVE_CTE = """
naive AS (
  SELECT r.request_id, r.shop_id, r.origin, h.lead::INTEGER AS lead,
         r.origin + (h.lead - 1)::INTEGER AS ds,
         0.8 * coalesce(p.y, 0) AS yhat_lower, coalesce(p.y, 0) AS yhat,
         1.2 * coalesce(p.y, 0) AS yhat_upper, a.y AS y_true
  FROM forecast_requests r
  JOIN shops s ON s.shop_id = r.shop_id
  CROSS JOIN range(1, 17) h(lead)
  LEFT JOIN daily p ON p.shop_id = r.shop_id
       AND p.ds = r.origin + (h.lead - 1)::INTEGER - (7 * ceil(h.lead / 7))::INTEGER
  LEFT JOIN daily a ON a.shop_id = r.shop_id AND a.ds = r.origin + (h.lead - 1)::INTEGER
  WHERE r.granularity = 'daily16'
),
scored AS (
  SELECT *, abs(yhat - y_true) AS ae, (yhat - y_true) * (yhat - y_true) AS se,
         CASE WHEN y_true <> 0 THEN abs(yhat - y_true) / abs(y_true) END AS ape,
         CASE WHEN yhat_lower <= y_true AND y_true <= yhat_upper THEN 1.0 ELSE 0.0 END AS inside
  FROM naive WHERE y_true IS NOT NULL
)"""
