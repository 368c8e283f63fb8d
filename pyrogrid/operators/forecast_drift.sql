WITH
-- include: _fetches
,
timed AS (
  SELECT h.*, f.fetched_at FROM hourly h JOIN fetches f ON f.response_id = h.response_id
),
ranked AS (
  SELECT *, row_number() OVER newest AS place, first_value(temperature) OVER newest AS last_temperature, first_value(wind_speed_mph) OVER newest AS last_wind
  FROM timed WINDOW newest AS (PARTITION BY region_id, "timestamp" ORDER BY fetched_at DESC, response_id DESC, period_index DESC)
)
SELECT region_id, CAST(floor((epoch_us("timestamp") - epoch_us(fetched_at)) / 86400000000.0) AS INTEGER) AS lead_days, count(*) AS forecasts,
       avg(temperature - last_temperature) AS temp_diff, avg(abs(temperature - last_temperature)) AS temp_abs_diff,
       avg(abs(wind_speed_mph - last_wind)) AS wind_abs_diff
FROM ranked WHERE place > 1 GROUP BY ALL
