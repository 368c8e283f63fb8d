WITH
-- include: _fetches
,
forecast AS (
  SELECT region_id, date, avg(temperature) AS temp_mean, max(temperature) AS temp_max, avg(wind_speed_mph) AS wind_speed_mean,
         max(wind_speed_mph) AS wind_speed_max, avg(wind_dir_deg) AS wind_dir_mean
  FROM history GROUP BY region_id, date
),
long_form AS (
  SELECT 'landed' AS source, region_id, date, measure, value
  FROM (UNPIVOT (SELECT region_id, date, temp_mean, temp_max, wind_speed_mean, wind_speed_max, wind_dir_mean FROM weather_daily)
        ON temp_mean, temp_max, wind_speed_mean, wind_speed_max, wind_dir_mean INTO NAME measure VALUE value)
  UNION ALL
  SELECT 'forecast', region_id, date, measure, value
  FROM (UNPIVOT forecast ON temp_mean, temp_max, wind_speed_mean, wind_speed_max, wind_dir_mean INTO NAME measure VALUE value)
),
settled AS (
  SELECT region_id, date, measure, max(value) FILTER (WHERE source = 'landed') AS landed, max(value) FILTER (WHERE source = 'forecast') AS forecast
  FROM long_form WHERE NOT isnan(value) GROUP BY region_id, date, measure
),
days AS (
  SELECT region_id, date FROM weather_daily WHERE region_id BETWEEN 1 AND 3
  UNION SELECT region_id, date FROM forecast WHERE region_id BETWEEN 1 AND 3
)
SELECT d.region_id, d.date,
       max(coalesce(landed, forecast)) FILTER (WHERE measure = 'temp_mean') AS temp_mean,
       max(coalesce(landed, forecast)) FILTER (WHERE measure = 'temp_max') AS temp_max,
       max(coalesce(landed, forecast)) FILTER (WHERE measure = 'wind_speed_mean') AS wind_speed_mean,
       max(coalesce(landed, forecast)) FILTER (WHERE measure = 'wind_speed_max') AS wind_speed_max,
       max(coalesce(landed, forecast)) FILTER (WHERE measure = 'wind_dir_mean') AS wind_dir_mean,
       CAST(count(*) FILTER (WHERE landed IS NULL AND forecast IS NOT NULL) AS INTEGER) AS from_forecast
FROM days d LEFT JOIN settled s ON d.region_id = s.region_id AND d.date = s.date
GROUP BY d.region_id, d.date
