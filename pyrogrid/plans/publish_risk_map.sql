WITH
-- include: _fetches
,
weather_daily AS (
  SELECT region_id, date, avg(temperature) AS temp_mean, max(temperature) AS temp_max, avg(wind_speed_mph) AS wind_speed_mean,
         max(wind_speed_mph) AS wind_speed_max, avg(wind_dir_deg) AS wind_dir_mean
  FROM history GROUP BY region_id, date
),
-- include: _clean
,
-- include: _grid
,
-- include: _predict
SELECT p.*, c.min_lon, c.min_lat, c.max_lon, c.max_lat FROM predictions p JOIN cells c ON c.cell_id = p.cell_id
