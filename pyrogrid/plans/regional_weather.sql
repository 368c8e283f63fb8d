WITH
-- include: _fetches
,
-- include: _clean
,
-- include: _grid
, latest AS (SELECT region_id, arg_max(response_id, (fetched_at, response_id)) AS response_id FROM good WHERE region_id IN (SELECT DISTINCT region_id FROM assigned) GROUP BY region_id) SELECT region_id, date, avg(temperature) AS temp_mean, max(temperature) AS temp_max, avg(wind_speed_mph) AS wind_speed_mean, max(wind_speed_mph) AS wind_speed_max, avg(wind_dir_deg) AS wind_dir_mean FROM hourly WHERE response_id IN (SELECT response_id FROM latest) GROUP BY region_id, date
