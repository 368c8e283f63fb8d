WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
, flat AS (SELECT CAST(p.date AS VARCHAR) AS date, CAST(p.target_date AS VARCHAR) AS target_date, CAST(p.region_id AS BIGINT) AS region_id, p.cell_id, CAST(p.current_hotspot_count AS DOUBLE) AS current_hotspot_count, CAST(p.burning_neighbors AS DOUBLE) AS burning_neighbors, p.avg_frp, p.max_frp, p.avg_brightness, CAST(p.high_conf_count AS DOUBLE) AS high_conf_count, p.score, CAST(p.predicted_fire_next_day AS DOUBLE) AS predicted_fire_next_day, c.min_lon, c.min_lat, c.max_lon, c.max_lat, p.temp_mean, p.temp_max, p.wind_speed_mean, p.wind_speed_max, p.wind_dir_mean FROM predictions p JOIN cells c ON c.cell_id = p.cell_id)
SELECT cell_id, date, score AS value_num, CAST(NULL AS VARCHAR) AS value_text, score, current_hotspot_count, avg_frp, max_frp, predicted_fire_next_day FROM flat
