WITH
-- include: _states
, top AS (SELECT * FROM chosen WHERE state = (SELECT state FROM chosen WHERE severity_score IS NOT NULL ORDER BY severity_score DESC, state LIMIT 1) ORDER BY severity_score DESC NULLS LAST LIMIT 1) SELECT factor, value FROM (SELECT 'Hotspots' AS factor, CAST(hotspot_count AS DOUBLE) AS value FROM top UNION ALL SELECT 'Avg Temp', avg_temp FROM top UNION ALL SELECT 'Avg Wind', avg_wind_speed FROM top UNION ALL SELECT 'Avg Humidity', avg_humidity FROM top)
