WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
, t AS (SELECT DISTINCT target_date FROM dates WHERE target_date IS NOT NULL), g AS (SELECT target_date, CAST(r AS INTEGER) AS region_id FROM t, range(1, 4) x(r)) SELECT g.target_date, g.region_id, count(w.region_id) AS weather_rows FROM g LEFT JOIN weather_daily w ON w.region_id = g.region_id AND w.date = g.target_date GROUP BY g.target_date, g.region_id
