WITH
-- include: _clean
,
-- include: _grid
SELECT a.region_id, a.cell_id, degrees(atan(sinh((asinh(tan(radians(c.min_lat))) + asinh(tan(radians(c.max_lat)))) / 2.0))) AS center_lat, (c.min_lon + c.max_lon) / 2.0 AS center_lon FROM (SELECT region_id, min(cell_id) AS cell_id FROM assigned GROUP BY region_id) a JOIN cells c ON a.cell_id = c.cell_id
