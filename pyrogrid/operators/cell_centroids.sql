WITH
-- include: _clean
,
-- include: _grid
SELECT cell_id, degrees(atan(sinh((asinh(tan(radians(min_lat))) + asinh(tan(radians(max_lat)))) / 2.0))) AS centroid_lat, (min_lon + max_lon) / 2.0 AS centroid_lon FROM cells
