WITH
-- include: _clean
,
-- include: _grid
SELECT cell_id, region_id, min_lon, min_lat, max_lon, max_lat, (min_lon + max_lon) / 2.0 AS center_lon, (min_lat + max_lat) / 2.0 AS center_lat, cell_id AS partition_rank FROM cells
