WITH
-- include: _clean
,
-- include: _grid
SELECT cell_id, min_lon, min_lat, max_lon, max_lat FROM cells
