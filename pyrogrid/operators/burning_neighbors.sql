WITH
-- include: _clean
,
-- include: _grid
SELECT date, cell_id, region_id, burning_neighbors FROM neighbors
