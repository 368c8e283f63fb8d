WITH
-- include: _clean
,
-- include: _grid
SELECT DISTINCT cell_id, region_id FROM assigned
