WITH
-- include: _clean
,
-- include: _grid
SELECT * FROM assigned
