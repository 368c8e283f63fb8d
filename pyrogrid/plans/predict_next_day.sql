WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
SELECT * FROM predictions
