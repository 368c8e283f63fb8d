WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict_unburned
SELECT * FROM predictions
