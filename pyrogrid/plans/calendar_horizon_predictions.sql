WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict_calendar
SELECT * FROM predictions
