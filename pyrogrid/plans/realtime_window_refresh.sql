WITH
-- include: _clean
,
win AS (SELECT * FROM clean WHERE date >= (SELECT max(date) FROM clean) - 2),
-- include: _grid_window
,
-- include: _predict
SELECT * FROM predictions
