WITH
-- include: _clean
,
-- include: _grid
SELECT date, target_date FROM dates WHERE target_date IS NOT NULL
