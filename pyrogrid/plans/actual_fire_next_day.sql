WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
SELECT p.*, CAST(CASE WHEN d.cell_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS actual_fire_next_day FROM predictions p LEFT JOIN daily d ON d.date = p.target_date AND d.cell_id = p.cell_id
