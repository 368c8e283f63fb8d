WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
, lab AS (SELECT p.*, CASE WHEN d.cell_id IS NULL THEN 0 ELSE 1 END AS actual FROM predictions p LEFT JOIN daily d ON d.date = p.target_date AND d.cell_id = p.cell_id), agg AS (SELECT date, count(*) AS predictions, count(*) FILTER (WHERE predicted_fire_next_day = 1) AS predicted_positive, count(*) FILTER (WHERE actual = 1) AS actual_positive, count(*) FILTER (WHERE predicted_fire_next_day = 1 AND actual = 1) AS true_positive FROM lab GROUP BY date) SELECT *, CASE WHEN predicted_positive > 0 THEN true_positive / predicted_positive END AS precision, CASE WHEN actual_positive > 0 THEN true_positive / actual_positive END AS recall FROM agg
