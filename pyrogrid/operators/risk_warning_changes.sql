WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
,
warned AS (
  SELECT date, cell_id, min(region_id) AS region_id, max(predicted_fire_next_day) AS warned, max(score) AS score FROM predictions GROUP BY date, cell_id
),
steps AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM predictions)
),
compared AS (
  SELECT s.date, c.cell_id, coalesce(n.region_id, b.region_id) AS region_id, coalesce(n.warned, 0) AS now, coalesce(b.warned, 0) AS earlier,
         n.score, b.score AS previous_score
  FROM steps s, (SELECT DISTINCT cell_id FROM warned) c
  LEFT JOIN warned n ON n.date = s.date AND n.cell_id = c.cell_id
  LEFT JOIN warned b ON b.date = s.before AND b.cell_id = c.cell_id
)
SELECT date, cell_id, region_id, CASE WHEN now = 1 THEN 'begins' ELSE 'ends' END AS change, score, previous_score FROM compared WHERE now <> earlier
