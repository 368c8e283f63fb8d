WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
,
lab AS (
  SELECT p.score, CASE WHEN d.cell_id IS NULL THEN 0 ELSE 1 END AS fire
  FROM predictions p LEFT JOIN daily d ON d.date = p.target_date AND d.cell_id = p.cell_id
),
curve AS (
  SELECT t.threshold, count(*) FILTER (WHERE score >= threshold) AS warnings, count(*) FILTER (WHERE score >= threshold AND fire = 1) AS hits,
         count(*) FILTER (WHERE score < threshold AND fire = 1) AS missed
  FROM (SELECT DISTINCT floor(score) AS threshold FROM lab) t, lab GROUP BY t.threshold
)
SELECT *, hits / warnings AS precision, CASE WHEN hits + missed > 0 THEN hits / (hits + missed) END AS recall FROM curve
