WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
SELECT date, region_id, count(*) AS cells_scored, count(*) FILTER (WHERE predicted_fire_next_day = 1) AS predicted_positive, avg(score) AS mean_score, max(score) AS max_score FROM predictions GROUP BY date, region_id
