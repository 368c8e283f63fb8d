WITH
-- include: _clean
,
-- include: _grid
SELECT date, region_id, count(*) AS detections, count(DISTINCT cell_id) AS active_cells, sum(frp) AS total_frp, max(frp) AS max_frp, avg(bright_ti4) AS mean_brightness, count(*) FILTER (WHERE confidence IN ('high', 'h')) AS high_conf FROM assigned GROUP BY date, region_id
