WITH
-- include: _clean
,
-- include: _grid
, islands AS (SELECT cell_id, region_id, date, date - CAST(row_number() OVER (PARTITION BY cell_id ORDER BY date) AS INTEGER) AS island FROM daily), runs AS (SELECT cell_id, region_id, island, count(*) AS days, min(date) AS start_d, max(date) AS end_d FROM islands GROUP BY cell_id, region_id, island), ranked AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY days DESC, start_d) AS rn, sum(days) OVER (PARTITION BY cell_id) AS active_days, count(*) OVER (PARTITION BY cell_id) AS runs FROM runs) SELECT cell_id, region_id, CAST(active_days AS BIGINT) AS active_days, runs, days AS longest_run_days, start_d AS longest_run_start, end_d AS longest_run_end FROM ranked WHERE rn = 1
