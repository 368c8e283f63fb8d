WITH
-- include: _clean
,
-- include: _grid
SELECT cell_id, min(region_id) AS region_id, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days, CAST(sum(hotspot_count) AS BIGINT) AS total_hotspots, max(max_frp) AS max_frp FROM daily GROUP BY cell_id
