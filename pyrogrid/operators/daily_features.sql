WITH
-- include: _clean
,
-- include: _grid
SELECT date, cell_id, region_id, hotspot_count, avg_frp, max_frp, avg_brightness, max_brightness, high_conf_count, nominal_or_high_count FROM daily
