WITH
-- include: _clean
,
-- include: _grid
, nb AS (SELECT a.region_id, a.cell_id, b.cell_id AS nbr, b.region_id AS nbr_region FROM cells a JOIN cells b ON b.c BETWEEN a.c - 1 AND a.c + 1 AND b.r BETWEEN a.r - 1 AND a.r + 1 AND a.cell_id <> b.cell_id), boundary AS (SELECT DISTINCT region_id, cell_id FROM nb WHERE region_id <> nbr_region), halo AS (SELECT region_id, nbr AS halo_cell_id, nbr_region AS halo_owner_region, cell_id AS touches_owned_cell_id FROM nb WHERE region_id <> nbr_region), bact AS (SELECT d.region_id AS source_region_id, d.date, d.cell_id, d.hotspot_count, d.avg_frp, d.max_frp, d.avg_brightness, d.max_brightness, d.high_conf_count, d.nominal_or_high_count, 1 AS is_active FROM daily d JOIN boundary b ON b.region_id = d.region_id AND b.cell_id = d.cell_id), hact AS (SELECT h.region_id, a.date, a.cell_id, 1 AS is_active FROM bact a JOIN halo h ON h.halo_cell_id = a.cell_id AND h.halo_owner_region = a.source_region_id), vis AS (SELECT DISTINCT date, cell_id, region_id, 1 AS is_active FROM (SELECT date, cell_id, region_id FROM daily UNION ALL SELECT date, cell_id, region_id FROM hact)), nact AS (SELECT v.date, v.region_id, e.cell_id, v.cell_id AS active_neighbor_cell_id FROM vis v JOIN nb e ON e.nbr = v.cell_id) SELECT source_region_id, date, cell_id, hotspot_count, avg_frp, max_frp, avg_brightness, max_brightness, high_conf_count, nominal_or_high_count, CAST(is_active AS INTEGER) AS is_active FROM bact
