WITH
-- include: _clean
,
-- include: _grid
SELECT a.region_id, b.cell_id AS halo_cell_id, b.region_id AS halo_owner_region, a.cell_id AS touches_owned_cell_id FROM cells a JOIN cells b ON b.c BETWEEN a.c - 1 AND a.c + 1 AND b.r BETWEEN a.r - 1 AND a.r + 1 AND a.cell_id <> b.cell_id WHERE a.region_id <> b.region_id
