WITH
-- include: _clean
,
-- include: _grid
SELECT a.region_id, a.cell_id, count(*) AS num_foreign_neighbors, array_to_string(list_sort(list_distinct(list(b.region_id))), ',') AS foreign_neighbor_regions FROM cells a JOIN cells b ON b.c BETWEEN a.c - 1 AND a.c + 1 AND b.r BETWEEN a.r - 1 AND a.r + 1 AND a.cell_id <> b.cell_id WHERE a.region_id <> b.region_id GROUP BY a.region_id, a.cell_id
