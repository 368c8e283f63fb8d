WITH
-- include: _clean
,
-- include: _grid
, ring AS (SELECT dc, dr FROM range(-2, 3) a(dc), range(-2, 3) b(dr) WHERE greatest(abs(dc), abs(dr)) = 2) SELECT v.date, CAST(v.cid AS BIGINT) AS cell_id, CAST((v.cid * 3) // (d.n_cols * d.n_rows) + 1 AS INTEGER) AS region_id, count(DISTINCT v.src) AS two_hop_burning_neighbors FROM (SELECT a.date, ((a.cell_id // d.n_rows) + o.dc) * d.n_rows + (a.cell_id % d.n_rows) + o.dr AS cid, a.cell_id AS src FROM daily a, ring o, dims d WHERE (a.cell_id // d.n_rows) + o.dc BETWEEN 0 AND d.n_cols - 1 AND (a.cell_id % d.n_rows) + o.dr BETWEEN 0 AND d.n_rows - 1) v, dims d GROUP BY v.date, v.cid, d.n_cols, d.n_rows
