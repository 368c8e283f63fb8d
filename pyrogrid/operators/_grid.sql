-- Shared CTEs: grid fitted to the clean detections (0.25 degree cells, 3 regions) and binned rows.
dims AS (
  SELECT min_lon, min_lat, max_lon, max_lat,
         CAST(ceil((max_lon - min_lon) / 0.25::DOUBLE) AS BIGINT) AS n_cols,
         CAST(ceil((max_lat - min_lat) / 0.25::DOUBLE) AS BIGINT) AS n_rows
  FROM (SELECT min(longitude) - 0.25::DOUBLE AS min_lon, min(latitude) - 0.25::DOUBLE AS min_lat,
               max(longitude) + 0.25::DOUBLE AS max_lon, max(latitude) + 0.25::DOUBLE AS max_lat FROM clean)
),
cells AS (
  SELECT CAST(i AS BIGINT) AS cell_id, i // n_rows AS c, i % n_rows AS r,
         min_lon + (i // n_rows) * 0.25::DOUBLE AS min_lon, min_lat + (i % n_rows) * 0.25::DOUBLE AS min_lat,
         min_lon + (i // n_rows) * 0.25::DOUBLE + 0.25::DOUBLE AS max_lon,
         min_lat + (i % n_rows) * 0.25::DOUBLE + 0.25::DOUBLE AS max_lat,
         CAST((i * 3) // (n_cols * n_rows) + 1 AS INTEGER) AS region_id
  FROM dims, range(n_cols * n_rows) t(i)
),
gridded AS (
  SELECT k.*, CAST(least(greatest(floor((k.longitude - d.min_lon) / 0.25::DOUBLE), 0), d.n_cols - 1) * d.n_rows
                   + least(greatest(floor((k.latitude - d.min_lat) / 0.25::DOUBLE), 0), d.n_rows - 1) AS BIGINT) AS cell_id
  FROM clean k, dims d
),
assigned AS (
  SELECT g.*, CAST((g.cell_id * 3) // (d.n_cols * d.n_rows) + 1 AS INTEGER) AS region_id FROM gridded g, dims d
),
daily AS (
  SELECT date, cell_id, min(region_id) AS region_id, count(*) AS hotspot_count,
         avg(frp) AS avg_frp, max(frp) AS max_frp, avg(bright_ti4) AS avg_brightness, max(bright_ti4) AS max_brightness,
         count(*) FILTER (WHERE confidence IN ('high', 'h')) AS high_conf_count,
         count(*) FILTER (WHERE confidence IN ('nominal', 'n', 'high', 'h')) AS nominal_or_high_count
  FROM assigned GROUP BY date, cell_id
),
offsets AS (
  SELECT * FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)) t(dc, dr)
),
votes AS (
  SELECT a.date, ((a.cell_id // d.n_rows) + o.dc) * d.n_rows + (a.cell_id % d.n_rows) + o.dr AS cell_id, a.cell_id AS src
  FROM daily a, offsets o, dims d
  WHERE (a.cell_id // d.n_rows) + o.dc BETWEEN 0 AND d.n_cols - 1 AND (a.cell_id % d.n_rows) + o.dr BETWEEN 0 AND d.n_rows - 1
),
neighbors AS (
  SELECT v.date, CAST(v.cell_id AS BIGINT) AS cell_id, CAST((v.cell_id * 3) // (d.n_cols * d.n_rows) + 1 AS INTEGER) AS region_id,
         count(DISTINCT v.src) AS burning_neighbors
  FROM votes v, dims d GROUP BY v.date, v.cell_id, d.n_cols, d.n_rows
),
dates AS (
  SELECT date, lead(date) OVER (ORDER BY date) AS target_date FROM (SELECT DISTINCT date FROM clean)
)
