WITH
-- include: _clean

SELECT min_lon, min_lat, max_lon, max_lat, n_cols, n_rows FROM (SELECT 1) x, (SELECT min(longitude) - 0.25::DOUBLE AS min_lon, min(latitude) - 0.25::DOUBLE AS min_lat, max(longitude) + 0.25::DOUBLE AS max_lon, max(latitude) + 0.25::DOUBLE AS max_lat, CAST(ceil((max(longitude) + 0.25::DOUBLE - (min(longitude) - 0.25::DOUBLE)) / 0.25::DOUBLE) AS BIGINT) AS n_cols, CAST(ceil((max(latitude) + 0.25::DOUBLE - (min(latitude) - 0.25::DOUBLE)) / 0.25::DOUBLE) AS BIGINT) AS n_rows FROM clean) e
