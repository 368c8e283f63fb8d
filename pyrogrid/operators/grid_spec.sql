WITH
-- include: _clean
,
-- include: _grid
SELECT min(min_lon) AS origin_lon, min(min_lat) AS origin_lat, min(round(max_lon - min_lon, 10)) AS cell_width, min(round(max_lat - min_lat, 10)) AS cell_height, CAST(round((max(max_lon) - min(min_lon)) / min(round(max_lon - min_lon, 10))) AS BIGINT) AS n_cols, CAST(round((max(max_lat) - min(min_lat)) / min(round(max_lat - min_lat, 10))) AS BIGINT) AS n_rows FROM cells
