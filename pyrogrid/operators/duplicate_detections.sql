WITH per_feed AS (
  SELECT source_api, count(*) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM fire_detections f2 WHERE f2.source_api = f.source_api)) AS detections,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM fire_detections f3 WHERE f3.source_api = f.source_api)) AS distinct_rows
  FROM fire_detections f GROUP BY source_api
)
SELECT source_api, rows, detections, rows - detections AS redelivered, rows - distinct_rows AS exact_repeats FROM per_feed
