WITH
-- include: _clean
SELECT source_api, count(*) AS rows_in, count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS bad_coordinates, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NULL) AS bad_time, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NOT NULL AND NOT (longitude BETWEEN -125.0 AND -66.0 AND latitude BETWEEN 24.0 AND 50.0)) AS outside_box, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NOT NULL AND longitude BETWEEN -125.0 AND -66.0 AND latitude BETWEEN 24.0 AND 50.0) AS rows_kept FROM typed GROUP BY source_api
