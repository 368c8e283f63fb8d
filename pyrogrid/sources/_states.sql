-- Shared CTEs: the state sheet with known classes and ranks, and the default class filter.
states AS (
  SELECT state, severity_score,
         CASE WHEN severity_class IN ('Low', 'Moderate', 'High', 'Critical') THEN severity_class END AS severity_class,
         CAST(CASE severity_class WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END AS INTEGER) AS class_rank,
         hotspot_count, avg_temp, avg_wind_speed, avg_humidity
  FROM state_severity
),
chosen AS (SELECT * FROM states WHERE severity_class IN ('Low', 'Moderate', 'High', 'Critical'))
