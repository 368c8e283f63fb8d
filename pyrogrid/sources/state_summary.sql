WITH
-- include: _states
SELECT * FROM (SELECT count(*) AS states, (SELECT state FROM chosen WHERE severity_score IS NOT NULL ORDER BY severity_score DESC, state LIMIT 1) AS top_state, (SELECT severity_score FROM chosen WHERE severity_score IS NOT NULL ORDER BY severity_score DESC, state LIMIT 1) AS top_score, CAST(sum(hotspot_count) AS BIGINT) AS hotspot_total, count(*) FILTER (WHERE severity_class = 'Critical') AS critical_count, avg(severity_score) AS avg_score FROM chosen) WHERE states > 0
