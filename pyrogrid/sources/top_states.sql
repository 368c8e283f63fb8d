WITH
-- include: _states
SELECT *, CAST(row_number() OVER (ORDER BY severity_score DESC NULLS LAST, state) AS INTEGER) AS rank FROM chosen ORDER BY severity_score DESC NULLS LAST, state LIMIT 10
