WITH
-- include: _states
SELECT state, CAST(severity_score AS DOUBLE) AS value_num, CAST(NULL AS VARCHAR) AS value_text FROM chosen
