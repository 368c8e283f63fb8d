WITH
-- include: _clean
SELECT acq_time, min(acq_time_norm) AS acq_time_norm, count(*) AS rows FROM norm GROUP BY acq_time
