-- include: _clean_keep_raw
,
merged AS (
  SELECT latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite, instrument, confidence, version,
         bright_ti5, frp, daynight, source_api, landed_at, acq_time_norm, "timestamp", date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY source_api, latitude, longitude, "timestamp"
          ORDER BY landed_at DESC, r_latitude DESC NULLS LAST, r_longitude DESC NULLS LAST, r_bright_ti4 DESC NULLS LAST,
                   r_scan DESC NULLS LAST, r_track DESC NULLS LAST, r_acq_date DESC NULLS LAST, acq_time DESC NULLS LAST,
                   satellite DESC NULLS LAST, instrument DESC NULLS LAST, r_confidence DESC NULLS LAST, version DESC NULLS LAST,
                   r_bright_ti5 DESC NULLS LAST, r_frp DESC NULLS LAST, daynight DESC NULLS LAST, source_api DESC NULLS LAST) AS rn
        FROM clean)
  WHERE rn = 1
)
