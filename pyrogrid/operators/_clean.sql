-- Shared CTEs: raw detections typed and cleaned (default study box).
ws AS (
  SELECT *,
    regexp_replace(latitude,   '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_latitude,
    regexp_replace(longitude,  '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_longitude,
    regexp_replace(bright_ti4, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_bright_ti4,
    regexp_replace(scan,       '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_scan,
    regexp_replace(track,      '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_track,
    regexp_replace(bright_ti5, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_bright_ti5,
    regexp_replace(frp,        '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_frp,
    regexp_replace(acq_date,   '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_acq_date,
    regexp_replace(acq_time,   '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g') AS t_acq_time,
    coalesce(lower(regexp_replace(confidence, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g')), 'nan') AS t_confidence
  FROM fire_detections
),
nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_latitude AS DOUBLE)) THEN TRY_CAST(t_latitude AS DOUBLE) END AS n_latitude,
    CASE WHEN regexp_full_match(t_longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_longitude AS DOUBLE)) THEN TRY_CAST(t_longitude AS DOUBLE) END AS n_longitude,
    CASE WHEN regexp_full_match(t_bright_ti4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_bright_ti4 AS DOUBLE)) THEN TRY_CAST(t_bright_ti4 AS DOUBLE) END AS n_bright_ti4,
    CASE WHEN regexp_full_match(t_scan, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_scan AS DOUBLE)) THEN TRY_CAST(t_scan AS DOUBLE) END AS n_scan,
    CASE WHEN regexp_full_match(t_track, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_track AS DOUBLE)) THEN TRY_CAST(t_track AS DOUBLE) END AS n_track,
    CASE WHEN regexp_full_match(t_bright_ti5, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_bright_ti5 AS DOUBLE)) THEN TRY_CAST(t_bright_ti5 AS DOUBLE) END AS n_bright_ti5,
    CASE WHEN regexp_full_match(t_frp, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_frp AS DOUBLE)) THEN TRY_CAST(t_frp AS DOUBLE) END AS n_frp,
    regexp_replace(split_part(t_acq_time, '.', 1), '[^0-9]', '', 'g') AS tm_digits,
    split_part(t_acq_time, ':', 1) AS tm_p1,
    split_part(t_acq_time, ':', 2) AS tm_p2
  FROM ws
),
pads AS (
  SELECT *,
    CASE WHEN length(tm_digits) >= 4 THEN tm_digits ELSE lpad(tm_digits, 4, '0') END AS tm_pad,
    CASE WHEN length(tm_p1) >= 2 THEN tm_p1 ELSE lpad(tm_p1, 2, '0') END AS tm_q1,
    CASE WHEN length(tm_p2) >= 2 THEN tm_p2 ELSE lpad(tm_p2, 2, '0') END AS tm_q2
  FROM nums
),
norm AS (
  SELECT *,
    CASE WHEN t_acq_time IS NULL OR t_acq_time IN ('', 'nan', 'NaN', 'None') THEN NULL
         WHEN contains(t_acq_time, ':') THEN tm_q1 || ':' || tm_q2
         WHEN tm_digits <> '' AND TRY_CAST(substr(tm_pad, 1, 2) AS INTEGER) BETWEEN 0 AND 23
              AND TRY_CAST(substr(tm_pad, 3) AS INTEGER) BETWEEN 0 AND 59
         THEN substr(tm_pad, 1, 2) || ':' || substr(tm_pad, 3) END AS acq_time_norm
  FROM pads
),
typed AS (
  SELECT n_latitude AS latitude, n_longitude AS longitude, n_bright_ti4 AS bright_ti4, n_scan AS scan,
         n_track AS track, t_acq_date AS acq_date, acq_time, satellite, instrument, t_confidence AS confidence,
         version, n_bright_ti5 AS bright_ti5, n_frp AS frp, daynight, source_api, landed_at, acq_time_norm,
         CASE WHEN regexp_full_match(t_acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND regexp_full_match(acq_time_norm, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN try_strptime(t_acq_date || ' ' || acq_time_norm, '%Y-%m-%d %H:%M') END AS "timestamp"
  FROM norm
),
clean AS (
  SELECT latitude, longitude, coalesce(bright_ti4, 0.0) AS bright_ti4, scan, track, acq_date, acq_time,
         satellite, instrument, confidence, version, bright_ti5, coalesce(frp, 0.0) AS frp, daynight,
         source_api, landed_at, acq_time_norm, "timestamp", CAST("timestamp" AS DATE) AS date
  FROM typed
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NOT NULL
    AND longitude BETWEEN -125.0 AND -66.0 AND latitude BETWEEN 24.0 AND 50.0
)
