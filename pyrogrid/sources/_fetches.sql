-- Shared CTEs: one row per fetch, with JSON validity of both bodies and the good fetches.
fetches AS (
  SELECT *, coalesce(json_valid(point_body), false) AS point_ok, coalesce(json_valid(forecast_body), false) AS forecast_ok
  FROM (SELECT DISTINCT * FROM forecast_responses)
),
good AS (
  SELECT * FROM fetches WHERE point_status = 200 AND point_ok AND forecast_status = 200 AND forecast_ok
),
periods AS (
  SELECT response_id, region_id, CAST(i + 1 AS INTEGER) AS period_index,
         json_extract_string(p, '$.startTime') AS start_time,
         TRY_CAST(json_extract(p, '$.temperature') AS DOUBLE) AS temperature,
         json_extract_string(p, '$.windSpeed') AS wind_speed,
         json_extract_string(p, '$.windDirection') AS wind_direction
  FROM (SELECT response_id, region_id, i, json_extract(arr, '$[' || i || ']') AS p
        FROM (SELECT response_id, region_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i
              FROM (SELECT response_id, region_id, json_extract(forecast_body, '$.properties.periods') AS arr FROM good)
              WHERE json_type(arr) = 'ARRAY'))
),
hourly AS (
  SELECT region_id, response_id, period_index, TRY_CAST(start_time AS TIMESTAMPTZ) AS "timestamp",
         TRY_CAST(substr(start_time, 1, 10) AS DATE) AS date, temperature,
         list_avg(list_transform(regexp_extract_all(wind_speed, '([0-9]+([.][0-9]+)?)', 1), lambda x: CAST(x AS DOUBLE))) AS wind_speed_mph,
         CASE upper(regexp_replace(wind_direction, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g'))
           WHEN 'N' THEN 0.0 WHEN 'NNE' THEN 22.5 WHEN 'NE' THEN 45.0 WHEN 'ENE' THEN 67.5
           WHEN 'E' THEN 90.0 WHEN 'ESE' THEN 112.5 WHEN 'SE' THEN 135.0 WHEN 'SSE' THEN 157.5
           WHEN 'S' THEN 180.0 WHEN 'SSW' THEN 202.5 WHEN 'SW' THEN 225.0 WHEN 'WSW' THEN 247.5
           WHEN 'W' THEN 270.0 WHEN 'WNW' THEN 292.5 WHEN 'NW' THEN 315.0 WHEN 'NNW' THEN 337.5 END::DOUBLE AS wind_dir_deg
  FROM periods
  WHERE regexp_matches(start_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
    AND TRY_CAST(start_time AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(substr(start_time, 1, 10) AS DATE) IS NOT NULL
),
history AS (
  SELECT region_id, "timestamp", date, temperature, wind_speed_mph, wind_dir_deg, fetched_at, response_id
  FROM (SELECT h.*, f.fetched_at,
               row_number() OVER (PARTITION BY h.region_id, h."timestamp"
                                  ORDER BY f.fetched_at DESC, h.response_id DESC, h.period_index DESC) AS rn
        FROM hourly h JOIN fetches f ON f.response_id = h.response_id)
  WHERE rn = 1
)
