WITH per_file AS (
  SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header_line,
         count(*) FILTER (WHERE line_no > 1 AND NOT regexp_full_match(line, '[ \t\n\r\x0B\x0C]*')) AS data_lines
  FROM detection_files GROUP BY file_path
),
h AS (
  SELECT *, CASE WHEN header_line IS NOT NULL THEN
              list_transform(string_split(header_line, ','), lambda x: lower(regexp_replace(x, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g'))) END AS header
  FROM per_file
),
m AS (
  SELECT file_path, (file_path LIKE '%.csv' OR file_path LIKE '%.txt') AS readable, header,
         CASE WHEN header IS NULL THEN ['latitude', 'longitude', 'acq_date', 'acq_time']
              ELSE list_filter(['latitude', 'longitude', 'acq_date', 'acq_time'], lambda x: NOT list_contains(header, x)) END AS missing_required,
         data_lines
  FROM h
)
SELECT file_path, readable, header, missing_required, data_lines, readable AND len(missing_required) = 0 AS accepted FROM m
