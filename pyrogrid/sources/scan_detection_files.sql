WITH files AS (
  SELECT * FROM detection_files WHERE file_path LIKE '%.csv' OR file_path LIKE '%.txt'
),
hdr AS (
  SELECT file_path, list_transform(string_split(line, ','), lambda x: lower(regexp_replace(x, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g'))) AS header
  FROM files WHERE line_no = 1
),
dat AS (
  SELECT file_path, line_no, string_split(line, ',') AS fields
  FROM files WHERE line_no > 1 AND NOT regexp_full_match(line, '[ \t\n\r\x0B\x0C]*')
),
j AS (SELECT d.*, h.header FROM dat d JOIN hdr h ON d.file_path = h.file_path WHERE len(d.fields) = len(h.header))
SELECT file_path, CAST(line_no AS INTEGER) AS line_no,
  nullif(CASE WHEN coalesce(list_position(header, 'latitude'), 0) > 0 THEN fields[list_position(header, 'latitude')] END, '') AS latitude,
  nullif(CASE WHEN coalesce(list_position(header, 'longitude'), 0) > 0 THEN fields[list_position(header, 'longitude')] END, '') AS longitude,
  nullif(CASE WHEN coalesce(list_position(header, 'bright_ti4'), 0) > 0 THEN fields[list_position(header, 'bright_ti4')] END, '') AS bright_ti4,
  nullif(CASE WHEN coalesce(list_position(header, 'scan'), 0) > 0 THEN fields[list_position(header, 'scan')] END, '') AS scan,
  nullif(CASE WHEN coalesce(list_position(header, 'track'), 0) > 0 THEN fields[list_position(header, 'track')] END, '') AS track,
  nullif(CASE WHEN coalesce(list_position(header, 'acq_date'), 0) > 0 THEN fields[list_position(header, 'acq_date')] END, '') AS acq_date,
  nullif(CASE WHEN coalesce(list_position(header, 'acq_time'), 0) > 0 THEN fields[list_position(header, 'acq_time')] END, '') AS acq_time,
  nullif(CASE WHEN coalesce(list_position(header, 'satellite'), 0) > 0 THEN fields[list_position(header, 'satellite')] END, '') AS satellite,
  nullif(CASE WHEN coalesce(list_position(header, 'instrument'), 0) > 0 THEN fields[list_position(header, 'instrument')] END, '') AS instrument,
  nullif(CASE WHEN coalesce(list_position(header, 'confidence'), 0) > 0 THEN fields[list_position(header, 'confidence')] END, '') AS confidence,
  nullif(CASE WHEN coalesce(list_position(header, 'version'), 0) > 0 THEN fields[list_position(header, 'version')] END, '') AS version,
  nullif(CASE WHEN coalesce(list_position(header, 'bright_ti5'), 0) > 0 THEN fields[list_position(header, 'bright_ti5')] END, '') AS bright_ti5,
  nullif(CASE WHEN coalesce(list_position(header, 'frp'), 0) > 0 THEN fields[list_position(header, 'frp')] END, '') AS frp,
  nullif(CASE WHEN coalesce(list_position(header, 'daynight'), 0) > 0 THEN fields[list_position(header, 'daynight')] END, '') AS daynight
FROM j
