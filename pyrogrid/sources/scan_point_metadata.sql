WITH
-- include: _fetches
SELECT response_id, region_id, json_extract_string(point_body, '$.properties.forecastHourly') AS forecast_hourly_url, json_extract_string(point_body, '$.properties.gridId') AS grid_id, TRY_CAST(json_extract(point_body, '$.properties.gridX') AS INTEGER) AS grid_x, TRY_CAST(json_extract(point_body, '$.properties.gridY') AS INTEGER) AS grid_y FROM fetches WHERE point_status = 200 AND point_ok
