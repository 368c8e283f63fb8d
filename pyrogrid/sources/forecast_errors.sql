WITH
-- include: _fetches
SELECT response_id, region_id, lat, lon, CASE WHEN point_status IS NULL THEN 'point lookup: no response' WHEN point_status <> 200 THEN 'point lookup: HTTP ' || point_status WHEN NOT point_ok THEN 'point lookup: invalid JSON body' WHEN forecast_status IS NULL THEN 'hourly forecast: no response' WHEN forecast_status <> 200 THEN 'hourly forecast: HTTP ' || forecast_status WHEN NOT forecast_ok THEN 'hourly forecast: invalid JSON body' END AS error FROM fetches WHERE (point_status IS NULL OR point_status <> 404) AND NOT (point_status = 200 AND point_ok AND forecast_status = 200 AND forecast_ok)
