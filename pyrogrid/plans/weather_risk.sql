WITH
-- include: _clean
,
-- include: _grid
,
-- include: _predict
SELECT date, target_date, region_id, cell_id, 0.04::DOUBLE * temp_max + 0.12::DOUBLE * wind_speed_max AS weather_risk FROM predictions
