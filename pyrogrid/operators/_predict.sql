-- Shared CTE: scored next-observed-day predictions from the CTEs of _clean and _grid.
wx AS (
  SELECT region_id, date AS target_date,
         CASE WHEN isnan(temp_mean) THEN 0.0 ELSE coalesce(temp_mean, 0.0) END AS temp_mean,
         CASE WHEN isnan(temp_max) THEN 0.0 ELSE coalesce(temp_max, 0.0) END AS temp_max,
         CASE WHEN isnan(wind_speed_mean) THEN 0.0 ELSE coalesce(wind_speed_mean, 0.0) END AS wind_speed_mean,
         CASE WHEN isnan(wind_speed_max) THEN 0.0 ELSE coalesce(wind_speed_max, 0.0) END AS wind_speed_max,
         CASE WHEN isnan(wind_dir_mean) THEN 0.0 ELSE coalesce(wind_dir_mean, 0.0) END AS wind_dir_mean
  FROM weather_daily
),
feats AS (
  SELECT d.*, CAST(coalesce(n.burning_neighbors, 0) AS BIGINT) AS burning_neighbors, t.target_date
  FROM daily d LEFT JOIN neighbors n ON d.date = n.date AND d.cell_id = n.cell_id
  JOIN dates t ON d.date = t.date WHERE t.target_date IS NOT NULL
),
scored AS (
  SELECT f.*, coalesce(w.temp_mean, 0.0) AS temp_mean, coalesce(w.temp_max, 0.0) AS temp_max,
         coalesce(w.wind_speed_mean, 0.0) AS wind_speed_mean, coalesce(w.wind_speed_max, 0.0) AS wind_speed_max,
         coalesce(w.wind_dir_mean, 0.0) AS wind_dir_mean
  FROM feats f LEFT JOIN wx w ON f.region_id = w.region_id AND f.target_date = w.target_date
),
predictions AS (
  SELECT date, target_date, region_id, cell_id, hotspot_count AS current_hotspot_count, burning_neighbors,
         avg_frp, max_frp, avg_brightness, high_conf_count, temp_mean, temp_max, wind_speed_mean, wind_speed_max,
         wind_dir_mean, score, CAST(CASE WHEN score >= 15.0::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS predicted_fire_next_day
  FROM (SELECT *, 1.5::DOUBLE * burning_neighbors + 1.5::DOUBLE * hotspot_count + 0.08::DOUBLE * avg_frp
                  + 0.02::DOUBLE * max_frp + 0.01::DOUBLE * avg_brightness + 0.5::DOUBLE * high_conf_count
                  + 0.25::DOUBLE * nominal_or_high_count + 0.04::DOUBLE * temp_max + 0.12::DOUBLE * wind_speed_max AS score
        FROM scored)
)
