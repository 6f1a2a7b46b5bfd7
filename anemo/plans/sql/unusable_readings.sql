-- Readings missing a station, a time or one of the seven measures, with the failing columns in check order.
SELECT obs_id, station_id, obs_ts, bad_columns FROM (
  SELECT obs_id, station_id, obs_ts, list_filter([CASE WHEN station_id IS NULL THEN 'station_id' END, CASE WHEN obs_ts IS NULL THEN 'obs_ts' END, CASE WHEN air_pressure IS NULL OR isnan(air_pressure) THEN 'air_pressure' END, CASE WHEN air_temp IS NULL OR isnan(air_temp) THEN 'air_temp' END, CASE WHEN avg_wind_direction IS NULL THEN 'avg_wind_direction' END, CASE WHEN avg_wind_speed IS NULL OR isnan(avg_wind_speed) THEN 'avg_wind_speed' END, CASE WHEN max_wind_direction IS NULL THEN 'max_wind_direction' END, CASE WHEN max_wind_speed IS NULL OR isnan(max_wind_speed) THEN 'max_wind_speed' END, CASE WHEN relative_humidity IS NULL OR isnan(relative_humidity) THEN 'relative_humidity' END], lambda x: x IS NOT NULL) AS bad_columns FROM readings
) q WHERE len(bad_columns) > 0
