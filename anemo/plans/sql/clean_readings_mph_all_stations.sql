-- Readings with a station and the seven measures present, speeds in mph.
SELECT obs_id, station_id, obs_ts, air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, relative_humidity, ingested_at FROM readings
WHERE station_id IS NOT NULL AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
