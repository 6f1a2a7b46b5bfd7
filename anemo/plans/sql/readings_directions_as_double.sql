-- Readings with both wind directions as doubles, values kept (factor 1.0).
SELECT obs_id, station_id, obs_ts, air_pressure, air_temp, CAST(avg_wind_direction AS DOUBLE) * 1.0e0 AS avg_wind_direction, avg_wind_speed, CAST(max_wind_direction AS DOUBLE) * 1.0e0 AS max_wind_direction, max_wind_speed, min_wind_direction, min_wind_speed, rain_accumulation, rain_duration, relative_humidity, ingested_at
FROM readings
