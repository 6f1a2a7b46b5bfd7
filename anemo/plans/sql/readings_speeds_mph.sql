-- Readings with both wind speeds converted from m/s to mph.
SELECT obs_id, station_id, obs_ts, air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, min_wind_direction, min_wind_speed, rain_accumulation, rain_duration, relative_humidity, ingested_at
FROM readings
