-- Complete readings of known stations, one row per obs_id, with each reading's newest correction applied and speeds in mph.
WITH b AS (SELECT DISTINCT ON (obs_id) * FROM readings),
     w AS (SELECT DISTINCT ON (obs_id) * FROM reading_revisions ORDER BY obs_id, revision DESC, revised_at DESC),
     corrected AS (
       SELECT obs_id, station_id, obs_ts, air_pressure, air_temp, avg_wind_direction, avg_wind_speed,
              max_wind_direction, max_wind_speed, relative_humidity, revision
       FROM w
       UNION ALL
       SELECT obs_id, station_id, obs_ts, air_pressure, air_temp, avg_wind_direction, avg_wind_speed,
              max_wind_direction, max_wind_speed, relative_humidity, NULL
       FROM b WHERE obs_id NOT IN (SELECT obs_id FROM w))
SELECT * REPLACE (avg_wind_speed * 2.23694::DOUBLE AS avg_wind_speed, max_wind_speed * 2.23694::DOUBLE AS max_wind_speed)
FROM corrected
WHERE station_id IS NOT NULL AND avg_wind_direction IS NOT NULL AND max_wind_direction IS NOT NULL
  AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp)
  AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed)
  AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
