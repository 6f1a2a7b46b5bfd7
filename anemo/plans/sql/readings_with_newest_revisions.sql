-- Readings, one row per obs_id, with each reading's newest correction applied
-- (highest revision, then latest revised_at); readings known only from corrections included.
WITH b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY obs_id) AS rn FROM readings) d WHERE rn = 1),
     w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY revision DESC, revised_at DESC) AS rn FROM reading_revisions) d WHERE rn = 1)
SELECT coalesce(b.obs_id, w.obs_id) AS obs_id,
       CASE WHEN w.obs_id IS NOT NULL THEN w.station_id ELSE b.station_id END AS station_id,
       CASE WHEN w.obs_id IS NOT NULL THEN w.obs_ts ELSE b.obs_ts END AS obs_ts,
       CASE WHEN w.obs_id IS NOT NULL THEN w.air_pressure ELSE b.air_pressure END AS air_pressure,
       CASE WHEN w.obs_id IS NOT NULL THEN w.air_temp ELSE b.air_temp END AS air_temp,
       CASE WHEN w.obs_id IS NOT NULL THEN w.avg_wind_direction ELSE b.avg_wind_direction END AS avg_wind_direction,
       CASE WHEN w.obs_id IS NOT NULL THEN w.avg_wind_speed ELSE b.avg_wind_speed END AS avg_wind_speed,
       CASE WHEN w.obs_id IS NOT NULL THEN w.max_wind_direction ELSE b.max_wind_direction END AS max_wind_direction,
       CASE WHEN w.obs_id IS NOT NULL THEN w.max_wind_speed ELSE b.max_wind_speed END AS max_wind_speed,
       b.min_wind_direction,
       b.min_wind_speed,
       b.rain_accumulation,
       b.rain_duration,
       CASE WHEN w.obs_id IS NOT NULL THEN w.relative_humidity ELSE b.relative_humidity END AS relative_humidity,
       b.ingested_at,
       w.revision AS revision
FROM b FULL OUTER JOIN w ON b.obs_id = w.obs_id
