-- Each non-null station's earliest reading, null times last, ties by obs_id.
SELECT station_id, obs_id, obs_ts, air_pressure, air_temp, avg_wind_direction, avg_wind_speed, max_wind_direction, max_wind_speed, relative_humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rn
  FROM readings WHERE station_id IS NOT NULL
) s WHERE rn = 1
