-- Row 1 of the station 92 query (earliest reading, nothing dropped).
SELECT obs_id, air_pressure, air_temp, avg_wind_direction, avg_wind_speed, max_wind_direction, max_wind_speed, relative_humidity, row_number FROM (
  SELECT obs_id, air_pressure, air_temp, avg_wind_direction, avg_wind_speed, max_wind_direction, max_wind_speed, relative_humidity, CAST(row_number() OVER (ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS BIGINT) AS row_number
  FROM readings WHERE station_id = 92
) s WHERE row_number = 1
