-- Station 92: obs_id, the seven measures and a time-ordered row number.
SELECT obs_id, air_pressure, air_temp, avg_wind_direction, avg_wind_speed, max_wind_direction, max_wind_speed, relative_humidity,
       CAST(row_number() OVER (ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS BIGINT) AS row_number
FROM readings WHERE station_id = 92
