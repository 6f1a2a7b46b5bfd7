-- Station 92 numbered by time before cleaning, then complete rows only, speeds in mph.
SELECT obs_id, obs_ts, row_number, air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, relative_humidity
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS BIGINT) AS row_number
  FROM readings WHERE station_id = 92
) s
WHERE air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
