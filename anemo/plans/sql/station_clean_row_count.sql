-- Rows of station 92 with none of the seven measures null or NaN.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM readings
WHERE station_id = 92 AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
