-- obs_id, station_id and the seven measures of every complete reading as a double list.
SELECT obs_id, station_id, [CAST(air_pressure AS DOUBLE), CAST(air_temp AS DOUBLE), CAST(avg_wind_direction AS DOUBLE), CAST(avg_wind_speed AS DOUBLE), CAST(max_wind_direction AS DOUBLE), CAST(max_wind_speed AS DOUBLE), CAST(relative_humidity AS DOUBLE)] AS features
FROM readings WHERE air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
