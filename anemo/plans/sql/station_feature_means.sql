-- Mean of each feature over station 92's clean rows, speeds in mph.
WITH clean AS (SELECT air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, relative_humidity FROM readings WHERE station_id = 92 AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity))
SELECT 'air_pressure' AS feature, avg(air_pressure) AS mean FROM clean UNION ALL
SELECT 'air_temp' AS feature, avg(air_temp) AS mean FROM clean UNION ALL
SELECT 'avg_wind_direction' AS feature, avg(avg_wind_direction) AS mean FROM clean UNION ALL
SELECT 'avg_wind_speed' AS feature, avg(avg_wind_speed) AS mean FROM clean UNION ALL
SELECT 'max_wind_direction' AS feature, avg(max_wind_direction) AS mean FROM clean UNION ALL
SELECT 'max_wind_speed' AS feature, avg(max_wind_speed) AS mean FROM clean UNION ALL
SELECT 'relative_humidity' AS feature, avg(relative_humidity) AS mean FROM clean
