-- Per station and feature: rows, mean and sample stddev over clean rows, speeds in mph.
WITH clean AS (SELECT station_id, air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, relative_humidity FROM readings WHERE station_id IS NOT NULL AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity))
SELECT station_id, 'air_pressure' AS feature, CAST(count(*) AS BIGINT) AS n, avg(air_pressure) AS mean, coalesce(stddev_samp(air_pressure), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'air_temp' AS feature, CAST(count(*) AS BIGINT) AS n, avg(air_temp) AS mean, coalesce(stddev_samp(air_temp), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'avg_wind_direction' AS feature, CAST(count(*) AS BIGINT) AS n, avg(avg_wind_direction) AS mean, coalesce(stddev_samp(avg_wind_direction), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'avg_wind_speed' AS feature, CAST(count(*) AS BIGINT) AS n, avg(avg_wind_speed) AS mean, coalesce(stddev_samp(avg_wind_speed), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'max_wind_direction' AS feature, CAST(count(*) AS BIGINT) AS n, avg(max_wind_direction) AS mean, coalesce(stddev_samp(max_wind_direction), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'max_wind_speed' AS feature, CAST(count(*) AS BIGINT) AS n, avg(max_wind_speed) AS mean, coalesce(stddev_samp(max_wind_speed), 0.0) AS stddev FROM clean GROUP BY station_id UNION ALL
SELECT station_id, 'relative_humidity' AS feature, CAST(count(*) AS BIGINT) AS n, avg(relative_humidity) AS mean, coalesce(stddev_samp(relative_humidity), 0.0) AS stddev FROM clean GROUP BY station_id
