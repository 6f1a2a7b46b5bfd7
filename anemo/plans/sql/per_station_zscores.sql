-- Every clean reading z-scored with its own station's statistics, speeds in mph.
WITH r AS (SELECT station_id, obs_id, air_pressure, air_temp, avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, relative_humidity FROM readings WHERE station_id IS NOT NULL AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)),
     s AS (SELECT station_id, avg(air_pressure) AS m0, coalesce(stddev_samp(air_pressure), 0.0) AS s0, avg(air_temp) AS m1, coalesce(stddev_samp(air_temp), 0.0) AS s1, avg(avg_wind_direction) AS m2, coalesce(stddev_samp(avg_wind_direction), 0.0) AS s2, avg(avg_wind_speed) AS m3, coalesce(stddev_samp(avg_wind_speed), 0.0) AS s3, avg(max_wind_direction) AS m4, coalesce(stddev_samp(max_wind_direction), 0.0) AS s4, avg(max_wind_speed) AS m5, coalesce(stddev_samp(max_wind_speed), 0.0) AS s5, avg(relative_humidity) AS m6, coalesce(stddev_samp(relative_humidity), 0.0) AS s6 FROM r GROUP BY station_id)
SELECT r.station_id, r.obs_id, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE (CAST(r.air_pressure AS DOUBLE) - s.m0) / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (CAST(r.air_temp AS DOUBLE) - s.m1) / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (CAST(r.avg_wind_direction AS DOUBLE) - s.m2) / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (CAST(r.avg_wind_speed AS DOUBLE) - s.m3) / s.s3 END, CASE WHEN s.s4 = 0 THEN 0.0 ELSE (CAST(r.max_wind_direction AS DOUBLE) - s.m4) / s.s4 END, CASE WHEN s.s5 = 0 THEN 0.0 ELSE (CAST(r.max_wind_speed AS DOUBLE) - s.m5) / s.s5 END, CASE WHEN s.s6 = 0 THEN 0.0 ELSE (CAST(r.relative_humidity AS DOUBLE) - s.m6) / s.s6 END] AS features FROM r JOIN s USING (station_id)
