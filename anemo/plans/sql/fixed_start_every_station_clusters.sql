-- Every station's fixed-start model (k = 4, 10 rounds) on its own z-scored clean vectors; per non-empty cluster its center, size and cost.
WITH n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS row_number FROM readings WHERE station_id IS NOT NULL),
     r AS (SELECT station_id, obs_id, obs_ts, row_number, CAST(air_pressure AS DOUBLE) AS air_pressure, CAST(air_temp AS DOUBLE) AS air_temp, CAST(avg_wind_direction AS DOUBLE) AS avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, CAST(max_wind_direction AS DOUBLE) AS max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, CAST(relative_humidity AS DOUBLE) AS relative_humidity FROM n WHERE air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)),
     s AS (SELECT station_id, avg(air_pressure) AS m0, coalesce(stddev_samp(air_pressure), 0.0) AS s0, avg(air_temp) AS m1, coalesce(stddev_samp(air_temp), 0.0) AS s1, avg(avg_wind_direction) AS m2, coalesce(stddev_samp(avg_wind_direction), 0.0) AS s2, avg(avg_wind_speed) AS m3, coalesce(stddev_samp(avg_wind_speed), 0.0) AS s3, avg(max_wind_direction) AS m4, coalesce(stddev_samp(max_wind_direction), 0.0) AS s4, avg(max_wind_speed) AS m5, coalesce(stddev_samp(max_wind_speed), 0.0) AS s5, avg(relative_humidity) AS m6, coalesce(stddev_samp(relative_humidity), 0.0) AS s6 FROM r GROUP BY station_id),
     v AS (SELECT r.station_id, row_number AS uid, r.obs_id, r.obs_ts, r.row_number, CASE WHEN s.s0 = 0 THEN 0.0 ELSE (r.air_pressure - s.m0) / s.s0 END AS z0, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (r.air_temp - s.m1) / s.s1 END AS z1, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (r.avg_wind_direction - s.m2) / s.s2 END AS z2, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (r.avg_wind_speed - s.m3) / s.s3 END AS z3, CASE WHEN s.s4 = 0 THEN 0.0 ELSE (r.max_wind_direction - s.m4) / s.s4 END AS z4, CASE WHEN s.s5 = 0 THEN 0.0 ELSE (r.max_wind_speed - s.m5) / s.s5 END AS z5, CASE WHEN s.s6 = 0 THEN 0.0 ELSE (r.relative_humidity - s.m6) / s.s6 END AS z6 FROM r JOIN s USING (station_id)),
     ranked AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups AS (SELECT station_id FROM ranked GROUP BY station_id HAVING max(rk) >= 4),
     c0 AS (SELECT ranked.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked JOIN full_groups USING (station_id) WHERE rk <= 4),
     a0 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0 GROUP BY station_id, cluster_id),
     c1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0 c LEFT JOIN m0 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1 GROUP BY station_id, cluster_id),
     c2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1 c LEFT JOIN m1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2 GROUP BY station_id, cluster_id),
     c3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2 c LEFT JOIN m2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3 GROUP BY station_id, cluster_id),
     c4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3 c LEFT JOIN m3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4 GROUP BY station_id, cluster_id),
     c5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4 c LEFT JOIN m4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5 GROUP BY station_id, cluster_id),
     c6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5 c LEFT JOIN m5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6 GROUP BY station_id, cluster_id),
     c7 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6 c LEFT JOIN m6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7 GROUP BY station_id, cluster_id),
     c8 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7 c LEFT JOIN m7 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8 GROUP BY station_id, cluster_id),
     c9 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8 c LEFT JOIN m8 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9 GROUP BY station_id, cluster_id),
     c10 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9 c LEFT JOIN m9 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1)
SELECT c.station_id, c.cluster_id, [c.z0, c.z1, c.z2, c.z3, c.z4, c.z5, c.z6] AS center, CAST(count(*) AS BIGINT) AS size, sum(f.sq_dist) AS cost
FROM fin f JOIN c10 c ON f.station_id = c.station_id AND f.cluster_id = c.cluster_id GROUP BY c.station_id, c.cluster_id, c.z0, c.z1, c.z2, c.z3, c.z4, c.z5, c.z6
