-- Every station's fixed-start cost for k = 1..6 (10 rounds each), for each station with at least k clean rows.
WITH n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS row_number FROM readings WHERE station_id IS NOT NULL),
     r AS (SELECT station_id, obs_id, obs_ts, row_number, CAST(air_pressure AS DOUBLE) AS air_pressure, CAST(air_temp AS DOUBLE) AS air_temp, CAST(avg_wind_direction AS DOUBLE) AS avg_wind_direction, avg_wind_speed * 2.23694e0 AS avg_wind_speed, CAST(max_wind_direction AS DOUBLE) AS max_wind_direction, max_wind_speed * 2.23694e0 AS max_wind_speed, CAST(relative_humidity AS DOUBLE) AS relative_humidity FROM n WHERE air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)),
     s AS (SELECT station_id, avg(air_pressure) AS m0, coalesce(stddev_samp(air_pressure), 0.0) AS s0, avg(air_temp) AS m1, coalesce(stddev_samp(air_temp), 0.0) AS s1, avg(avg_wind_direction) AS m2, coalesce(stddev_samp(avg_wind_direction), 0.0) AS s2, avg(avg_wind_speed) AS m3, coalesce(stddev_samp(avg_wind_speed), 0.0) AS s3, avg(max_wind_direction) AS m4, coalesce(stddev_samp(max_wind_direction), 0.0) AS s4, avg(max_wind_speed) AS m5, coalesce(stddev_samp(max_wind_speed), 0.0) AS s5, avg(relative_humidity) AS m6, coalesce(stddev_samp(relative_humidity), 0.0) AS s6 FROM r GROUP BY station_id),
     v AS (SELECT r.station_id, row_number AS uid, r.obs_id, r.obs_ts, r.row_number, CASE WHEN s.s0 = 0 THEN 0.0 ELSE (r.air_pressure - s.m0) / s.s0 END AS z0, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (r.air_temp - s.m1) / s.s1 END AS z1, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (r.avg_wind_direction - s.m2) / s.s2 END AS z2, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (r.avg_wind_speed - s.m3) / s.s3 END AS z3, CASE WHEN s.s4 = 0 THEN 0.0 ELSE (r.max_wind_direction - s.m4) / s.s4 END AS z4, CASE WHEN s.s5 = 0 THEN 0.0 ELSE (r.max_wind_speed - s.m5) / s.s5 END AS z5, CASE WHEN s.s6 = 0 THEN 0.0 ELSE (r.relative_humidity - s.m6) / s.s6 END AS z6 FROM r JOIN s USING (station_id)),
     ranked_k1 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k1 AS (SELECT station_id FROM ranked_k1 GROUP BY station_id HAVING max(rk) >= 1),
     c0_k1 AS (SELECT ranked_k1.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k1 JOIN full_groups_k1 USING (station_id) WHERE rk <= 1),
     a0_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k1 GROUP BY station_id, cluster_id),
     c1_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k1 c LEFT JOIN m0_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k1 GROUP BY station_id, cluster_id),
     c2_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k1 c LEFT JOIN m1_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k1 GROUP BY station_id, cluster_id),
     c3_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k1 c LEFT JOIN m2_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k1 GROUP BY station_id, cluster_id),
     c4_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k1 c LEFT JOIN m3_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k1 GROUP BY station_id, cluster_id),
     c5_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k1 c LEFT JOIN m4_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k1 GROUP BY station_id, cluster_id),
     c6_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k1 c LEFT JOIN m5_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k1 GROUP BY station_id, cluster_id),
     c7_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k1 c LEFT JOIN m6_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k1 GROUP BY station_id, cluster_id),
     c8_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k1 c LEFT JOIN m7_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k1 GROUP BY station_id, cluster_id),
     c9_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k1 c LEFT JOIN m8_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k1 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k1 GROUP BY station_id, cluster_id),
     c10_k1 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k1 c LEFT JOIN m9_k1 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k1 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     ranked_k2 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k2 AS (SELECT station_id FROM ranked_k2 GROUP BY station_id HAVING max(rk) >= 2),
     c0_k2 AS (SELECT ranked_k2.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k2 JOIN full_groups_k2 USING (station_id) WHERE rk <= 2),
     a0_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k2 GROUP BY station_id, cluster_id),
     c1_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k2 c LEFT JOIN m0_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k2 GROUP BY station_id, cluster_id),
     c2_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k2 c LEFT JOIN m1_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k2 GROUP BY station_id, cluster_id),
     c3_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k2 c LEFT JOIN m2_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k2 GROUP BY station_id, cluster_id),
     c4_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k2 c LEFT JOIN m3_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k2 GROUP BY station_id, cluster_id),
     c5_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k2 c LEFT JOIN m4_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k2 GROUP BY station_id, cluster_id),
     c6_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k2 c LEFT JOIN m5_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k2 GROUP BY station_id, cluster_id),
     c7_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k2 c LEFT JOIN m6_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k2 GROUP BY station_id, cluster_id),
     c8_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k2 c LEFT JOIN m7_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k2 GROUP BY station_id, cluster_id),
     c9_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k2 c LEFT JOIN m8_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k2 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k2 GROUP BY station_id, cluster_id),
     c10_k2 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k2 c LEFT JOIN m9_k2 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k2 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     ranked_k3 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k3 AS (SELECT station_id FROM ranked_k3 GROUP BY station_id HAVING max(rk) >= 3),
     c0_k3 AS (SELECT ranked_k3.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k3 JOIN full_groups_k3 USING (station_id) WHERE rk <= 3),
     a0_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k3 GROUP BY station_id, cluster_id),
     c1_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k3 c LEFT JOIN m0_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k3 GROUP BY station_id, cluster_id),
     c2_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k3 c LEFT JOIN m1_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k3 GROUP BY station_id, cluster_id),
     c3_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k3 c LEFT JOIN m2_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k3 GROUP BY station_id, cluster_id),
     c4_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k3 c LEFT JOIN m3_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k3 GROUP BY station_id, cluster_id),
     c5_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k3 c LEFT JOIN m4_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k3 GROUP BY station_id, cluster_id),
     c6_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k3 c LEFT JOIN m5_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k3 GROUP BY station_id, cluster_id),
     c7_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k3 c LEFT JOIN m6_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k3 GROUP BY station_id, cluster_id),
     c8_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k3 c LEFT JOIN m7_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k3 GROUP BY station_id, cluster_id),
     c9_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k3 c LEFT JOIN m8_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k3 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k3 GROUP BY station_id, cluster_id),
     c10_k3 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k3 c LEFT JOIN m9_k3 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k3 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     ranked_k4 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k4 AS (SELECT station_id FROM ranked_k4 GROUP BY station_id HAVING max(rk) >= 4),
     c0_k4 AS (SELECT ranked_k4.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k4 JOIN full_groups_k4 USING (station_id) WHERE rk <= 4),
     a0_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k4 GROUP BY station_id, cluster_id),
     c1_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k4 c LEFT JOIN m0_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k4 GROUP BY station_id, cluster_id),
     c2_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k4 c LEFT JOIN m1_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k4 GROUP BY station_id, cluster_id),
     c3_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k4 c LEFT JOIN m2_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k4 GROUP BY station_id, cluster_id),
     c4_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k4 c LEFT JOIN m3_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k4 GROUP BY station_id, cluster_id),
     c5_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k4 c LEFT JOIN m4_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k4 GROUP BY station_id, cluster_id),
     c6_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k4 c LEFT JOIN m5_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k4 GROUP BY station_id, cluster_id),
     c7_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k4 c LEFT JOIN m6_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k4 GROUP BY station_id, cluster_id),
     c8_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k4 c LEFT JOIN m7_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k4 GROUP BY station_id, cluster_id),
     c9_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k4 c LEFT JOIN m8_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k4 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k4 GROUP BY station_id, cluster_id),
     c10_k4 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k4 c LEFT JOIN m9_k4 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k4 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     ranked_k5 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k5 AS (SELECT station_id FROM ranked_k5 GROUP BY station_id HAVING max(rk) >= 5),
     c0_k5 AS (SELECT ranked_k5.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k5 JOIN full_groups_k5 USING (station_id) WHERE rk <= 5),
     a0_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k5 GROUP BY station_id, cluster_id),
     c1_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k5 c LEFT JOIN m0_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k5 GROUP BY station_id, cluster_id),
     c2_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k5 c LEFT JOIN m1_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k5 GROUP BY station_id, cluster_id),
     c3_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k5 c LEFT JOIN m2_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k5 GROUP BY station_id, cluster_id),
     c4_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k5 c LEFT JOIN m3_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k5 GROUP BY station_id, cluster_id),
     c5_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k5 c LEFT JOIN m4_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k5 GROUP BY station_id, cluster_id),
     c6_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k5 c LEFT JOIN m5_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k5 GROUP BY station_id, cluster_id),
     c7_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k5 c LEFT JOIN m6_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k5 GROUP BY station_id, cluster_id),
     c8_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k5 c LEFT JOIN m7_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k5 GROUP BY station_id, cluster_id),
     c9_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k5 c LEFT JOIN m8_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k5 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k5 GROUP BY station_id, cluster_id),
     c10_k5 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k5 c LEFT JOIN m9_k5 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k5 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     ranked_k6 AS (SELECT station_id, z0, z1, z2, z3, z4, z5, z6, row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS rk FROM v),
     full_groups_k6 AS (SELECT station_id FROM ranked_k6 GROUP BY station_id HAVING max(rk) >= 6),
     c0_k6 AS (SELECT ranked_k6.station_id, CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3, z4, z5, z6 FROM ranked_k6 JOIN full_groups_k6 USING (station_id) WHERE rk <= 6),
     a0_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c0_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m0_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a0_k6 GROUP BY station_id, cluster_id),
     c1_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c0_k6 c LEFT JOIN m0_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a1_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c1_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m1_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a1_k6 GROUP BY station_id, cluster_id),
     c2_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c1_k6 c LEFT JOIN m1_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a2_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c2_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m2_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a2_k6 GROUP BY station_id, cluster_id),
     c3_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c2_k6 c LEFT JOIN m2_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a3_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c3_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m3_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a3_k6 GROUP BY station_id, cluster_id),
     c4_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c3_k6 c LEFT JOIN m3_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a4_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c4_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m4_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a4_k6 GROUP BY station_id, cluster_id),
     c5_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c4_k6 c LEFT JOIN m4_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a5_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c5_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m5_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a5_k6 GROUP BY station_id, cluster_id),
     c6_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c5_k6 c LEFT JOIN m5_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a6_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c6_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m6_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a6_k6 GROUP BY station_id, cluster_id),
     c7_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c6_k6 c LEFT JOIN m6_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a7_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c7_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m7_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a7_k6 GROUP BY station_id, cluster_id),
     c8_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c7_k6 c LEFT JOIN m7_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a8_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c8_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m8_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a8_k6 GROUP BY station_id, cluster_id),
     c9_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c8_k6 c LEFT JOIN m8_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     a9_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c9_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1),
     m9_k6 AS (SELECT station_id, cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3, avg(z4) AS z4, avg(z5) AS z5, avg(z6) AS z6 FROM a9_k6 GROUP BY station_id, cluster_id),
     c10_k6 AS (SELECT c.station_id, c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3, coalesce(m.z4, c.z4) AS z4, coalesce(m.z5, c.z5) AS z5, coalesce(m.z6, c.z6) AS z6 FROM c9_k6 c LEFT JOIN m9_k6 m ON m.station_id = c.station_id AND m.cluster_id = c.cluster_id),
     fin_k6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.station_id, v.uid, v.z0, v.z1, v.z2, v.z3, v.z4, v.z5, v.z6, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6) AS sq_dist, row_number() OVER (PARTITION BY v.station_id, v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) + (v.z4 - c.z4) * (v.z4 - c.z4) + (v.z5 - c.z5) * (v.z5 - c.z5) + (v.z6 - c.z6) * (v.z6 - c.z6), c.cluster_id) AS rn FROM v JOIN c10_k6 c ON v.station_id = c.station_id AND TRUE) q WHERE rn = 1)
SELECT station_id, CAST(1 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k1 GROUP BY station_id
UNION ALL
SELECT station_id, CAST(2 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k2 GROUP BY station_id
UNION ALL
SELECT station_id, CAST(3 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k3 GROUP BY station_id
UNION ALL
SELECT station_id, CAST(4 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k4 GROUP BY station_id
UNION ALL
SELECT station_id, CAST(5 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k5 GROUP BY station_id
UNION ALL
SELECT station_id, CAST(6 AS INTEGER) AS k, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters, sum(sq_dist) AS cost FROM fin_k6 GROUP BY station_id
