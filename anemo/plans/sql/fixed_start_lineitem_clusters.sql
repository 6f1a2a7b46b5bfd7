-- Lineitem's four z-scored measures, centers from the first 5 lines by key and measures, 10 rounds; per non-empty cluster its center, size and cost.
WITH r AS (SELECT row_number() OVER () AS uid, * FROM lineitem WHERE l_quantity IS NOT NULL AND NOT isnan(l_quantity) AND l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice) AND l_discount IS NOT NULL AND NOT isnan(l_discount) AND l_tax IS NOT NULL AND NOT isnan(l_tax)),
     s AS (SELECT avg(l_quantity) AS m0, coalesce(stddev_samp(l_quantity), 0.0) AS s0, avg(l_extendedprice) AS m1, coalesce(stddev_samp(l_extendedprice), 0.0) AS s1, avg(l_discount) AS m2, coalesce(stddev_samp(l_discount), 0.0) AS s2, avg(l_tax) AS m3, coalesce(stddev_samp(l_tax), 0.0) AS s3 FROM r),
     v AS (SELECT r.uid, r.l_orderkey, r.l_linenumber, r.l_quantity, r.l_extendedprice, r.l_discount, r.l_tax, CASE WHEN s.s0 = 0 THEN 0.0 ELSE (r.l_quantity - s.m0) / s.s0 END AS z0, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (r.l_extendedprice - s.m1) / s.s1 END AS z1, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (r.l_discount - s.m2) / s.s2 END AS z2, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (r.l_tax - s.m3) / s.s3 END AS z3 FROM r, s),
     ranked AS (SELECT z0, z1, z2, z3, row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax) AS rk FROM v),
     c0 AS (SELECT CAST(rk - 1 AS INTEGER) AS cluster_id, z0, z1, z2, z3 FROM ranked WHERE rk <= 5 AND (SELECT count(*) FROM v) >= 5),
     a0 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c0 c ON TRUE) q WHERE rn = 1),
     m0 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a0 GROUP BY cluster_id),
     c1 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c0 c LEFT JOIN m0 m ON m.cluster_id = c.cluster_id),
     a1 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c1 c ON TRUE) q WHERE rn = 1),
     m1 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a1 GROUP BY cluster_id),
     c2 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c1 c LEFT JOIN m1 m ON m.cluster_id = c.cluster_id),
     a2 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c2 c ON TRUE) q WHERE rn = 1),
     m2 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a2 GROUP BY cluster_id),
     c3 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c2 c LEFT JOIN m2 m ON m.cluster_id = c.cluster_id),
     a3 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c3 c ON TRUE) q WHERE rn = 1),
     m3 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a3 GROUP BY cluster_id),
     c4 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c3 c LEFT JOIN m3 m ON m.cluster_id = c.cluster_id),
     a4 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c4 c ON TRUE) q WHERE rn = 1),
     m4 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a4 GROUP BY cluster_id),
     c5 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c4 c LEFT JOIN m4 m ON m.cluster_id = c.cluster_id),
     a5 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c5 c ON TRUE) q WHERE rn = 1),
     m5 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a5 GROUP BY cluster_id),
     c6 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c5 c LEFT JOIN m5 m ON m.cluster_id = c.cluster_id),
     a6 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c6 c ON TRUE) q WHERE rn = 1),
     m6 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a6 GROUP BY cluster_id),
     c7 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c6 c LEFT JOIN m6 m ON m.cluster_id = c.cluster_id),
     a7 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c7 c ON TRUE) q WHERE rn = 1),
     m7 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a7 GROUP BY cluster_id),
     c8 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c7 c LEFT JOIN m7 m ON m.cluster_id = c.cluster_id),
     a8 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c8 c ON TRUE) q WHERE rn = 1),
     m8 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a8 GROUP BY cluster_id),
     c9 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c8 c LEFT JOIN m8 m ON m.cluster_id = c.cluster_id),
     a9 AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c9 c ON TRUE) q WHERE rn = 1),
     m9 AS (SELECT cluster_id, avg(z0) AS z0, avg(z1) AS z1, avg(z2) AS z2, avg(z3) AS z3 FROM a9 GROUP BY cluster_id),
     c10 AS (SELECT c.cluster_id, coalesce(m.z0, c.z0) AS z0, coalesce(m.z1, c.z1) AS z1, coalesce(m.z2, c.z2) AS z2, coalesce(m.z3, c.z3) AS z3 FROM c9 c LEFT JOIN m9 m ON m.cluster_id = c.cluster_id),
     fin AS (SELECT * EXCLUDE (rn) FROM (SELECT v.uid, v.z0, v.z1, v.z2, v.z3, c.cluster_id, (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3) AS sq_dist, row_number() OVER (PARTITION BY v.uid ORDER BY (v.z0 - c.z0) * (v.z0 - c.z0) + (v.z1 - c.z1) * (v.z1 - c.z1) + (v.z2 - c.z2) * (v.z2 - c.z2) + (v.z3 - c.z3) * (v.z3 - c.z3), c.cluster_id) AS rn FROM v JOIN c10 c ON TRUE) q WHERE rn = 1)
SELECT c.cluster_id, [c.z0, c.z1, c.z2, c.z3] AS center, CAST(count(*) AS BIGINT) AS size, sum(f.sq_dist) AS cost
FROM fin f JOIN c10 c ON f.cluster_id = c.cluster_id GROUP BY c.cluster_id, c.z0, c.z1, c.z2, c.z3
