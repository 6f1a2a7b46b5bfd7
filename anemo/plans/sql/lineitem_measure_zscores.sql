-- Z-scores of four lineitem measures over complete lines.
WITH r AS (SELECT * FROM lineitem WHERE l_quantity IS NOT NULL AND NOT isnan(l_quantity) AND l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice) AND l_discount IS NOT NULL AND NOT isnan(l_discount) AND l_tax IS NOT NULL AND NOT isnan(l_tax)), s AS (SELECT avg(l_quantity) AS m0, coalesce(stddev_samp(l_quantity), 0.0) AS s0, avg(l_extendedprice) AS m1, coalesce(stddev_samp(l_extendedprice), 0.0) AS s1, avg(l_discount) AS m2, coalesce(stddev_samp(l_discount), 0.0) AS s2, avg(l_tax) AS m3, coalesce(stddev_samp(l_tax), 0.0) AS s3 FROM r)
SELECT r.l_orderkey, r.l_linenumber, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE (r.l_quantity - s.m0) / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (r.l_extendedprice - s.m1) / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (r.l_discount - s.m2) / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (r.l_tax - s.m3) / s.s3 END] AS features FROM r, s
