-- One row per obs_id; rows sharing an obs_id are identical copies.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY obs_id) AS rn FROM readings) d WHERE rn = 1
