-- Station 92: obs_id, obs_ts and row numbers by time, nulls last, ties by obs_id.
SELECT obs_id, obs_ts, CAST(row_number() OVER (ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS BIGINT) AS row_number
FROM readings WHERE station_id = 92
