-- Every non-null station numbered by time, nulls last, ties by obs_id.
SELECT station_id, obs_id, obs_ts,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_ts ASC NULLS LAST, obs_id ASC) AS BIGINT) AS row_number
FROM readings WHERE station_id IS NOT NULL
