-- Each queued request (repeats collapsed) with its parameters resolved and checked; problems in column order.
WITH q AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM cluster_requests) d WHERE rn = 1
),
p AS (
  SELECT *,
         columns IS NULL OR trim(columns) = '' AS blank,
         list_transform(string_split(columns, ','), lambda x: lower(trim(x))) AS items,
         coalesce(iterations, 10) AS r_iter,
         coalesce(init_steps, 5) AS r_steps,
         coalesce(init_mode, 'k-means||') AS r_mode,
         coalesce(num_runs, 1) AS r_runs
  FROM q
),
f AS (
  SELECT *,
         CASE WHEN blank THEN false
              ELSE list_contains(items, '')
                   OR len(list_filter(items, lambda x: NOT list_contains(['air_pressure', 'air_temp', 'avg_wind_direction', 'avg_wind_speed', 'max_wind_direction', 'max_wind_speed', 'min_wind_direction', 'min_wind_speed', 'rain_accumulation', 'rain_duration', 'relative_humidity'], x))) > 0
                   OR len(list_distinct(items)) <> len(items)
         END AS bad_columns
  FROM p
),
r AS (
  SELECT request_id,
         list_filter([
           CASE WHEN station_id IS NULL THEN 'station_id' END,
           CASE WHEN bad_columns THEN 'columns' END,
           CASE WHEN num_clusters IS NULL OR num_clusters < 1 THEN 'num_clusters' END,
           CASE WHEN seed IS NULL THEN 'seed' END,
           CASE WHEN r_iter < 0 THEN 'iterations' END,
           CASE WHEN r_steps < 1 THEN 'init_steps' END,
           CASE WHEN r_mode NOT IN ('random', 'k-means||') THEN 'init_mode' END,
           CASE WHEN r_runs < 1 THEN 'num_runs' END
         ], lambda x: x IS NOT NULL) AS problems,
         CASE WHEN blank THEN ['air_pressure', 'air_temp', 'avg_wind_direction', 'avg_wind_speed', 'max_wind_direction', 'max_wind_speed', 'relative_humidity'] WHEN NOT bad_columns THEN items END AS features,
         coalesce(lower(with_row_number) = 'true', false) AS row_numbering,
         CASE WHEN lower(input_units) = 'meters per second' AND lower(output_units) = 'miles per hour' THEN 2.23694e0
              WHEN lower(input_units) = 'miles per hour' AND lower(output_units) = 'meters per second' THEN 0.44704e0
              ELSE 1.0e0 END AS speed_factor,
         num_clusters AS k,
         CAST(r_iter AS INTEGER) AS max_iter,
         CAST(r_steps AS INTEGER) AS init_steps,
         r_mode AS init_mode,
         CAST(r_runs AS INTEGER) AS runs
  FROM f
)
SELECT request_id, len(problems) = 0 AS valid, problems, features, row_numbering, speed_factor, k,
       max_iter, init_steps, init_mode, runs
FROM r
