"""Column names, declared schemas and fixed values of the weather-station data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measures clustered by default, in vector order.
DEFAULT_FEATURES: tuple[str, ...] = (
    "air_pressure",
    "air_temp",
    "avg_wind_direction",
    "avg_wind_speed",
    "max_wind_direction",
    "max_wind_speed",
    "relative_humidity",
)

# Wind speed columns that unit conversion applies to by default.
SPEED_COLUMNS: tuple[str, ...] = ("avg_wind_speed", "max_wind_speed")

# Unit names and conversion factors. The two factors are kept as published
# literals; they are not exact inverses (their product is 1.0000016576).
METERS_PER_SECOND = "meters per second"
MILES_PER_HOUR = "miles per hour"
MPS_TO_MPH = 2.23694
MPH_TO_MPS = 0.44704

# k-means defaults of the clustering step: iteration cap, parallel-start steps,
# runs, convergence tolerance.
DEFAULT_ITERATIONS = 10
DEFAULT_INIT_STEPS = 5
DEFAULT_RUNS = 1
DEFAULT_TOLERANCE = 1e-4
INIT_PARALLEL = "k-means||"
INIT_RANDOM = "random"

DEFAULT_STATION = 92

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("air_pressure", T.DoubleType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("avg_wind_direction", T.IntegerType()),
        T.StructField("avg_wind_speed", T.DoubleType()),
        T.StructField("max_wind_direction", T.IntegerType()),
        T.StructField("max_wind_speed", T.DoubleType()),
        T.StructField("min_wind_direction", T.IntegerType()),
        T.StructField("min_wind_speed", T.DoubleType()),
        T.StructField("rain_accumulation", T.DoubleType()),
        T.StructField("rain_duration", T.DoubleType()),
        T.StructField("relative_humidity", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

READINGS_COLUMNS: tuple[str, ...] = tuple(f.name for f in READINGS_SCHEMA.fields)

# The eleven measure columns of a reading: everything but ids and timestamps.
MEASURE_COLUMNS: tuple[str, ...] = tuple(
    c for c in READINGS_COLUMNS if c not in ("obs_id", "station_id", "obs_ts", "ingested_at")
)

REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("air_pressure", T.DoubleType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("avg_wind_direction", T.IntegerType()),
        T.StructField("avg_wind_speed", T.DoubleType()),
        T.StructField("max_wind_direction", T.IntegerType()),
        T.StructField("max_wind_speed", T.DoubleType()),
        T.StructField("relative_humidity", T.DoubleType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

CLUSTER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("columns", T.StringType()),
        T.StructField("with_row_number", T.StringType()),
        T.StructField("input_units", T.StringType()),
        T.StructField("output_units", T.StringType()),
        T.StructField("num_clusters", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("init_steps", T.IntegerType()),
        T.StructField("init_mode", T.StringType()),
        T.StructField("num_runs", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

START_CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
