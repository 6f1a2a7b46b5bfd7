"""Station-level jobs: query, count, clean, convert and preview one station's readings.

Every job reads the readings table of `data_dir` and is lazy: it returns a
DataFrame plan and runs when the caller acts on it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from anemo.functions.missing import all_present
from anemo.operators import cleaning, observations
from anemo.schema import (
    DEFAULT_FEATURES,
    DEFAULT_STATION,
    METERS_PER_SECOND,
    MILES_PER_HOUR,
    MPS_TO_MPH,
    SPEED_COLUMNS,
)
from anemo.sources.tables import readings

log = logging.getLogger(__name__)


def clean_rows(df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Rows with no null or NaN among `features`; other columns do not matter."""
    return df.where(all_present(df, features))


def to_mph(df: DataFrame, columns: Sequence[str] = SPEED_COLUMNS) -> DataFrame:
    """Wind speeds from metres per second to miles per hour, in place."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c) * F.lit(MPS_TO_MPH) for c in present})


def clean_station_rows(
    df: DataFrame,
    station: int,
    *,
    numbered: bool = True,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """obs_id, obs_ts, [row_number], the features: the station's kept rows, speeds in mph.

    Numbering happens before rows are dropped, so gaps remain where rows were removed.
    """
    rows = observations.filter_station(df, station).select("obs_id", "obs_ts", *features)
    if numbered:
        rows = observations.number_by_time(rows)
    return to_mph(clean_rows(rows, features))


# ---------------------------------------------------------------- query jobs


def filter_station_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """Readings of one station, all columns, repeated rows included."""
    return observations.filter_station(readings(spark, data_dir), station)


def select_columns_job(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DEFAULT_FEATURES
) -> DataFrame:
    """Readings projected onto `columns` in order; unknown or repeated names fail."""
    return observations.select_columns(readings(spark, data_dir), columns)


def station_query_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    columns: Sequence[str] = DEFAULT_FEATURES,
    with_row_number: bool = True,
) -> DataFrame:
    """obs_id, the chosen columns and a time-ordered row_number for one station."""
    return observations.station_query(
        readings(spark, data_dir), station, columns, with_row_number=with_row_number
    )


def row_number_by_time_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """obs_id, obs_ts and row_number from 1 by time for one station, without gaps."""
    rows = observations.filter_station(readings(spark, data_dir), station).select("obs_id", "obs_ts")
    return observations.number_by_time(rows)


def row_numbers_all_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """station_id, obs_id, obs_ts, row_number: every station numbered in one pass."""
    rows = readings(spark, data_dir).where(F.col("station_id").isNotNull())
    rows = rows.select("station_id", "obs_id", "obs_ts")
    return observations.number_by_time(rows, partition_by=["station_id"])


def source_row_count_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """One row: how many readings the station query returns before cleaning."""
    rows = observations.filter_station(readings(spark, data_dir), station).select("station_id")
    return observations.row_count(rows)


def clean_row_count_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """One row: the station's readings with none of the seven measures null or NaN."""
    rows = observations.filter_station(readings(spark, data_dir), station).select(*DEFAULT_FEATURES)
    return observations.row_count(clean_rows(rows))


def drop_null_rows_job(
    spark: SparkSession, data_dir: str, observation: Observation | None = None
) -> DataFrame:
    """Readings with no null and no NaN in any of their columns, unchanged.

    The number of kept rows is logged. A caller that gives an `observation` gets it
    there as `kept_rows` instead, from whatever action runs the plan and without a second pass.
    """
    kept = cleaning.drop_null_rows(readings(spark, data_dir))
    if observation:
        return kept.observe(observation, F.count(F.lit(1)).alias("kept_rows"))
    log.info("kept %d rows without missing values", kept.count())
    return kept


def convert_mps_to_mph_job(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SPEED_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Readings with the listed speed columns converted from m/s to mph in place."""
    return cleaning.convert_units(
        readings(spark, data_dir), columns, METERS_PER_SECOND, MILES_PER_HOUR, strict=strict
    )


def convert_mph_to_mps_job(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SPEED_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Readings with the listed columns, taken as mph, converted to m/s in place."""
    return cleaning.convert_units(
        readings(spark, data_dir), columns, MILES_PER_HOUR, METERS_PER_SECOND, strict=strict
    )


def convert_identity_job(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("avg_wind_direction", "max_wind_direction"),
    from_unit: str = "meters per second",
    to_unit: str = "meters per second",
    strict: bool = False,
) -> DataFrame:
    """A conversion between equal or unknown units: listed columns become doubles, values kept."""
    return cleaning.convert_units(readings(spark, data_dir), columns, from_unit, to_unit, strict=strict)


def clean_station_readings_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """One station's valid readings in time order, speeds in mph, with pre-cleaning row numbers."""
    return clean_station_readings(readings(spark, data_dir), station)


def clean_station_readings(df: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """obs_id, obs_ts, row_number and the seven measures of one station's kept rows of `df`."""
    rows = clean_station_rows(df, station)
    return rows.select("obs_id", "obs_ts", "row_number", *DEFAULT_FEATURES)


def first_row_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """Row 1 of the station query: the earliest reading, nothing dropped for nulls."""
    rows = observations.filter_station(readings(spark, data_dir), station)
    first = observations.first_rows(rows.select("obs_id", "obs_ts", *DEFAULT_FEATURES))
    return first.select("obs_id", *DEFAULT_FEATURES, F.lit(1).cast("long").alias("row_number"))


def first_rows_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's earliest reading (null times last, ties by obs_id)."""
    rows = readings(spark, data_dir).where(F.col("station_id").isNotNull())
    rows = rows.select("station_id", "obs_id", "obs_ts", *DEFAULT_FEATURES)
    return observations.first_rows(rows, partition_by=["station_id"])


def station_null_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station (null its own group): rows, rows kept by null removal, rows dropped."""
    df = readings(spark, data_dir)
    clean = all_present(df, DEFAULT_FEATURES)
    counts = df.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(clean, F.lit(1))).alias("clean_rows"),
    )
    return counts.withColumn("dropped_rows", F.col("source_rows") - F.col("clean_rows"))


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """obs_id, station_id and the seven measures as one double vector, complete rows only."""
    from anemo.operators.features import assemble_features

    return assemble_features(readings(spark, data_dir), DEFAULT_FEATURES, keep=["obs_id", "station_id"])

