"""Jobs that clean the readings table itself: remove export copies, merge corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.missing import all_present
from anemo.operators.revisions import REVISED_COLUMNS, add_readings, apply_revisions, dedup_by_key
from anemo.plans.station import to_mph
from anemo.schema import DEFAULT_FEATURES, READINGS_COLUMNS
from anemo.session import data_key, output_path
from anemo.sources.tables import read_table, readings
from anemo.sources.versions import read_latest, write_next


def readings_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct obs_id of readings, columns unchanged."""
    return dedup_by_key(readings(spark, data_dir))


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their newest corrections applied, one row per obs_id (not stored)."""
    merged = apply_revisions(readings(spark, data_dir), read_table(spark, data_dir, "reading_revisions"))
    return merged.select(*READINGS_COLUMNS, "revision")


def upsert_revisions(spark: SparkSession, table_path: str, base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge new readings and `revisions` into the table stored at `table_path`, by obs_id.

    Every run writes a new version of the table, so a run that breaks off loses
    nothing. Returns the new version.
    """
    stored = read_latest(spark, table_path)
    current = base if stored is None else add_readings(stored, base)
    merged = apply_revisions(current, revisions).select(*READINGS_COLUMNS, "revision", "revised_at")
    return write_next(merged, table_path).drop("revised_at")


def readings_apply_revisions_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the corrections of `data_dir` into the stored readings table; returns its rows.

    By default the stored table lives under the work folder; rerunning with
    the same corrections leaves it unchanged.
    """
    path = table_path or output_path(spark, "readings_revised", data_key(data_dir))
    return upsert_revisions(
        spark, path, readings(spark, data_dir), read_table(spark, data_dir, "reading_revisions")
    )


HISTORY_COLUMNS = ("obs_id", *REVISED_COLUMNS)


def load_clean_history(spark: SparkSession, table_path: str, new: DataFrame, revisions: DataFrame) -> DataFrame:
    """Load new readings and corrections into the clean table stored at `table_path`; return its rows.

    Clean rows have a station and all seven measures; speeds are in miles per
    hour. The other rows stay in the stored table too, marked as not `usable`: a
    correction may come before its reading, or fill in a missing measure later.
    """
    arrived = to_mph(new.select(*HISTORY_COLUMNS))
    stored = read_latest(spark, table_path)
    current = arrived if stored is None else add_readings(stored.drop("usable"), arrived)
    merged = apply_revisions(current, to_mph(revisions))
    usable = F.col("station_id").isNotNull() & all_present(merged, DEFAULT_FEATURES)
    history = write_next(merged.withColumn("usable", usable), table_path)
    return history.where("usable").select(*HISTORY_COLUMNS, "revision")


def clean_history_refresh_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2025, 12, 1),
    table_path: str | None = None,
) -> DataFrame:
    """The clean table after two loads: what had arrived before `cutoff`, then all the rest.

    The rows do not depend on the cutoff, and loading the same data again changes nothing.
    """
    path = table_path or output_path(spark, "clean_history", data_key(data_dir))
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    new, revisions = readings(spark, data_dir), read_table(spark, data_dir, "reading_revisions")
    load_clean_history(spark, path, new.where(F.col("ingested_at") < limit), revisions.where(F.col("revised_at") < limit))
    return load_clean_history(
        spark, path, new.where(F.col("ingested_at") >= limit), revisions.where(F.col("revised_at") >= limit)
    )
