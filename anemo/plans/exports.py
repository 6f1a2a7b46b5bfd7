"""Jobs that write tables: cleaned readings, cluster labels, validated loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.missing import missing_columns
from anemo.operators import observations
from anemo.operators.revisions import apply_revisions
from anemo.plans.clustering import _assignments, fixed_start_clusters
from anemo.plans.station import clean_rows, to_mph
from anemo.schema import DEFAULT_FEATURES, DEFAULT_STATION, READINGS_COLUMNS, READINGS_SCHEMA
from anemo.session import data_key, output_path
from anemo.sources.tables import read_declared, read_table, readings, table_path

log = logging.getLogger(__name__)

EXPORT_COLUMNS = ("station_id", "obs_id", "obs_ts", "row_number", *DEFAULT_FEATURES)


def clean_numbered_readings(df: DataFrame) -> DataFrame:
    """Every non-null station numbered by time before cleaning, kept rows only, speeds in mph."""
    rows = df.where(F.col("station_id").isNotNull()).select("station_id", "obs_id", "obs_ts", *DEFAULT_FEATURES)
    numbered = observations.number_by_time(rows, partition_by=["station_id"])
    return to_mph(clean_rows(numbered)).select(*EXPORT_COLUMNS)


def clean_numbered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows `clean_readings_export_job` writes, without writing them."""
    return clean_numbered_readings(readings(spark, data_dir))


def clean_readings_export_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write cleaned, numbered, converted readings partitioned by station; return what was written.

    The numbering leaves rows range-partitioned by (station, time), so each
    task writes few station folders and a large station is spread over many
    files. The folder is overwritten, so a rerun leaves the same contents.
    """
    path = out_path or output_path(spark, "clean_readings", data_key(data_dir))
    clean_numbered_readings(readings(spark, data_dir)).write.mode("overwrite").partitionBy("station_id").parquet(path)
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in READINGS_SCHEMA.fields if f.name in EXPORT_COLUMNS
    )
    back = spark.read.schema(schema + ", row_number bigint").parquet(path)
    return back.select(*EXPORT_COLUMNS)


def cluster_assignments_export_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4, out_path: str | None = None
) -> DataFrame:
    """Label the station's vectors with the fixed-start model and store them by station.

    Only the station's partition of the label table is replaced; without a model
    it is left empty. Returns obs_id, obs_ts, row_number, cluster_id, sq_dist as stored.
    """
    path = out_path or output_path(spark, "cluster_assignments", data_key(data_dir))
    labels = _assignments(spark, data_dir, station, k).select("obs_id", "obs_ts", "row_number", "cluster_id", "sq_dist")
    labels.write.mode("overwrite").parquet(f"{path}/station_id={station}")
    back = spark.read.schema(
        "obs_id bigint, obs_ts timestamp_ntz, row_number bigint, cluster_id int, sq_dist double, station_id int"
    ).parquet(path)
    return back.where(F.col("station_id") == station).select("obs_id", "obs_ts", "row_number", "cluster_id", "sq_dist")


def clusters_with_revisions_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """Fixed-start clusters of one station after applying all corrections to the readings."""
    merged = apply_revisions(readings(spark, data_dir), read_table(spark, data_dir, "reading_revisions"))
    return fixed_start_clusters(merged, station, k)


USABLE_CHECKS = ("station_id", "obs_ts", *DEFAULT_FEATURES)


@dataclass(frozen=True)
class LoadReport:
    input_rows: int
    clean_rows: int
    quarantined_rows: int
    clean_path: str
    quarantine_path: str


def load_validated(spark: SparkSession, path: str, clean_path: str, quarantine_path: str) -> LoadReport:
    """Read readings at `path` with the declared schema; split usable and unusable rows.

    A file whose columns or types differ fails the job. Usable rows (station,
    time and the seven measures present) go unchanged to `clean_path`; the
    others go to `quarantine_path` with obs_id, station_id, obs_ts and
    `bad_columns`, the failing columns in check order.
    """
    df = read_declared(spark, path, READINGS_SCHEMA)
    bad = missing_columns(df, USABLE_CHECKS)
    tagged = df.withColumn("_bad", bad)
    tagged.where(F.size("_bad") == 0).select(*READINGS_COLUMNS).write.mode("overwrite").parquet(clean_path)
    tagged.where(F.size("_bad") > 0).select(
        "obs_id", "station_id", "obs_ts", F.col("_bad").alias("bad_columns")
    ).write.mode("overwrite").parquet(quarantine_path)
    report = LoadReport(
        input_rows=df.count(),
        clean_rows=spark.read.parquet(clean_path).count(),
        quarantined_rows=spark.read.parquet(quarantine_path).count(),
        clean_path=clean_path,
        quarantine_path=quarantine_path,
    )
    log.info("loaded %d rows: %d clean, %d quarantined", report.input_rows, report.clean_rows, report.quarantined_rows)
    return report


def readings_load_validated_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated load of the readings file; returns the quarantined rows."""
    base = out_dir or output_path(spark, "validated_load", data_key(data_dir))
    report = load_validated(spark, table_path(data_dir, "readings"), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(report.quarantine_path)
