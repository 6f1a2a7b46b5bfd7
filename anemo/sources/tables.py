"""Parquet tables of a data folder: `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from anemo.schema import (
    CLUSTER_REQUESTS_SCHEMA,
    READINGS_SCHEMA,
    REVISIONS_SCHEMA,
    START_CENTERS_SCHEMA,
)

DECLARED: dict[str, T.StructType] = {
    "readings": READINGS_SCHEMA,
    "reading_revisions": REVISIONS_SCHEMA,
    "cluster_requests": CLUSTER_REQUESTS_SCHEMA,
    "start_centers": START_CENTERS_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; the Parquet footer gives the schema, nothing is scanned yet."""
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise `SchemaMismatchError` unless names and types match exactly, in order."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [n for n, t in want if n in dict(got) and dict(got)[n] != t]
        raise SchemaMismatchError(
            f"schema differs from the declared one: missing={missing} extra={extra} wrong_type={wrong}"
        )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at `path` with `schema` enforced: a differing file fails the job.

    The file's own schema is compared first (footer only), because Spark fills
    a missing column with nulls instead of failing.
    """
    check_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")
