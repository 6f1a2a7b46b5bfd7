"""Session helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in estimated bytes, that is broadcast to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def build_session(app_name: str = "anemo", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time, and splits skewed join partitions; times are read and written as
    UTC wall clock. Extra settings are passed through unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is the cluster's `spark.checkpoint.dir`. Only when it is unset and
    the session runs in local mode is a fresh local folder created and set,
    since then every task runs on this machine.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="anemo-work-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the work folder, for outputs that reruns overwrite."""
    return "/".join([work_dir(spark), "anemo-output", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Write a (small) intermediate to the checkpoint folder and cut its lineage.

    The reliable checkpoint survives the loss of executors, unlike a cache.
    """
    work_dir(df.sparkSession)
    # Persist first: writing a checkpoint runs a second job over the plan,
    # which then reads the cached blocks instead of recomputing them.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def broadcast_if_small(df: DataFrame, row_bytes: int, rows: int | None = None) -> DataFrame:
    """Broadcast `df` when rows x row_bytes is at most MAX_BROADCAST_BYTES.

    `rows` is a known upper bound; when absent the (already small, materialized)
    table is counted. Larger tables are returned unchanged so the planner uses
    a shuffle join instead.
    """
    n = rows if rows is not None else df.count()
    if n * max(row_bytes, 1) <= MAX_BROADCAST_BYTES:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    import hashlib

    clean = data_dir.rstrip("/")
    return f"{os.path.basename(clean)}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"
