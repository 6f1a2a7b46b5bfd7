"""Structured Streaming jobs over readings files as they arrive.

Every job reads the readings folder (or file pattern) as a file stream with
the declared schema, keeps its progress in a checkpoint folder and writes to
a sink that survives restarts:

* appends go to a Parquet file sink, which commits each micro-batch exactly
  once against the checkpoint, so a restart neither loses nor repeats rows;
* running aggregates keep their state in the checkpoint's state store and
  write the complete current result after each micro-batch.

`run` drives a query until the input available now is processed, which is
how a scheduled job (or a test) uses the same code as an always-on stream.
Late rows count like any other: no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from anemo.functions.missing import all_present
from anemo.functions.vectors import assemble
from anemo.operators.features import ScalerModel
from anemo.operators.kmeans import ClusterModel
from anemo.plans.clustering import fixed_start_model, station_vectors
from anemo.plans.station import to_mph
from anemo.schema import DEFAULT_FEATURES, DEFAULT_STATION, READINGS_SCHEMA
from anemo.session import data_key, output_path, path_exists
from anemo.sources.tables import readings, table_path

STREAM_COLUMNS = ("obs_id", "station_id", "obs_ts", *DEFAULT_FEATURES, "ingested_at")


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings files under `source` (a folder or file pattern) as a stream, declared schema."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer: DataStreamWriter, path: str | None = None) -> None:
    """Process everything available now, then stop (the checkpoint keeps the position)."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def clean_stream(stream: DataFrame) -> DataFrame:
    """Usable rows (station and the seven measures present), speeds in mph."""
    kept = stream.where(F.col("station_id").isNotNull() & all_present(stream, DEFAULT_FEATURES))
    return to_mph(kept).select(*STREAM_COLUMNS)


def _complete_sink(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        shape(batch).write.mode("overwrite").parquet(path)

    return write


def readings_pattern(data_dir: str) -> str:
    """The table that batch jobs read, written as a file pattern.

    A stream takes a table that is one file, not a folder of files, only as a pattern.
    """
    return table_path(data_dir, "reading[s]")


def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = output_path(spark, name, data_key(data_dir))
    return f"{base}/data", f"{base}/checkpoint"


def stream_clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean converted readings appended to a checkpointed Parquet sink; returns the sink's rows."""
    out, checkpoint = _paths(spark, "stream_clean_readings", data_dir)
    stream = clean_stream(readings_stream(spark, readings_pattern(data_dir)))
    run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"), out)
    return spark.read.schema(stream.schema).parquet(out)


def station_counts(stream: DataFrame) -> DataFrame:
    """Running received and clean row counts per station (null its own group)."""
    clean = all_present(stream, DEFAULT_FEATURES)
    return stream.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("source_rows"), F.count(F.when(clean, F.lit(1))).alias("clean_rows")
    )


def stream_station_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station counts kept in the checkpoint's state and rewritten after each batch."""
    out, checkpoint = _paths(spark, "stream_station_counts", data_dir)
    counts = station_counts(readings_stream(spark, readings_pattern(data_dir)))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_complete_sink(out, lambda b: b))
    )
    run(writer)
    return spark.read.parquet(out)


def station_stats(stream: DataFrame) -> DataFrame:
    """Running n, means and sample standard deviations per station over clean rows, speeds in mph."""
    clean = clean_stream(stream)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in DEFAULT_FEATURES:
        aggs.append(F.avg(c).alias(f"mean_{c}"))
        aggs.append(F.stddev_samp(c).alias(f"sd_{c}"))
    return clean.groupBy("station_id").agg(*aggs)


def _stats_long(batch: DataFrame) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"mean_{c}").alias("mean"),
                    F.coalesce(F.col(f"sd_{c}"), F.lit(0.0)).alias("stddev"),
                )
                for c in DEFAULT_FEATURES
            ]
        )
    ).alias("s")
    return batch.select("station_id", "n", rows).select(
        "station_id", "s.feature", "n", "s.mean", "s.stddev"
    )


def stream_station_feature_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """station_id, feature, n, mean, stddev maintained over the stream."""
    out, checkpoint = _paths(spark, "stream_station_feature_stats", data_dir)
    stats = station_stats(readings_stream(spark, readings_pattern(data_dir)))
    writer = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_complete_sink(out, _stats_long))
    )
    run(writer)
    return spark.read.parquet(out)


def stored_model(spark: SparkSession, data_dir: str, path: str, station: int, k: int) -> tuple[ScalerModel, ClusterModel] | None:
    """The scaler and fixed-start centers kept at `path`; fitted on the whole table and stored there the first time.

    None if the station has fewer than k vectors; nothing is stored then.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        sv = station_vectors(readings(spark, data_dir), station)
        fitted = fixed_start_model(sv.vectors, k)
        if fitted is None:
            return None
        stats = [F.lit(value).alias(name) for name, value in sv.scaler.stats.first().asDict().items()]
        fitted.centers.select("cluster_id", "center", *stats).coalesce(1).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    stats = rows.select("_n", "_mean", "_stddev").limit(1)
    first = stats.first()
    scaler = ScalerModel(stats, (), DEFAULT_FEATURES, tuple(first["_mean"]), tuple(first["_stddev"]))
    return scaler, ClusterModel(rows.select("cluster_id", "center"), (), len(DEFAULT_FEATURES), k)


def stream_cluster_assign_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """Label streamed clean readings of a station with a fixed-start model fitted in batch first.

    The model (feature means, standard deviations, final centers) is fitted once on the whole table
    and stored beside the checkpoint, so a restarted stream labels new rows as it did the first
    ones. Appends obs_id, obs_ts, cluster_id, sq_dist to a checkpointed Parquet sink.
    """
    out, checkpoint = _paths(spark, f"stream_cluster_assign_{station}_{k}", data_dir)
    schema = "obs_id bigint, obs_ts timestamp_ntz, cluster_id int, sq_dist double"
    stored = stored_model(spark, data_dir, f"{checkpoint}-model", station, k)
    if stored is None:
        return spark.createDataFrame([], schema)
    scaler, model = stored
    stream = readings_stream(spark, readings_pattern(data_dir))
    rows = clean_stream(stream.where(F.col("station_id") == F.lit(station)))
    vectors = scaler.transform(rows.select("obs_id", "obs_ts", assemble(DEFAULT_FEATURES).alias("features")))
    labelled = model.nearest(vectors).select("obs_id", "obs_ts", "cluster_id", "sq_dist")
    run(labelled.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"), out)
    return spark.read.schema(schema).parquet(out)
