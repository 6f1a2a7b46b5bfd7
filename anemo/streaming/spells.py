"""Weather spells over a stream of readings: runs of one cluster that end with a change or with silence.

A late reading can fall into any earlier spell and split it. So the stream keeps the labels of each station and week as
state of its own, and a reading only touches its own week. After each batch, the runs of the weeks it
touched are written anew. The spells are put together from the newest runs of all weeks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from anemo.functions.times import DAY, SECOND, epoch_micros, ntz_from_micros
from anemo.plans.station_models import station_models, with_labels
from anemo.session import data_key, output_path
from anemo.streaming.jobs import clean_stream, readings_pattern, readings_stream, run

# Span of time whose labels one state holds. Narrower slices suit stations with very many readings.
SLICE = 7 * DAY

RUN_SCHEMA = "station_id int, slice bigint, run int, cluster_id int, first_obs_id bigint, began bigint, ended bigint, readings bigint, ended_by string"


def slice_runs(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, silence: int) -> Iterator[pd.DataFrame]:
    """Add new labels to those of their station and slice, and return all runs of the slice in order.

    The last run has no `ended_by`, which depends on the next slice.
    """
    columns = ["at", "obs_id", "cluster_id"]
    held = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.zeros((0, 3), np.int64)
    labels = np.concatenate([held, *[f[columns].to_numpy(np.int64) for f in frames]])
    labels = labels[np.lexsort(labels.T[::-1])]
    state.update((labels.tobytes(),))
    at, ids, clusters = labels.T
    silent, changed = np.diff(at) > silence, np.diff(clusters) != 0
    borders = np.flatnonzero(silent | changed)
    starts, ends = np.concatenate([[0], borders + 1]), np.concatenate([borders, [len(at) - 1]])
    yield pd.DataFrame({
        "station_id": key[0], "slice": key[1], "run": np.arange(len(starts)), "cluster_id": clusters[starts], "first_obs_id": ids[starts],
        "began": at[starts], "ended": at[ends], "readings": ends - starts + 1,
        "ended_by": [*np.where(silent[borders], "silence", "change").tolist(), None],
    })


def joined_spells(runs: DataFrame, silence: int) -> DataFrame:
    """The spells of every station from the runs of its slices.

    Only the first and last run of a slice can go on beyond its border, so a station's slices are walked through in
    order, not its runs.
    """
    borders = runs.groupBy("station_id", "slice").agg(
        F.min_by(F.struct("cluster_id", "began"), "run").alias("first"), F.max_by(F.struct("cluster_id", "ended"), "run").alias("last"), F.max("run").alias("top")
    )
    in_order = Window.partitionBy("station_id").orderBy("slice")
    before, after = F.lag("last").over(in_order), F.lead("first").over(in_order)
    borders = borders.select("*", before.alias("before"), after.alias("after"))
    goes_on = (F.col("before.cluster_id") == F.col("first.cluster_id")) & (F.col("first.began") - F.col("before.ended") <= silence)
    borders = borders.withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
    # the run that the slice's last spell began with: in this slice, or where an earlier slice says
    own = F.when((F.col("top") > 0) | ~F.col("goes_on"), F.struct("slice", F.col("top").alias("run")))
    borders = borders.withColumn("head", F.last(own, True).over(in_order))
    borders = borders.withColumn("head", F.lag("head").over(in_order))
    end = F.when(F.col("after").isNull(), "open").when(F.col("after.began") - F.col("last.ended") > silence, "silence").otherwise("change")
    borders = borders.select("station_id", "slice", "goes_on", "head", end.alias("end"))

    whole = runs.join(borders, ["station_id", "slice"])
    head = F.when((F.col("run") == 0) & F.col("goes_on"), F.col("head")).otherwise(F.struct("slice", "run"))
    place = F.struct("slice", "run")
    spells = whole.groupBy("station_id", head.alias("head"), "cluster_id").agg(
        F.min_by("first_obs_id", place).alias("first_obs_id"), F.min("began").alias("began"), F.max("ended").alias("ended"),
        F.sum("readings").alias("readings"), F.max_by(F.coalesce("ended_by", "end"), place).alias("ended_by"),
    )
    times = [ntz_from_micros(F.col("began")).alias("started_at"), ntz_from_micros(F.col("ended")).alias("ended_at")]
    return spells.select("station_id", "first_obs_id", "cluster_id", *times, "readings", "ended_by")


def newest_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs of each station and slice that the last batch to touch them wrote."""
    written = spark.read.schema(f"{RUN_SCHEMA}, batch bigint").parquet(path)
    newest = written.groupBy("station_id", "slice").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["station_id", "slice", "batch"]).drop("batch")


def stream_weather_spells_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    silence: dt.timedelta = dt.timedelta(hours=24),
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every station's weather spells so far, from readings that stream in, in any order.

    Returns station_id, first_obs_id, cluster_id, started_at, ended_at, readings and ended_by (`change`, `silence` or,
    for the last spell, `open`). Readings are labelled with station models that are fitted before the stream starts, on
    the whole table of `data_dir`, and kept beside the checkpoint. A batch that is repeated after a failure
    replaces what it had written. `source` is the folder or file pattern to stream from, by default the same table.
    """
    micros = int(silence.total_seconds() * SECOND)
    base = output_path(spark, "stream_weather_spells", data_key(data_dir), f"k{k}-silence{micros}")
    models = station_models(spark, data_dir, k, models_path=f"{base}/models")
    stream = readings_stream(spark, source or readings_pattern(data_dir), max_files_per_trigger)
    labels = with_labels(clean_stream(stream).where("obs_ts IS NOT NULL"), models, k=k, labelled_only=True)
    at = epoch_micros(labels, "obs_ts")
    labels = labels.select("station_id", F.floor(at / SLICE).alias("slice"), at.alias("at"), "obs_id", "cluster_id")
    runs = labels.groupBy("station_id", "slice").applyInPandasWithState(
        partial(slice_runs, silence=micros), RUN_SCHEMA, "labels binary", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/runs/batch={number}")

    run(runs.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write))
    return joined_spells(newest_runs(spark, f"{base}/runs"), micros)
