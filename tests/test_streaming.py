"""Streaming jobs equal their batch result, also across a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from anemo.schema import READINGS_SCHEMA
from anemo.streaming import jobs

T = dt.datetime(2025, 5, 1, 12, 0)


def _rows(start, n):
    out = []
    for i in range(start, start + n):
        temp = None if i % 5 == 0 else (float("nan") if i % 7 == 0 else 10.0 + i)
        station = None if i % 11 == 0 else 90 + i % 3
        out.append((i, station, T, 1000.0, temp, 90, 1.0 * i, 100, 2.0, 80, 0.5, None, None, 50.0, T))
    return out


def test_clean_stream_and_counts_survive_restart(spark, tmp_path):
    source = tmp_path / "incoming"
    spark.createDataFrame(_rows(0, 40), READINGS_SCHEMA).write.parquet(str(source / "part1"))
    pattern = str(source / "part*")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    counts_out, counts_cp = str(tmp_path / "counts"), str(tmp_path / "counts_cp")

    def run_once():
        stream = jobs.readings_stream(spark, pattern + "/*.parquet")
        jobs.run(
            jobs.clean_stream(stream).writeStream.format("parquet").option("checkpointLocation", cp), out
        )
        counts = jobs.station_counts(jobs.readings_stream(spark, pattern + "/*.parquet"))
        jobs.run(
            counts.writeStream.outputMode("complete")
            .option("checkpointLocation", counts_cp)
            .foreachBatch(jobs._complete_sink(counts_out, lambda b: b))
        )

    run_once()
    run_once()
    spark.createDataFrame(_rows(40, 25), READINGS_SCHEMA).write.parquet(str(source / "part2"))
    run_once()
    batch = spark.createDataFrame(_rows(0, 65), READINGS_SCHEMA)
    want = jobs.clean_stream(batch).collect()
    got = spark.read.parquet(out).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    want_counts = jobs.station_counts(batch).collect()
    got_counts = spark.read.parquet(counts_out).collect()
    assert sorted(map(tuple, got_counts), key=repr) == sorted(map(tuple, want_counts), key=repr)
    assert spark.read.parquet(out).where(F.col("obs_id") == 1).count() == 1
