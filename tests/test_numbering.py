"""Row numbering by time, including a group far larger than one partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from anemo.operators import numbering
from anemo.operators.numbering import number_by_time
from anemo.operators.observations import station_query


def test_station_numbering_fixture(spark):
    rows = [
        (1, 92, dt.datetime(2024, 1, 2)),
        (2, 92, None),
        (3, 92, dt.datetime(2024, 1, 1)),
        (4, 92, dt.datetime(2024, 1, 2)),
        (5, 93, dt.datetime(2023, 12, 31)),
        (6, None, dt.datetime(2023, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "obs_id bigint, station_id int, obs_ts timestamp_ntz")
    got = station_query(df, 92, ["obs_ts"]).select("obs_id", "row_number").collect()
    assert sorted((r.obs_id, r.row_number) for r in got) == [(1, 2), (2, 4), (3, 1), (4, 3)]


def _brute_force(rows):
    """Reference numbering: sort each group in Python."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, rs in groups.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[1]))
        for i, r in enumerate(rs, 1):
            out.setdefault((g, r[1], r[2]), []).append(i)
    return out


def test_hot_group_spans_slices(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 20)
    base = dt.datetime(2025, 3, 1)
    rows = []
    # One station holds most rows, including one reading copied 300 times.
    rows += [(92, 7, base)] * 300
    rows += [(92, i, base + dt.timedelta(minutes=i % 50)) for i in range(100, 400)]
    rows += [(92, 5, None), (92, 4, None)]
    rows += [(17, i, base + dt.timedelta(minutes=i)) for i in range(20)]
    rows += [(None, 1, base), (None, 2, None)]
    df = spark.createDataFrame(rows, "station_id int, obs_id bigint, obs_ts timestamp_ntz").repartition(5)
    numbered = number_by_time(df, partition_by=["station_id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = numbered.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.task for r in got if r.station_id == 92}) > 3
    expected = _brute_force(rows)
    seen = {}
    for r in got:
        seen.setdefault((r.station_id, r.obs_id, r.obs_ts), []).append(r.row_number)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in expected.items()}
    per_station = {}
    for r in got:
        per_station.setdefault(r.station_id, []).append(r.row_number)
    for numbers in per_station.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_numbering_survives_later_filters(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(s, i, base + dt.timedelta(minutes=(i * 7) % 97)) for s in (1, 2, 3) for i in range(200)]
    df = spark.createDataFrame(rows, "station_id int, obs_id bigint, obs_ts timestamp_ntz")
    numbered = number_by_time(df, partition_by=["station_id"])
    firsts = numbered.where((F.col("station_id") == 2) & (F.col("row_number") <= 3)).collect()
    ordered = sorted((r for r in rows if r[0] == 2), key=lambda r: (r[2], r[1]))[:3]
    assert sorted((r.obs_id, r.row_number) for r in firsts) == [(r[1], i) for i, r in enumerate(ordered, 1)]
