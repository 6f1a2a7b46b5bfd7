"""Deduplication and merging of corrections."""

from __future__ import annotations

import datetime as dt

from anemo.operators.revisions import apply_revisions, dedup_by_key
from anemo.plans.revisions import upsert_revisions
from anemo.schema import READINGS_SCHEMA, REVISIONS_SCHEMA

T = dt.datetime(2025, 5, 1, 12, 0)


def _reading(obs_id, station=92, temp=10.0):
    return (obs_id, station, T, 1000.0, temp, 90, 1.0, 100, 2.0, 80, 0.5, None, None, 50.0, T)


def _revision(obs_id, revision, minute, temp, station=92):
    return (obs_id, station, T, 1000.0, temp, 90, 1.0, 100, 2.0, 50.0, revision, T + dt.timedelta(minutes=minute), "fix")


def test_dedup_keeps_one_copy(spark):
    df = spark.createDataFrame([_reading(1), _reading(1), _reading(2)], READINGS_SCHEMA)
    assert sorted(r.obs_id for r in dedup_by_key(df).collect()) == [1, 2]


def test_newest_revision_wins_and_unknown_is_inserted(spark, tmp_path):
    readings = spark.createDataFrame([_reading(1), _reading(1), _reading(2), _reading(3)], READINGS_SCHEMA)
    revisions = spark.createDataFrame(
        [
            _revision(1, 1, 0, 11.0),
            _revision(1, 2, 5, 12.0),
            _revision(1, 2, 9, None),
            _revision(1, 2, 9, None),
            _revision(3, 1, 0, 13.0, station=93),
            _revision(9, 3, 0, 19.0),
        ],
        REVISIONS_SCHEMA,
    )
    merged = {r.obs_id: r for r in apply_revisions(readings, revisions).collect()}
    assert sorted(merged) == [1, 2, 3, 9]
    assert merged[1].air_temp is None and merged[1].revision == 2 and merged[1].min_wind_speed == 0.5
    assert merged[2].air_temp == 10.0 and merged[2].revision is None
    assert merged[3].station_id == 93 and merged[3].air_temp == 13.0
    assert merged[9].air_temp == 19.0 and merged[9].ingested_at is None
    path = str(tmp_path / "stored")
    first = sorted(map(tuple, upsert_revisions(spark, path, readings, revisions).collect()))
    again = sorted(map(tuple, upsert_revisions(spark, path, readings, revisions).collect()))
    assert first == again and len(first) == 4


def test_stored_table_takes_new_readings_and_keeps_the_newest_correction(spark, tmp_path):
    path = str(tmp_path / "stored")
    readings = [_reading(1), _reading(2)]
    first = [_revision(1, 1, 9, 12.0), _revision(3, 1, 0, 13.0)]
    upsert_revisions(spark, path, spark.createDataFrame(readings, READINGS_SCHEMA), spark.createDataFrame(first, REVISIONS_SCHEMA))
    (tmp_path / "stored" / "1").mkdir()  # what a run that broke off has left
    readings += [_reading(3), _reading(4)]
    late = [_revision(1, 1, 5, 11.0)]  # the same number, but made earlier
    merged = upsert_revisions(spark, path, spark.createDataFrame(readings, READINGS_SCHEMA), spark.createDataFrame(late, REVISIONS_SCHEMA))
    rows = {r.obs_id: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].air_temp == 12.0 and rows[4].air_temp == 10.0
    assert rows[3].air_temp == 13.0 and rows[3].ingested_at == T
