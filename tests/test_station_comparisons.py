"""Side-by-side readings, hourly series and unusual readings against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left

import numpy as np
import pytest

from anemo.operators import numbering
from anemo.plans import hourly, side_by_side, unusual
from anemo.schema import DEFAULT_FEATURES, MPS_TO_MPH, READINGS_SCHEMA, SPEED_COLUMNS
from anemo.sources.tables import readings

FACTORS = [MPS_TO_MPH if c in SPEED_COLUMNS else 1.0 for c in DEFAULT_FEATURES]
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def table(spark, sf001):
    """Some stations' readings, rows without a station or time among them."""
    df = readings(spark, sf001).where("station_id IS NULL OR station_id < 40 OR station_id = 92").cache()
    return df, df.collect()


def _complete(rows):
    out = {}
    for r in rows:
        values = [r[c] for c in DEFAULT_FEATURES]
        if r.station_id is not None and r.obs_ts is not None and not any(v is None or math.isnan(v) for v in values):
            out[r.obs_id] = (r.station_id, r.obs_ts, [v * f for v, f in zip(values, FACTORS)])
    return out


def test_nearest_reference_reading(table, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 50)
    df, rows = table
    known = _complete(rows)
    reference = [(ts, i) for i, (s, ts, _) in known.items() if s == 92]
    got = side_by_side.readings_beside(df).collect()
    assert len(got) == len({r.obs_id for r in got}) == sum(s != 92 for s, _, _ in known.values())
    for r in got:
        apart, ts, ref = min((abs(ts - r.obs_ts), ts, i) for ts, i in reference)
        assert (r.ref_obs_ts, r.ref_obs_id, r.seconds_apart) == (ts, ref, apart.total_seconds())
        assert r.ref_features == pytest.approx(known[ref][2]) and r.features == pytest.approx(known[r.obs_id][2])
    alone = side_by_side.readings_beside(df, reference=-1).collect()
    assert len(alone) == len(known) and all(r.ref_obs_id is None and r.seconds_apart is None for r in alone)


def test_hourly_series(table):
    df, rows = table
    times, values = {}, {}
    for r in rows:
        if r.station_id is None or r.obs_ts is None:
            continue
        times.setdefault(r.station_id, []).append(r.obs_ts)
        for c in DEFAULT_FEATURES:
            if r[c] is not None and not math.isnan(r[c]) and not (c == "air_temp" and r[c] == -9999):
                one = values.setdefault((r.station_id, c), {})
                one[r.obs_ts] = max(one.get(r.obs_ts, (-1, 0)), (r.obs_id, r[c]))
    got = {(r.station_id, r.hour): r for r in hourly.hourly_series(df).collect()}
    want = set()
    for station, seen in times.items():
        hour = min(seen).replace(minute=0, second=0, microsecond=0)
        while hour <= max(seen):
            if hour >= min(seen):
                want.add((station, hour))
            hour += HOUR
    assert set(got) == want
    ordered = {k: (sorted(v), v) for k, v in values.items()}
    for (station, hour), r in got.items():
        if (station + hour.day + hour.hour) % 7:  # every seventh hour is compared value by value
            continue
        for c, factor in zip(DEFAULT_FEATURES, FACTORS):
            at, one = ordered.get((station, c), ([], {}))
            i = bisect_left(at, hour)
            before, after = (at[i - 1] if i else None), (at[i] if i < len(at) else None)
            if after == hour:
                expected = one[after][1]
            elif c in hourly.DIRECTIONS:
                near = min(((abs(t - hour), t) for t in (before, after) if t), default=None)
                expected = near and one[near[1]][1]
            elif before is None or after is None:
                expected = None
            else:
                a, b = one[before][1], one[after][1]
                expected = a + (b - a) * ((hour - before) / (after - before))
            assert r[c] == (None if expected is None else pytest.approx(expected * factor)), (station, hour, c)


def test_unusual_readings(table):
    df, rows = table
    by_station = {}
    for r in rows:
        values = [r[c] for c in DEFAULT_FEATURES]
        if r.station_id is not None and not any(v is None or math.isnan(v) for v in values):
            by_station.setdefault(r.station_id, []).append((r.obs_id, values))
    found = {}
    for r in unusual.unusual_readings(df).collect():
        found.setdefault(r.station_id, []).append((r.obs_id, r.distance))
        assert r.unusual == (None if r.distance is None else r.distance > 24.32)
    assert {k: len(v) for k, v in found.items()} == {k: len(v) for k, v in by_station.items()}
    measured = 0
    for station, own in by_station.items():
        normal = np.array([v for _, v in own if v[1] != -9999])
        if len(np.unique(normal, axis=0)) < 8:
            assert all(d is None for _, d in found[station])
            continue
        inverse = np.linalg.inv(np.cov(normal.T))
        want = sorted((i, float((np.array(v) - normal.mean(0)) @ inverse @ (np.array(v) - normal.mean(0)))) for i, v in own)
        assert [d for _, d in sorted(found[station])] == pytest.approx([d for _, d in want], rel=1e-5)
        measured += len(own)
    assert measured > 100


def test_station_that_never_varies_has_no_distance(spark):
    """Made-up readings: one measure is constant."""
    at = dt.datetime(2025, 4, 1)
    rows = [(i, 1, at, 1000.0, *[float(i * j % 11) if j % 2 else i * j % 11 for j in (1, 2, 3, 4, 5)], 0, 0.0, 0.0, 0.0, float(i % 7), at) for i in range(30)]
    assert {r.distance for r in unusual.unusual_readings(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()} == {None}


def test_empty_readings(spark):
    df = spark.createDataFrame([], READINGS_SCHEMA)
    for job in (side_by_side.readings_beside, hourly.hourly_series, unusual.unusual_readings):
        assert job(df).collect() == []
