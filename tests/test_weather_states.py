"""Smoothed weather states against all sequences and a plain walk; model drift against single-station fits."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from anemo.operators import numbering
from anemo.plans import clustering, model_drift, weather_states
from anemo.sources.tables import readings

NOON = dt.datetime(2025, 5, 1, 12, 0)


def _states_of(spark, stations, k, stay):
    """Smoothed states by station; each reading has its own minute and 20 minutes make a slice."""
    rows = [
        (s, i // 20, i, NOON + dt.timedelta(minutes=i), *map(float, squares))
        for s, table in stations.items() for i, squares in enumerate(table)
    ]
    columns = ", ".join(f"d{j} double" for j in range(k))
    df = spark.createDataFrame(rows, f"station_id int, slice bigint, obs_id bigint, obs_ts timestamp_ntz, {columns}")
    found = defaultdict(list)
    for r in sorted(weather_states.smoothed_states(df.repartition(5), k, stay).collect(), key=lambda r: r.position):
        assert r.position == r.obs_id + 1 == len(found[r.station_id]) + 1 and r.sq_dist == stations[r.station_id][r.obs_id][r.state]
        found[r.station_id].append(r.state)
    return found


def _cheapest(squares, change):
    """The first of the cheapest sequences, by trying them all."""
    k = squares.shape[1]
    totals = {}
    for way in itertools.product(range(k), repeat=len(squares)):
        own = sum(squares[i, s] / 2 for i, s in enumerate(way))
        totals[way] = own + sum(change[a, b] for a, b in itertools.pairwise(way))
    least = min(totals.values())
    return min(way for way, total in totals.items() if total <= least + 1e-9)


@pytest.mark.parametrize("stay", [0.9, 1 / 3, 0.1])
def test_slices_joined_give_the_first_of_the_cheapest_sequences(stay):
    rng = np.random.default_rng(4)
    change = weather_states.change_costs(3, stay)
    for _ in range(40):
        squares = rng.integers(0, 3, (7, 3)).astype(float)  # whole numbers, so that many sequences cost the same
        parts = [squares[:3], squares[3:4], squares[4:]]
        found = [weather_states.ways_through(p / 2, change, np.arange(4), np.arange(3)) for p in parts]
        ranks = np.array([[[sorted(map(tuple, w[:, b].T)).index(tuple(w[:, b, e])) for e in range(3)] for b in range(4)] for _, w in found])
        before, last = weather_states.choose_borders(np.array([c for c, _ in found]), ranks)
        way = [int(s) for (_, w), b, e in zip(found, before, last, strict=True) for s in w[:, b, e]]
        assert tuple(way) == _cheapest(squares, change)


def test_a_single_noisy_reading_does_not_change_the_state(spark):
    calm, storm = (0, 9), (9, 0)
    noisy = [calm] * 19 + [(3, 0)] + [calm] * 25 + [storm] * 30  # the odd reading ends a slice
    got = _states_of(spark, {1: noisy, 2: [(5, 5)] * 45, 3: [storm]}, 2, 0.9)
    assert got == {1: [0] * 45 + [1] * 30, 2: [0] * 45, 3: [1]}
    assert _states_of(spark, {1: noisy}, 2, 0.5)[1] == [0] * 19 + [1] + [0] * 25 + [1] * 30
    assert _states_of(spark, {1: [(4,)] * 30}, 1, 0.9)[1] == [0] * 30


def test_states_of_all_stations(spark, sf001, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 300)
    nearest = weather_states.weather_states_smoothed_job(spark, sf001, stay=0.25).collect()
    smooth = weather_states.weather_states_smoothed_job(spark, sf001).collect()
    changes = []
    for rows in (nearest, smooth):
        stations = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.station_id, r.position)):
            stations[r.station_id].append(r)
        for of_one in stations.values():
            assert [r.position for r in of_one] == list(range(1, len(of_one) + 1))
            assert [(r.obs_ts, r.obs_id) for r in of_one] == sorted((r.obs_ts, r.obs_id) for r in of_one)
        changes.append({s: sum(a.state != b.state for a, b in itertools.pairwise(of_one)) for s, of_one in stations.items()})
    assert changes[0].keys() == changes[1].keys() and all(changes[1][s] <= n for s, n in changes[0].items())
    assert sum(changes[1].values()) < sum(changes[0].values())
    labels = clustering.kmeans_assign_job(spark, sf001).collect()
    want = Counter((r.obs_id, r.cluster_id) for r in labels)
    times = {r.obs_id for r in readings(spark, sf001).where("obs_ts IS NULL").select("obs_id").collect()}
    assert Counter((r.obs_id, r.state) for r in nearest if r.station_id == 92) == {x: n for x, n in want.items() if x[0] not in times}


def test_chance_of_staying_must_be_a_chance():
    with pytest.raises(ValueError):
        weather_states.change_costs(4, 1.0)


def test_drift_matches_the_labels_of_single_stations(spark, sf001):
    cutoff = dt.datetime(2025, 11, 16)
    rows = model_drift.station_model_drift_job(spark, sf001, cutoff=cutoff).collect()
    trained = defaultdict(set)
    for r in rows:
        trained[r.station_id].add(r.trained_sq_dist)
        assert 0 <= r.share_shift <= 1 and r.readings > 0 and r.month.day == 1
    assert all(len(values) == 1 for values in trained.values()) and len(trained) > 20
    for station in (92, min(trained)):
        months = defaultdict(list)
        for r in clustering.kmeans_assign_holdout_job(spark, sf001, station=station, cutoff=cutoff).collect():
            months[r.obs_ts.date().replace(day=1)].append(r.sq_dist)
        got = {r.month: (r.readings, r.mean_sq_dist) for r in rows if r.station_id == station}
        assert got == {m: (len(d), pytest.approx(np.mean(d))) for m, d in months.items()}


def test_drift_is_the_part_of_readings_that_changed_cluster(spark, sf001):
    """A year that repeats itself month by month has no drift; one cluster's weather alone has."""
    day = dt.datetime(2025, 5, 1)
    template = readings(spark, sf001).where("obs_ts IS NOT NULL AND station_id = 92").dropna(subset=["air_temp"]).first().asDict()
    rows = []
    for month, temperatures in ((5, [0, 30] * 6), (12, [0, 30] * 3), (1, [30] * 5)):
        at = day.replace(month=month, year=2026 if month == 1 else 2025)
        rows += [template | {
            "obs_id": len(rows) + i, "station_id": 1, "obs_ts": at + dt.timedelta(hours=i), "air_temp": float(t), "air_pressure": 1000.0,
            "avg_wind_direction": 5, "avg_wind_speed": 1.0, "max_wind_direction": 5, "max_wind_speed": 1.0, "relative_humidity": 50.0,
        } for i, t in enumerate(temperatures)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], readings(spark, sf001).schema)
    got = model_drift.model_drift(df, 2, dt.datetime(2025, 12, 1)).orderBy("month").collect()
    assert [(r.month, r.readings, r.mean_sq_dist, r.trained_sq_dist, r.share_shift) for r in got] == [
        (dt.date(2025, 12, 1), 6, 0.0, 0.0, 0.0), (dt.date(2026, 1, 1), 5, 0.0, 0.0, 0.5)
    ]
    assert model_drift.model_drift(df.limit(0), 2, dt.datetime(2025, 12, 1)).count() == 0


def test_pieces_of_a_slice_are_followed_together(monkeypatch):
    """Made-up distances: however short the pieces are, the states are those of the whole sequence."""
    squares = np.random.default_rng(5).integers(0, 4, (97, 3)).astype(float)
    change = weather_states.change_costs(3, 0.6)
    _, ways = weather_states.ways_through(squares / 2, change, np.array([3]), np.arange(3))
    costs = [sum(squares[np.arange(97), w] / 2) + sum(change[a, b] for a, b in itertools.pairwise(w)) for w in ways[:, 0].T]
    want = min(tuple(w) for w, c in zip(ways[:, 0].T.tolist(), costs, strict=True) if c <= min(costs) + 1e-9)
    steps = []
    together = weather_states.ways_through_pieces
    monkeypatch.setattr(weather_states, "ways_through_pieces", lambda own, *a: steps.append(own.shape) or together(own, *a))
    for rows in (4, 7, 200):
        monkeypatch.setattr(weather_states, "PIECE_ROWS", rows)
        found = [weather_states.ways_through_pieces(p, change, np.tile(np.arange(4), (p.shape[1], 1)), np.tile(np.arange(3), (p.shape[1], 1))) for _, p in weather_states.in_pieces(squares / 2)]
        assert sum(n * pieces for n, pieces, _ in steps) == 97 and len(steps) <= 2
        steps.clear()
        costs = np.concatenate([c for c, _ in found])
        ranks = np.array([[[sorted(w[:, p, b].T.tolist()).index(w[:, p, b, e].tolist()) for e in range(3)] for b in range(4)] for _, w in found for p in range(w.shape[1])])
        before, last = weather_states.choose_borders(costs, ranks)
        ways = [w[:, p] for _, w in found for p in range(w.shape[1])]
        assert tuple(int(s) for w, b, e in zip(ways, before, last, strict=True) for s in w[:, b, e]) == want
