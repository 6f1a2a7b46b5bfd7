"""Stored station models, weather spells, the network model, silhouettes and the clean history table."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from anemo.operators.kmeans import ClusterModel
from anemo.plans import exports, network, revisions
from anemo.schema import READINGS_SCHEMA, REVISIONS_SCHEMA

NOON = dt.datetime(2025, 5, 1, 12, 0)


def _reading(obs_id, station=1, temp=10.0, at=NOON):
    return (obs_id, station, at, 1000.0, temp, 90, 1.0, 100, 2.0, 80, 0.5, None, None, 50.0, at)


def _revision(obs_id, revision, minute, temp, station=1):
    made = NOON + dt.timedelta(minutes=minute)
    return (obs_id, station, NOON, 1000.0, temp, 90, 1.0, 100, 2.0, 50.0, revision, made, "fix")


def test_silhouettes_match_all_pairs_of_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 7))
    points[:5] = points[0]
    points[-1] = 50.0  # alone in its cluster
    centers = [points[0], points[7], points[20], points[-1], np.full(7, 900.0)]
    label = ((points[:, None] - np.array(centers)[None]) ** 2).sum(axis=2).argmin(axis=1)
    pairs = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for i, own in enumerate(label):
        mates = [j for j in range(60) if label[j] == own and j != i]
        b = min(pairs[i, label == other].mean() for other in set(label) - {own})
        a = pairs[i, mates].mean() if mates else None
        scores.append(0.0 if a is None else (b - a) / max(a, b))
    keyed = "station_id int, k int, cluster_id int, center array<double>"
    table = [(1, 5, j, c.tolist()) for j, c in enumerate(centers)] + [(2, 5, 0, [0.0] * 7)]
    model = ClusterModel(
        spark.createDataFrame(table, keyed), ("station_id", "k"), 7, 5, vector_keys=("station_id",), n_models=2
    )
    vectors = [(1, p.tolist()) for p in points] + [(2, [1.0] * 7)]
    got = network.silhouettes(spark.createDataFrame(vectors, "station_id int, features array<double>"), model).collect()
    assert [(r.station_id, r.k, r.clusters) for r in got] == [(1, 5, 4)]
    assert abs(got[0].silhouette - np.mean(scores)) < 1e-9


def test_one_best_k_per_station(spark, sf001):
    rows = network.station_best_k_job(spark, sf001, ks=(2, 3)).collect()
    stations = {}
    for r in rows:
        stations.setdefault(r.station_id, []).append(r)
    for of_one in stations.values():
        top = max(r.silhouette for r in of_one)
        close = min(r.k for r in of_one if r.silhouette >= top - 1e-9)
        assert [r.k for r in of_one if r.best] == [close]


def test_network_model_counts_every_vector(spark, sf001, tmp_path):
    path = str(tmp_path / "centers")
    rows = network.network_weather_clusters_job(spark, sf001, centers_path=path).collect()
    kept = exports.clean_numbered_job(spark, sf001).groupBy("station_id").count().collect()
    sizes, shares = {}, {}
    for r in rows:
        sizes[r.station_id] = sizes.get(r.station_id, 0) + r["size"]
        shares[r.station_id] = shares.get(r.station_id, 0) + r.share
    assert sizes == {r.station_id: r["count"] for r in kept}
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    assert spark.read.parquet(f"{path}/0").count() == 4


def test_clean_history_is_the_same_for_every_cutoff(spark, sf001, tmp_path):
    tables = []
    for i, cutoff in enumerate([dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 1)]):
        path = str(tmp_path / str(i))
        tables.append(sorted(map(repr, revisions.clean_history_refresh_job(spark, sf001, cutoff, path).collect())))
    assert tables[0] == tables[1] == tables[2] and tables[0]
    again = revisions.clean_history_refresh_job(spark, sf001, dt.datetime(2025, 6, 1), path)
    assert sorted(map(repr, again.collect())) == tables[0]


def test_a_correction_removes_and_restores_a_clean_reading(spark, tmp_path):
    def load(readings, corrections):
        new = spark.createDataFrame(readings, READINGS_SCHEMA)
        table = revisions.load_clean_history(
            spark, str(tmp_path / "clean"), new, spark.createDataFrame(corrections, REVISIONS_SCHEMA)
        )
        return {r.obs_id: (r.air_temp, r.revision) for r in table.collect()}

    assert load([_reading(1), _reading(2)], [_revision(3, 2, 5, 30.0)]) == {1: (10.0, None), 2: (10.0, None), 3: (30.0, 2)}
    assert load([_reading(3)], [_revision(1, 1, 0, None), _revision(3, 1, 9, 5.0)]) == {2: (10.0, None), 3: (30.0, 2)}
    assert load([], [_revision(1, 1, 3, 11.0)]) == {1: (11.0, 1), 2: (10.0, None), 3: (30.0, 2)}
