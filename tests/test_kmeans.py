"""k-means: fixed start against a NumPy recomputation, seeded fits by their laws."""

from __future__ import annotations

import numpy as np
import pytest

from anemo.operators import kmeans
from anemo.operators.kmeans import centers_frame, lloyd, seeded_kmeans
from pyspark.sql import types as T

BLOBS = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 11)]


def _points(spark, pts, group=None):
    rows = [((group,) if group is not None else ()) + (i, [float(x) for x in p]) for i, p in enumerate(pts)]
    schema = ("g int, " if group is not None else "") + "row_id bigint, features array<double>"
    return spark.createDataFrame(rows, schema)


def _numpy_lloyd(points, centers, rounds):
    pts = np.array(points, dtype=float)
    c = np.array(centers, dtype=float)
    for _ in range(rounds):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        label = d.argmin(axis=1)
        for j in range(len(c)):
            if (label == j).any():
                c[j] = pts[label == j].mean(axis=0)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, d.argmin(axis=1), d.min(axis=1)


def test_fixed_start_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(200, 3)).tolist()
    start = pts[:4]
    vectors = _points(spark, pts)
    model = lloyd(vectors.select("features"), centers_frame(spark, start), dim=3, iterations=10)
    want_c, want_label, want_d = _numpy_lloyd(pts, start, 10)
    got = sorted(model.centers.collect(), key=lambda r: r.cluster_id)
    assert np.allclose([r.center for r in got], want_c, atol=1e-9)
    clusters = {r.cluster_id: r for r in model.clusters(vectors).collect()}
    for j in range(4):
        assert clusters[j].size == int((want_label == j).sum())
        assert clusters[j].cost == pytest.approx(float(want_d[want_label == j].sum()), rel=1e-9)


def test_empty_cluster_keeps_its_center(spark):
    pts = [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]
    start = [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]
    model = lloyd(_points(spark, pts).select("features"), centers_frame(spark, start), dim=2, iterations=3)
    sizes = {r.cluster_id: r.size for r in model.clusters(_points(spark, pts)).collect()}
    assert sizes == {0: 2, 2: 1}
    assert sorted(tuple(r.center) for r in model.centers.collect()) == [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]


def test_grouped_fixed_start_equals_separate_runs(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(60, 2)).tolist()
    b = (rng.normal(size=(40, 2)) + 5).tolist()
    vectors = _points(spark, a, group=1).unionByName(_points(spark, b, group=2))
    init = spark.createDataFrame(
        [(1, j, a[j]) for j in range(3)] + [(2, j, b[j]) for j in range(3)], "g int, cluster_id int, center array<double>"
    )
    model = lloyd(vectors.select("g", "features"), init, dim=2, keys=["g"], iterations=7, trace=True)
    for g, pts in ((1, a), (2, b)):
        want_c, _, want_d = _numpy_lloyd(pts, pts[:3], 7)
        got = sorted((r for r in model.centers.collect() if r.g == g), key=lambda r: r.cluster_id)
        assert np.allclose([r.center for r in got], want_c, atol=1e-9)
        trace = sorted((r for r in model.history.collect() if r.g == g), key=lambda r: r.iteration)
        costs = [r.cost for r in trace]
        assert len(costs) == 8 and all(x >= y - 1e-9 for x, y in zip(costs, costs[1:]))
        assert costs[-1] == pytest.approx(float(want_d.sum()), rel=1e-9)


def test_seeded_two_blobs(spark):
    model = seeded_kmeans(_points(spark, BLOBS), 2, 42, dim=2)
    clusters = sorted(model.clusters(_points(spark, BLOBS)).collect(), key=lambda r: r.center[0])
    assert [tuple(round(v, 6) for v in r.center) for r in clusters] == [(1.0, 1.0), (10.666667, 11.0)]
    assert [r.size for r in clusters] == [4, 3]
    assert sum(r.cost for r in clusters) == pytest.approx(12.666667, rel=1e-6)


def test_seeded_k1_is_the_mean(spark):
    pts = BLOBS[:4]
    model = seeded_kmeans(_points(spark, pts), 1, 42, dim=2)
    clusters = model.clusters(_points(spark, pts)).collect()
    assert [tuple(r.center) for r in clusters] == [(1.0, 1.0)] and clusters[0].cost == pytest.approx(8.0)


def test_seeded_fewer_distinct_points_than_k(spark):
    pts = [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]
    model = seeded_kmeans(_points(spark, pts), 3, 42, dim=2)
    clusters = model.clusters(_points(spark, pts)).collect()
    assert sorted((tuple(r.center), r.size) for r in clusters) == [((0.0, 0.0), 2), ((1.0, 1.0), 1)]
    assert sum(r.cost for r in clusters) == pytest.approx(0.0)


def test_models_trained_in_groups_get_the_same_centers(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = [(m, rng.normal(size=2).tolist()) for m in range(9) for _ in range(30)]
    df = spark.createDataFrame(vectors, "m int, features array<double>")
    init = [(m, j, vectors[30 * m + j][1]) for m in range(9) for j in range(3)]
    start = spark.createDataFrame(init, "m int, cluster_id int, center array<double>")

    def fit():
        model = kmeans.lloyd(df, start, dim=2, keys=["m"], iterations=4, trace=True)
        centers = {(r.m, r.cluster_id): r.center for r in model.centers.collect()}
        return centers, {(r.m, r.iteration): r.cost for r in model.history.collect()}

    centers, costs = fit()
    monkeypatch.setattr(kmeans, "MAX_TRAINED_CENTERS", 6)
    grouped, grouped_costs = fit()
    assert len(centers) == 27 and len(costs) == 45
    assert centers.keys() == grouped.keys() and costs.keys() == grouped_costs.keys()
    assert all(np.allclose(centers[k], grouped[k], atol=1e-12) for k in centers)
    assert all(abs(costs[k] - grouped_costs[k]) < 1e-9 for k in costs)
