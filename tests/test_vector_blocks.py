"""Measuring packed vectors against many models, compared with plain NumPy. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from anemo.operators import vector_blocks as vb


def _nearest(points, centers):
    distance = ((points[:, None, :] - centers[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("wide", [False, True])
def test_equal_centers_go_to_the_first(wide):
    points = np.random.default_rng(1).normal(size=(3, 500))
    centers = np.random.default_rng(2).normal(size=(2, 40, 3))
    centers[:, 20:] = centers[:, :20]
    label, best = vb.nearest_by_model(points, centers, wide)
    for m in range(2):
        want, distance = _nearest(points.T, centers[m])
        assert label[m].tolist() == want.tolist() and label[m].max() < 20
        assert np.allclose(best[m], distance, atol=1e-12)


def test_a_center_that_is_no_number_attracts_nothing():
    points = np.array([[0.0, 5.0]])
    label, best = vb.nearest_by_model(points, np.array([[[np.nan], [4.0], [1.0]]]))
    assert label.tolist() == [[2, 1]] and best.tolist() == [[1.0, 1.0]]


def test_sums_of_models_that_share_a_group_split_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(vb, "PARTITION_ROWS", 100)
    rng = np.random.default_rng(3)
    groups = {"large": rng.normal(size=(900, 2)), "small": rng.normal(size=(3, 2))}
    rows = [(g, p) for g, points in groups.items() for p in points.tolist()] + [(None, [0.0, 0.0])]
    models = {(g, k): rng.normal(size=(k, 2)) for g in (*groups, "absent") for k in (1, 2, 20)}
    df = spark.createDataFrame(rows, "g string, features array<double>").repartition(5)
    with vb.vector_blocks(df, ["g"], 2) as blocks:
        assert blocks.table.rdd.getNumPartitions() == 10
        found = vb.cluster_sums(blocks, models, ["g", "k"])
    for (g, k), centers in models.items():
        want = np.zeros((k, 4))
        if g in groups:
            label, distance = _nearest(groups[g], centers)
            np.add.at(want, label, np.column_stack([np.ones(len(label)), distance, groups[g]]))
        assert np.allclose(found[g, k], want, atol=1e-9)
