"""Models that must not depend on partitions, restarts or earlier runs. All readings are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from anemo.operators import kmeans
from anemo.operators.kmeans import seeded_kmeans, training_copy
from anemo.plans import clustering, exports, station
from anemo.schema import READINGS_SCHEMA
from anemo.streaming import jobs

START = dt.datetime(2025, 5, 1)


def _readings(first: int, count: int, shift: float = 0.0) -> list[tuple]:
    out = []
    for i in range(first, first + count):
        at = START + dt.timedelta(minutes=i)
        wave = [math.sin(i * f) * 10 + 20 + shift * (i % 3) for f in (0.7, 1.3, 2.1, 3.7)]
        out.append((i, 92, at, 1000 + wave[0], wave[1], i * 37 % 360, wave[2], i * 53 % 360, wave[3], 80, 0.5, None, None, 50 + wave[1], at))
    return out


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(_readings(0, 60), READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("init_mode", ["k-means||", "random"])
def test_seed_gives_the_same_centers_on_every_partition_layout(spark, init_mode):
    points = [([math.sin(i * 1.1) * 5, math.cos(i * 2.3) * 3],) for i in range(400)]
    found = []
    for parts in (1, 4, 7):
        vectors = spark.createDataFrame(points[parts:] + points[:parts], "features array<double>").repartition(parts)
        with training_copy(vectors) as copy:
            model = seeded_kmeans(copy, 5, 42, dim=2, init_mode=init_mode)
        found.append([x for r in model.centers.orderBy("cluster_id").collect() for x in r["center"]])
    assert len(found[0]) == 10
    assert found[1] == pytest.approx(found[0], abs=1e-9)
    assert found[2] == pytest.approx(found[0], abs=1e-9)


@pytest.mark.parametrize("job", [clustering.weather_clusters_job, clustering.kmeans_fit_random_job, clustering.kmeans_init_parallel_job])
def test_seeded_jobs_do_not_depend_on_files(spark, monkeypatch, tmp_path, job):
    """With small partitions, so that the training copy has several, as it does for large stations."""
    monkeypatch.setattr(kmeans, "VECTORS_PER_PARTITION", 150)
    rows, found = _readings(0, 700), []
    for files in (1, 4, 7):
        shuffled = spark.createDataFrame(rows[files * 50 :] + rows[: files * 50], READINGS_SCHEMA).repartition(files)
        shuffled.write.parquet(str(tmp_path / str(files) / "readings.parquet"))
        centers = job(spark, str(tmp_path / str(files)), k=5).orderBy("cluster_id").collect()
        found.append([x for r in centers for x in r["center"]])
    assert len(found[0]) == 35
    assert found[1] == pytest.approx(found[0], abs=1e-9)
    assert found[2] == pytest.approx(found[0], abs=1e-9)


def test_start_of_one_cluster_is_a_vector(spark, folder):
    center = clustering.kmeans_init_parallel_job(spark, folder, k=1).first()["center"]
    vectors = clustering.standardized_station_features_job(spark, folder).collect()
    assert any(v["features"] == pytest.approx(center) for v in vectors)


def test_station_without_readings_has_no_clusters(spark, folder):
    for job in (
        clustering.weather_clusters_job,
        clustering.kmeans_fit_job,
        clustering.kmeans_fit_random_job,
        clustering.kmeans_init_parallel_job,
        clustering.kmeans_sweep_job,
        clustering.kmeans_best_of_runs_job,
    ):
        assert job(spark, folder, station=5).count() == 0, job.__name__


def test_labels_of_an_earlier_run_do_not_outlive_the_model(spark, folder, tmp_path):
    out = str(tmp_path / "labels")
    assert exports.cluster_assignments_export_job(spark, folder, k=3, out_path=out).count() == 60
    assert exports.cluster_assignments_export_job(spark, folder, k=61, out_path=out).count() == 0


def test_stream_labels_come_from_the_first_model(spark, folder):
    key = ["obs_id"]
    want = clustering.kmeans_assign_job(spark, folder, k=3).select("obs_id", "cluster_id", "sq_dist").orderBy(key).collect()
    first = jobs.stream_cluster_assign_job(spark, folder, k=3).select("obs_id", "cluster_id", "sq_dist").orderBy(key).collect()
    assert [r[:2] for r in first] == [r[:2] for r in want]
    assert [r[2] for r in first] == pytest.approx([r[2] for r in want])

    # later readings repeat the first ones' measures, amid others that would move a new model
    again = [(i + 1000, *r[1:]) for i, r in enumerate(_readings(0, 60))]
    spark.createDataFrame(again + _readings(60, 200, shift=50.0), READINGS_SCHEMA).write.mode("append").parquet(f"{folder}/readings.parquet")
    labels = {r["obs_id"]: (r["cluster_id"], r["sq_dist"]) for r in jobs.stream_cluster_assign_job(spark, folder, k=3).collect()}
    assert len(labels) == 320
    assert all(labels[i] == labels[i + 1000] for i in range(60))


def test_kept_rows_are_reported(spark, folder, caplog):
    with caplog.at_level("INFO", logger="anemo.plans.station"):
        kept = station.drop_null_rows_job(spark, folder).count()
    assert f"kept {kept} rows" in caplog.text
