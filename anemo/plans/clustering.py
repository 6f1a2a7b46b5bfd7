"""Clustering one station's readings end to end.

The vectors of a station are its readings with none of the seven measures
missing, wind speeds in miles per hour, z-scored with the station's own means
and sample standard deviations. Two ways to cluster them:

* fixed start: centers begin at the vectors of the k earliest kept rows
  (by time, null times last, then obs_id) and move through a set number of
  assign-and-average rounds, so centers, sizes and cost are fully determined;
* seeded: Spark ML's k-means on a copy laid out by the vectors' values, from a seeded parallel k-means++ (k-means||) or
  random start, at most 10 iterations, tolerance 1e-4.

Training reads a persisted copy of the vectors; the returned plans recompute
what they need from the table, so nothing stays cached after a job returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.vectors import assemble
from anemo.operators import observations
from anemo.operators.features import ScalerModel, fit_scaler
from anemo.operators.kmeans import (
    ClusterModel,
    first_k_centers,
    lloyd,
    seeded_kmeans,
    training_copy,
)
from anemo.operators.numbering import time_order
from anemo.plans.station import clean_rows, clean_station_rows, to_mph
from anemo.schema import (
    DEFAULT_FEATURES,
    DEFAULT_INIT_STEPS,
    DEFAULT_ITERATIONS,
    DEFAULT_STATION,
    DEFAULT_TOLERANCE,
)
from anemo.sources.tables import readings

DIM = len(DEFAULT_FEATURES)


@dataclass
class StationVectors:
    """A station's standardized vectors and the scaler that produced them."""

    vectors: DataFrame  # obs_id, obs_ts, [row_number], features
    scaler: ScalerModel

    def persisted(self) -> DataFrame:
        return self.vectors.persist(StorageLevel.MEMORY_AND_DISK)


def station_vectors(df: DataFrame, station: int, *, numbered: bool = False) -> StationVectors:
    """Standardized seven-feature vectors of one station's kept rows."""
    rows = clean_station_rows(df, station, numbered=numbered)
    keep = ["obs_id", "obs_ts"] + (["row_number"] if numbered else [])
    assembled = rows.select(*keep, assemble(DEFAULT_FEATURES).alias("features"))
    scaler = fit_scaler(assembled, DEFAULT_FEATURES, allow_empty=True)
    return StationVectors(scaler.transform(assembled), scaler)


def fixed_start_model(
    vectors: DataFrame, k: int, iterations: int = DEFAULT_ITERATIONS, *, trace: bool = False
) -> ClusterModel | None:
    """Fixed-start model on one station's vectors, or None with fewer than k vectors."""
    cached = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        init = first_k_centers(cached, k, time_order())
        if init.isEmpty():
            return None
        return lloyd(cached.select("features"), init, dim=DIM, iterations=iterations, trace=trace)
    finally:
        cached.unpersist()


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


CLUSTER_SCHEMA = "cluster_id int, center array<double>, size bigint, cost double"


# ---------------------------------------------------------------- feature jobs


def standardized_station_features_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION
) -> DataFrame:
    """obs_id, obs_ts, row_number and z-scored features of one station's kept rows.

    The means and standard deviations used are `station_feature_scaler(...)`.
    """
    sv = station_vectors(readings(spark, data_dir), station, numbered=True)
    return sv.vectors.select("obs_id", "obs_ts", "row_number", "features")


def station_feature_scaler(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """Side output of the standardization: feature, mean, stddev of one station."""
    sv = station_vectors(readings(spark, data_dir), station)
    return sv.scaler.long_stats().select("feature", "mean", "stddev")


def _station_stats(spark: SparkSession, data_dir: str, station: int) -> ScalerModel:
    rows = clean_station_rows(readings(spark, data_dir), station, numbered=False)
    assembled = rows.select(assemble(DEFAULT_FEATURES).alias("features"))
    return fit_scaler(assembled, DEFAULT_FEATURES)


def feature_means_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """feature, mean over one station's clean rows, speeds in mph; no rows is an error."""
    return _station_stats(spark, data_dir, station).long_stats().select("feature", "mean")


def feature_stddevs_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """feature, sample stddev over one station's clean rows, speeds in mph (0 if constant)."""
    return _station_stats(spark, data_dir, station).long_stats().select("feature", "stddev")


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """obs_id and z-scored seven features of every complete reading, all stations, unconverted.

    The statistics used are `standardize_stats(...)`.
    """
    df = readings(spark, data_dir)
    assembled = clean_rows(df).select("obs_id", assemble(DEFAULT_FEATURES).alias("features"))
    scaler = fit_scaler(assembled, DEFAULT_FEATURES, allow_empty=True)
    return scaler.transform(assembled)


def standardize_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of `standardize_job`: feature, mean, stddev."""
    df = readings(spark, data_dir)
    assembled = clean_rows(df).select(assemble(DEFAULT_FEATURES).alias("features"))
    return fit_scaler(assembled, DEFAULT_FEATURES, allow_empty=True).long_stats().select("feature", "mean", "stddev")


# ---------------------------------------------------------------- fixed start


def weather_clusters_fixed_start_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    k: int = 4,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """cluster_id, center, size, cost of the fixed-start model of one station."""
    return fixed_start_clusters(readings(spark, data_dir), station, k, iterations)


def fixed_start_clusters(
    df: DataFrame, station: int = DEFAULT_STATION, k: int = 4, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """cluster_id, center, size, cost of the fixed-start model of one station of `df`.

    `df` is any table with the readings columns used: obs_id, station_id,
    obs_ts and the seven measures.
    """
    sv = station_vectors(df, station)
    model = fixed_start_model(sv.vectors, k, iterations)
    if model is None:
        return _empty(df.sparkSession, CLUSTER_SCHEMA)
    return model.clusters(sv.vectors)


def kmeans_centers_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """cluster_id, feature, value: every final center coordinate, empty clusters included."""
    sv = station_vectors(readings(spark, data_dir), station)
    model = fixed_start_model(sv.vectors, k)
    if model is None:
        return _empty(spark, "cluster_id int, feature string, value double")
    names = F.array(*[F.lit(n) for n in DEFAULT_FEATURES])
    z = model.centers.select(
        "cluster_id", F.explode(F.arrays_zip(names.alias("feature"), F.col("center").alias("value"))).alias("z")
    )
    return z.select("cluster_id", "z.feature", "z.value")


def kmeans_assign_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """obs_id, row_number, cluster_id, sq_dist for every vector under the fixed-start model."""
    return _assignments(spark, data_dir, station, k).select("obs_id", "row_number", "cluster_id", "sq_dist")


def _assignments(spark: SparkSession, data_dir: str, station: int, k: int) -> DataFrame:
    df = readings(spark, data_dir)
    sv = station_vectors(df, station)
    model = fixed_start_model(sv.vectors, k)
    if model is None:
        return _empty(spark, "obs_id bigint, obs_ts timestamp_ntz, row_number bigint, cluster_id int, sq_dist double")
    numbered = clean_station_rows(df, station, numbered=True)
    assembled = numbered.select("obs_id", "obs_ts", "row_number", assemble(DEFAULT_FEATURES).alias("features"))
    return model.nearest(sv.scaler.transform(assembled))


def kmeans_cost_job(spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4) -> DataFrame:
    """One row: total squared distance to the nearest final fixed-start center."""
    sv = station_vectors(readings(spark, data_dir), station)
    model = fixed_start_model(sv.vectors, k)
    if model is None:
        return _empty(spark, "cost double")
    return model.cost(sv.vectors)


def kmeans_cluster_sizes_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """cluster_id, size of every non-empty fixed-start cluster."""
    return weather_clusters_fixed_start_job(spark, data_dir, station, k).select("cluster_id", "size")


def kmeans_fixed_start_trace_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    k: int = 4,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """iteration, cost, moved: the cost after each update and the largest center move."""
    sv = station_vectors(readings(spark, data_dir), station)
    model = fixed_start_model(sv.vectors, k, iterations, trace=True)
    if model is None:
        return _empty(spark, "iteration int, cost double, moved double")
    return model.history


def kmeans_sweep_fixed_start_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    ks: Sequence[int] = tuple(range(1, 9)),
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """k, clusters, cost of the fixed-start model for each k with at least k vectors.

    All k values train together in the same rounds over one copy of the vectors.
    """
    from anemo.plans.every_station import fixed_start_by_group

    sv = station_vectors(readings(spark, data_dir), station)
    vectors = sv.vectors.select(F.lit(station).alias("station_id"), "obs_id", "obs_ts", "features")
    model = fixed_start_by_group(vectors, ["station_id"], ks, iterations, measure=True)
    if model is None:
        return _empty(spark, "k int, clusters int, cost double")
    return model.trained.groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"), F.sum("cost").alias("cost")
    )


def cluster_centers_original_units_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4
) -> DataFrame:
    """cluster_id, size and each feature's center mapped back as mean + z * sd (mph, degrees)."""
    sv = station_vectors(readings(spark, data_dir), station)
    model = fixed_start_model(sv.vectors, k)
    schema = "cluster_id int, size bigint, " + ", ".join(f"{n} double" for n in DEFAULT_FEATURES)
    if model is None:
        return _empty(spark, schema)
    clusters = model.clusters(sv.vectors)
    means, sds = sv.scaler.means, sv.scaler.stddevs
    values = [
        (F.lit(m) + F.get(F.col("center"), i) * F.lit(s)).alias(n)
        for i, (n, m, s) in enumerate(zip(DEFAULT_FEATURES, means, sds))
    ]
    return clusters.select("cluster_id", "size", *values)


def kmeans_assign_holdout_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    k: int = 4,
    cutoff: dt.datetime = dt.datetime(2025, 12, 1),
) -> DataFrame:
    """Fit on the station's rows before `cutoff`; label the rows at or after it.

    obs_id, obs_ts, cluster_id, sq_dist per scoring row. Rows with a null time
    are in neither set. Scoring rows use the training statistics.
    """
    df = readings(spark, data_dir)
    rows = observations.filter_station(df, station).select("obs_id", "obs_ts", *DEFAULT_FEATURES)
    rows = to_mph(clean_rows(rows))
    # A wall-clock literal, so the cutoff does not depend on the session time zone.
    limit = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    train = rows.where(F.col("obs_ts") < limit).select("obs_id", "obs_ts", assemble(DEFAULT_FEATURES).alias("features"))
    score = rows.where(F.col("obs_ts") >= limit).select("obs_id", "obs_ts", assemble(DEFAULT_FEATURES).alias("features"))
    scaler = fit_scaler(train, DEFAULT_FEATURES, allow_empty=True)
    model = fixed_start_model(scaler.transform(train), k)
    if model is None:
        return _empty(spark, "obs_id bigint, obs_ts timestamp_ntz, cluster_id int, sq_dist double")
    return model.nearest(scaler.transform(score)).select("obs_id", "obs_ts", "cluster_id", "sq_dist")


# ---------------------------------------------------------------- seeded


def _seeded(
    sv: StationVectors,
    k: int,
    seed: int,
    init_mode: str = "k-means||",
    init_steps: int = DEFAULT_INIT_STEPS,
    iterations: int = DEFAULT_ITERATIONS,
) -> ClusterModel:
    with training_copy(sv.vectors) as vectors:
        return seeded_kmeans(
            vectors,
            k,
            seed,
            dim=DIM,
            init_mode=init_mode,
            init_steps=init_steps,
            iterations=iterations,
            tolerance=DEFAULT_TOLERANCE,
        )


def weather_clusters_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4, seed: int = 42
) -> DataFrame:
    """cluster_id, center, size, cost of seeded k-means on one station's vectors."""
    sv = station_vectors(readings(spark, data_dir), station)
    return _seeded(sv, k, seed).clusters(sv.vectors)


def kmeans_fit_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4, seed: int = 42
) -> DataFrame:
    """cluster_id, center of seeded k-means from a parallel k-means++ start."""
    sv = station_vectors(readings(spark, data_dir), station)
    return _seeded(sv, k, seed).centers


def kmeans_fit_random_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4, seed: int = 42
) -> DataFrame:
    """cluster_id, center, size, cost of seeded k-means from k randomly drawn vectors."""
    sv = station_vectors(readings(spark, data_dir), station)
    return _seeded(sv, k, seed, init_mode="random").clusters(sv.vectors)


def kmeans_init_parallel_job(
    spark: SparkSession, data_dir: str, station: int = DEFAULT_STATION, k: int = 4, seed: int = 42
) -> DataFrame:
    """cluster_id, center: the seeded parallel k-means++ start, before any training round."""
    sv = station_vectors(readings(spark, data_dir), station)
    return _seeded(sv, k, seed, iterations=0).centers


def kmeans_sweep_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    ks: Sequence[int] = tuple(range(2, 11)),
    seed: int = 42,
) -> DataFrame:
    """k, clusters, cost of a seeded fit for each k on one persisted copy of the vectors."""
    sv = station_vectors(readings(spark, data_dir), station)
    rows = []
    with training_copy(sv.vectors) as cached:
        for k in ks:
            model = seeded_kmeans(cached, k, seed, dim=DIM, tolerance=DEFAULT_TOLERANCE)
            got = model.clusters(cached).agg(F.count(F.lit(1)), F.sum("cost")).first()
            if got[0]:
                rows.append((int(k), int(got[0]), float(got[1])))
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


def kmeans_best_of_runs_job(
    spark: SparkSession,
    data_dir: str,
    station: int = DEFAULT_STATION,
    k: int = 4,
    seed: int = 42,
    runs: int = 1,
) -> DataFrame:
    """run, cluster_id, center, size, cost of the lowest-cost run among seeds seed..seed+runs-1."""
    sv = station_vectors(readings(spark, data_dir), station)
    with training_copy(sv.vectors) as cached:
        best = None
        for r in range(runs):
            model = seeded_kmeans(cached, k, seed + r, dim=DIM, tolerance=DEFAULT_TOLERANCE)
            clusters = model.clusters(cached).collect()
            cost = sum(c["cost"] for c in clusters)
            if best is None or cost < best[0]:
                best = (cost, r, clusters)
    rows = [(best[1], c["cluster_id"], list(c["center"]), c["size"], c["cost"]) for c in best[2]]
    return spark.createDataFrame(rows, "run int, cluster_id int, center array<double>, size bigint, cost double")

