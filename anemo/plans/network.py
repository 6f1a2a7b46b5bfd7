"""Clustering all stations' readings together, and choosing each station's number of clusters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import nullcontext

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.operators.kmeans import ClusterModel
from anemo.operators.vector_blocks import VectorBlocks, cluster_sums, nearest_by_model, pieces, vector_blocks
from anemo.plans.every_station import fixed_start_by_group, scaled_vectors_by_station
from anemo.schema import DEFAULT_FEATURES, DEFAULT_ITERATIONS
from anemo.session import data_key, materialize, output_path
from anemo.sources.tables import readings
from anemo.sources.versions import write_next

DIM = len(DEFAULT_FEATURES)
# Silhouettes this close count as equal, and the lower k wins.
SILHOUETTE_TOLERANCE = 1e-9


def station_shares(vectors: DataFrame, model: ClusterModel) -> DataFrame:
    """station_id, cluster_id, size, share: how often each station sees each cluster."""
    sizes = model.nearest(vectors).groupBy("station_id", "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    total = F.sum("size").over(Window.partitionBy("station_id"))
    return sizes.withColumn("share", F.col("size") / total)


def network_weather_clusters_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    iterations: int = DEFAULT_ITERATIONS,
    centers_path: str | None = None,
) -> DataFrame:
    """Clusters of all stations' standardized readings in one model; how often each station sees each one.

    The centers (cluster_id, center) are stored as a table at `centers_path`.
    """
    vectors, _ = scaled_vectors_by_station(readings(spark, data_dir))
    model = fixed_start_by_group(vectors.withColumn("network", F.lit(0)), ["network"], [k], iterations)
    if model is None:
        return spark.createDataFrame([], "station_id int, cluster_id int, size bigint, share double")
    model = ClusterModel(model.centers.select("cluster_id", "center"), (), DIM, k)
    write_next(model.centers, centers_path or output_path(spark, "network_centers", data_key(data_dir)))
    return station_shares(vectors.select("station_id", "features"), model)


def _scores(points: np.ndarray, centers: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Silhouette of each vector; `parts` has each cluster's size, variance and mean."""
    label = nearest_by_model(points, centers[None])[0][0]
    held = np.flatnonzero(parts[:, 0])
    n, variance, means = parts[held, 0, None], parts[held, 1, None], parts[held, 2:]
    distance = np.zeros((len(held), points.shape[1]))
    for x, mean in zip(points, means.T):
        distance += (x - mean[:, None]) ** 2
    distance += variance
    own = held[:, None] == label
    size = np.broadcast_to(n, own.shape).T[own.T]
    # A vector is no neighbour of its own: the mean is over the n - 1 others.
    a = distance.T[own.T] * size / np.maximum(size - 1, 1)
    b = np.where(own, np.inf, distance).min(axis=0)
    widest = np.maximum(a, b)
    return np.where((size > 1) & (widest != 0), (b - a) / np.where(widest == 0, 1, widest), 0.0)


def silhouettes(vectors: DataFrame | VectorBlocks, model: ClusterModel) -> DataFrame:
    """Model keys, clusters, silhouette: how well the clusters of each model separate.

    The mean squared distance from a vector to the vectors of a cluster is its
    squared distance to their mean plus their variance, so no pairs of vectors are
    formed. Models with fewer than two clusters that hold vectors have no row.
    """
    keys = list(model.keys)
    ids: dict[tuple, list] = {}
    for r in model.centers.select(*keys, "cluster_id", "center").collect():
        ids.setdefault(tuple(r[k] for k in keys), []).append((r["cluster_id"], r["center"]))
    centers = {key: np.array([c for _, c in sorted(cs)], dtype=float) for key, cs in ids.items()}
    packed = isinstance(vectors, VectorBlocks)
    with nullcontext(vectors) if packed else vector_blocks(vectors, model.join_keys, model.dim) as blocks:
        groups: dict[tuple, list[tuple]] = {}
        clusters = []
        for key, sums in cluster_sums(blocks, centers, keys).items():
            n = np.maximum(sums[:, :1], 1)
            means = sums[:, 2:] / n
            variance = np.maximum(0.0, sums[:, 1:2] / n - ((means - centers[key]) ** 2).sum(axis=1, keepdims=True))
            filled = int((sums[:, 0] > 0).sum())
            if filled > 1:
                parts = np.concatenate([sums[:, :1], variance, means], axis=1)
                group = tuple(key[keys.index(k)] for k in blocks.keys)
                groups.setdefault(group, []).append((len(clusters), centers[key], parts))
                clusters.append((len(clusters), *key, filled))

        def measure(found: Iterator[tuple]) -> Iterator[dict]:
            total = np.zeros((len(clusters), 2))
            for group, points, _ in found:
                for number, its_centers, parts in groups.get(group, ()):
                    for rows, _ in pieces(points, 1):
                        total[number] += _scores(points[:, rows], its_centers, parts).sum(), points[:, rows].shape[1]
            seen = np.flatnonzero(total[:, 1])
            yield {"model": seen.astype("int32"), "score": total[seen, 0], "vectors": total[seen, 1]}

        sums = blocks.scan(measure, "model int, score double, vectors double").groupBy("model")
        scored = materialize(sums.agg((F.sum("score") / F.sum("vectors")).alias("silhouette")))
    schema = T.StructType([T.StructField("model", T.IntegerType()), *[model.centers.schema[k] for k in keys], T.StructField("clusters", T.IntegerType())])
    return scored.join(F.broadcast(model.centers.sparkSession.createDataFrame(clusters, schema)), "model").select(*keys, "clusters", "silhouette")


def station_best_k_job(spark: SparkSession, data_dir: str, ks: Sequence[int] = tuple(range(2, 9))) -> DataFrame:
    """station_id, k, clusters, silhouette, best: each station's number of clusters by silhouette."""
    vectors, _ = scaled_vectors_by_station(readings(spark, data_dir))
    with vector_blocks(vectors, ["station_id"], DIM) as blocks:
        model = fixed_start_by_group(vectors, ["station_id"], ks, blocks=blocks)
        if model is None:
            return spark.createDataFrame([], "station_id int, k int, clusters int, silhouette double, best boolean")
        scored = silhouettes(blocks, model)
    station = Window.partitionBy("station_id")
    close = F.col("silhouette") >= F.max("silhouette").over(station) - SILHOUETTE_TOLERANCE
    scored = scored.withColumn("_close", close)
    best = F.col("k") == F.min(F.when(F.col("_close"), F.col("k"))).over(station)
    return scored.select("station_id", "k", "clusters", "silhouette", best.alias("best"))
