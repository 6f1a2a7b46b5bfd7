"""k-means over `array<double>` feature vectors, one model or many at once.

Many models (one per station, per center set, per request, per k, ...) train
together: a model is identified by its key columns, its centers are a small
table, and every iteration is one job over the vectors:

* vectors are packed into blocks of one station (or other group) once, and each
  block is measured against all models of its group with matrix arithmetic;
  a vector belongs to the nearest center, ties to the lowest cluster_id;
* tasks return counts and sums per (model, cluster), which Spark adds up, so a
  model with a huge share of the rows is still summed in every task in parallel;
* each center moves to the mean of its vectors; a center without vectors
  stays where it is.

Between iterations the driver holds the centers, a bounded number at a time. With
no key columns the model's centers are inlined as literals in plain expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.vectors import (
    MAX_UNROLLED_TERMS,
    flatten_centers,
    nearest_center,
    nearest_measured,
    nearest_literal,
    spread,
    squared_distances,
    coordinate_columns,
)
from anemo.operators.vector_blocks import VectorBlocks, cluster_sums, vector_blocks
from anemo.session import MAX_BROADCAST_BYTES, broadcast_if_small, materialize

_CENTER_TYPE = T.ArrayType(T.DoubleType())


def _center_schema(keys_schema: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [*keys_schema, T.StructField("cluster_id", T.IntegerType()), T.StructField("center", _CENTER_TYPE)]
    )


def centers_frame(spark, centers: Sequence[Sequence[float]]) -> DataFrame:
    """A one-model centers table (cluster_id, center) from local coordinates."""
    rows = [(j, [float(v) for v in c]) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, _center_schema([]))


@dataclass
class ClusterModel:
    """Centers of one or many k-means models.

    `centers` has the key columns, `cluster_id` and `center`. `history` (when
    traced) has the key columns, `iteration`, `cost` (against the centers after
    that many updates) and `moved` (largest center move of that update).
    `trained` (when measured) holds what `clusters` returns for the training vectors.
    """

    centers: DataFrame
    keys: tuple[str, ...]
    dim: int
    max_k: int
    history: DataFrame | None = None
    iterations_run: int = 0
    _local: list[tuple[int, list[float]]] | None = field(default=None, repr=False)
    vector_keys: tuple[str, ...] | None = None
    n_models: int | None = None
    trained: DataFrame | None = None

    @property
    def join_keys(self) -> tuple[str, ...]:
        """Columns shared by vectors and centers; several models may share one set of vectors."""
        return self.keys if self.vector_keys is None else self.vector_keys

    def _packed(self) -> DataFrame:
        return self.centers.groupBy(*self.keys).agg(
            F.array_sort(F.collect_list(F.struct("cluster_id", "center"))).alias("_centers")
        )

    def _local_centers(self) -> list[tuple[int, list[float]]]:
        if self._local is None:
            rows = self.centers.select("cluster_id", "center").collect()
            self._local = sorted((r["cluster_id"], list(r["center"])) for r in rows)
        return self._local

    def nearest(self, vectors: DataFrame, features: str = "features") -> DataFrame:
        """`vectors` plus `cluster_id` and `sq_dist` of the nearest center."""
        cols = [c for c in vectors.columns if c not in ("cluster_id", "sq_dist")]
        f = F.col(features)
        if not self.keys:
            local = self._local_centers()
            if not local:
                return vectors.select(*cols, F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("double").alias("sq_dist")).limit(0)
            if len(local) * self.dim <= MAX_UNROLLED_TERMS:
                best = nearest_literal(features, local, self.dim)
            else:
                packed = F.array(
                    *[
                        F.struct(F.lit(j).alias("cluster_id"), F.array(*[F.lit(v) for v in c]).alias("center"))
                        for j, c in local
                    ]
                )
                best = nearest_center(f, packed, self.dim, len(local))
            picked = vectors.select(*cols, best.alias("_best"))
            return picked.select(*cols, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.sq_dist").alias("sq_dist"))
        packed = self._packed()
        wide = self.max_k * self.dim > MAX_UNROLLED_TERMS
        if not wide:
            packed = packed.select(*self.keys, *flatten_centers(F.col("_centers"), self.dim, self.max_k))
        packed = broadcast_if_small(
            packed, row_bytes=self.max_k * (8 * self.dim + 32) + 64, rows=self.n_models
        )
        cols = cols + [k for k in self.keys if k not in cols]
        if wide:
            joined = vectors.join(packed, list(self.join_keys), "inner")
            picked = joined.select(*cols, nearest_center(f, F.col("_centers"), self.dim, self.max_k).alias("_best"))
            return picked.select(*cols, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.sq_dist").alias("sq_dist"))
        joined = vectors.select("*", *spread(features, self.dim)).join(packed, list(self.join_keys), "inner")
        ids = [f"_cid{j}" for j in range(self.max_k)]
        # Each step is a projection of its own, which keeps the code compiled for it small enough to run fast.
        measured = joined.select(*cols, *ids, *squared_distances(self.dim, self.max_k))
        return measured.select(*cols, *nearest_measured([F.col(c) for c in ids]))

    def clusters(self, vectors: DataFrame, features: str = "features") -> DataFrame:
        """One row per non-empty cluster: keys, cluster_id, center, size, cost."""
        assigned = self.nearest(vectors.select(*self.join_keys, features), features)
        sizes = assigned.groupBy(*self.keys, "cluster_id").agg(
            F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("cost")
        )
        return sizes.join(self.centers, [*self.keys, "cluster_id"], "inner").select(
            *self.keys, "cluster_id", "center", "size", "cost"
        )

    def cost(self, vectors: DataFrame, features: str = "features") -> DataFrame:
        """Total squared distance to the nearest center, per model."""
        assigned = self.nearest(vectors.select(*self.join_keys, features), features)
        if self.keys:
            return assigned.groupBy(*self.keys).agg(F.sum("sq_dist").alias("cost"))
        return assigned.groupBy(F.lit(0).alias("_m")).agg(F.sum("sq_dist").alias("cost")).drop("_m")


# Most centers trained in one set of rounds. The driver holds them, and they go to
# the tasks as one broadcast table, so their bytes are bounded too.
MAX_TRAINED_CENTERS = 200_000


def lloyd(
    vectors: DataFrame | VectorBlocks,
    init_centers: DataFrame,
    *,
    dim: int,
    keys: Sequence[str] = (),
    max_k: int | None = None,
    iterations: int = 10,
    tolerance: float | None = None,
    max_iter_col: str | None = None,
    features: str = "features",
    trace: bool = False,
    vector_keys: Sequence[str] | None = None,
    measure: bool = False,
) -> ClusterModel:
    """Run assign-and-average rounds from `init_centers`.

    `vectors` has the key columns and `features`; `init_centers` has the key
    columns, `cluster_id`, `center` and optionally `max_iter_col`. Without a
    `tolerance` exactly `iterations` rounds run; with one, a model stops once
    no center moved more than the tolerance. `max_iter_col` caps rounds per
    model. `vectors` are read twice and packed; blocks that the caller has packed already serve as they are.
    With `measure`, models with key columns also get their `trained` clusters, from the last centers.
    `vector_keys` (a subset of `keys`) joins vectors to models when several
    models share the same vectors, such as one model per k for each station.
    Models whose centers are too many to train at once train in groups, one after another.
    """
    vk = tuple(vector_keys) if vector_keys is not None else None
    keys = tuple(keys)
    init = init_centers.select(*keys, "cluster_id", F.col("center").cast(_CENTER_TYPE), *([max_iter_col] if max_iter_col else []))
    if max_k is None:
        max_k = init.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if not keys:
        return _lloyd_local(vectors, init, dim=dim, iterations=iterations, tolerance=tolerance, features=features, trace=trace)
    centers = materialize(init)
    n_models = centers.select(*keys).distinct().count()
    most = min(MAX_TRAINED_CENTERS, MAX_BROADCAST_BYTES // (8 * dim + 32))
    groups = max(1, -(-n_models * max_k // most))
    group = F.pmod(F.xxhash64(*keys), F.lit(groups))
    packed = isinstance(vectors, VectorBlocks)
    trained = []
    with nullcontext(vectors) if packed else vector_blocks(vectors, vk or keys, dim, features=features) as blocks:
        for g in range(groups):
            model = _train_models(
                blocks,
                centers.where(group == g),
                keys=keys,
                max_k=max_k,
                iterations=iterations,
                tolerance=tolerance,
                max_iter_col=max_iter_col,
                trace=trace,
                measure=measure,
            )
            if groups > 1:  # do not keep what the driver has sent for earlier groups
                model.centers = materialize(model.centers)
            trained.append(model)
    return ClusterModel(
        reduce(DataFrame.unionByName, [m.centers for m in trained]),
        keys,
        dim,
        max_k,
        reduce(DataFrame.unionByName, [m.history for m in trained]) if trace else None,
        max(m.iterations_run for m in trained),
        vector_keys=vk,
        n_models=n_models,
        trained=reduce(DataFrame.unionByName, [m.trained for m in trained]) if measure else None,
    )


# Most aggregate expressions computed in one pass without a shuffle.
MAX_CONDITIONAL_AGGREGATES = 512


def _cluster_sums(
    assigned: DataFrame, ids: Sequence[int], dim: int, f: Column, name: str = "features", *, spread_columns: bool = False
) -> dict:
    """Per cluster id: count `_n`, summed `_cost` and feature sums `_s{i}` (non-empty clusters only).

    For few clusters this is one global aggregate of conditional sums, which
    needs no shuffle by cluster; otherwise a group-by on the cluster id.
    """
    if len(ids) * (dim + 2) > MAX_CONDITIONAL_AGGREGATES:
        rows = assigned.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("sq_dist").alias("_cost"),
            *[F.sum(F.col(f"_x{i}") if spread_columns else F.get(f, i)).alias(f"_s{i}") for i in range(dim)],
        ).collect()
        return {r["cluster_id"]: r.asDict() for r in rows}
    aggs = []
    for j in ids:
        hit = f"cluster_id = {int(j)}"
        aggs.append(f"count(CASE WHEN {hit} THEN 1 END) AS n_{j}")
        aggs.append(f"sum(CASE WHEN {hit} THEN sq_dist END) AS c_{j}")
        aggs.extend(
            f"sum(CASE WHEN {hit} THEN {f'_x{i}' if spread_columns else f'`{name}`[{i}]'} END) AS s_{j}_{i}"
            for i in range(dim)
        )
    row = assigned.selectExpr(*aggs).first()
    out = {}
    for j in ids:
        if row[f"n_{j}"]:
            d = {"_n": row[f"n_{j}"], "_cost": row[f"c_{j}"]}
            d.update({f"_s{i}": row[f"s_{j}_{i}"] for i in range(dim)})
            out[j] = d
    return out


def _training_copy(vectors: DataFrame, join_keys: Sequence[str], features: str, dim: int) -> DataFrame:
    """The vectors as read by every round: keys, the array and its coordinates as plain columns.

    Persisted, and spread over at least the default parallelism when the
    input arrives in fewer partitions (a large input already has more).
    """
    spark = vectors.sparkSession
    copy = vectors.select(*join_keys, features, *spread(features, dim))
    target = spark.sparkContext.defaultParallelism
    if copy.rdd.getNumPartitions() < target:
        copy = copy.repartition(target)
    copy = copy.persist(StorageLevel.MEMORY_AND_DISK)
    return copy


def _train_models(
    blocks: VectorBlocks,
    centers: DataFrame,
    *,
    keys: tuple[str, ...],
    max_k: int,
    iterations: int,
    tolerance: float | None,
    max_iter_col: str | None,
    trace: bool,
    measure: bool,
) -> ClusterModel:
    """Train one group of models: one pass over the blocks per round.

    The centers of all models travel to the tasks; sums per (model, cluster) come
    back and the driver moves the centers.
    """
    spark = centers.sparkSession
    dim = blocks.dim
    key_fields = [centers.schema[k] for k in keys]
    found: dict[tuple, dict[int, list[float]]] = {}
    caps: dict[tuple, int] = {}
    for r in centers.collect():
        key = tuple(r[k] for k in keys)
        found.setdefault(key, {})[r["cluster_id"]] = r["center"]
        if max_iter_col:
            caps[key] = r[max_iter_col]
    ids = {key: sorted(cs) for key, cs in found.items()}
    models = {key: np.array([cs[j] for j in ids[key]], dtype=float) for key, cs in found.items()}
    wide = max_k * dim > MAX_UNROLLED_TERMS
    done: set[tuple] = set()
    history: dict[tuple, list[tuple[float, float]]] = {}
    ran = 0
    for it in range(iterations):
        active = {
            k: v for k, v in models.items() if k not in done and (not max_iter_col or it < (caps.get(k) or 0))
        }
        if not active:
            break
        for key, sums in cluster_sums(blocks, active, keys, wide).items():
            old, n = active[key], sums[:, :1]
            new = np.where(n > 0, sums[:, 2:] / np.maximum(n, 1), old)
            moved = math.sqrt(((new - old) ** 2).sum(axis=1).max())
            models[key] = new
            history.setdefault(key, []).append((float(sums[:, 1].sum()), moved))
            if tolerance is not None and moved <= tolerance:
                done.add(key)
        ran = it + 1
    rows = [(*key, j, c) for key, cs in models.items() for j, c in zip(ids[key], cs.tolist())]
    schema = _center_schema(key_fields)
    model = ClusterModel(spark.createDataFrame(rows, schema), keys, dim, max_k, None, ran, n_models=len(models))
    last = cluster_sums(blocks, models, keys, wide) if trace or measure else {}
    if measure:
        rows = [
            (*key, j, c, int(s[0]), float(s[1]))
            for key, sums in last.items()
            for j, c, s in zip(ids[key], models[key].tolist(), sums)
            if s[0]
        ]
        measured = [T.StructField("size", T.LongType()), T.StructField("cost", T.DoubleType())]
        model.trained = spark.createDataFrame(rows, T.StructType([*schema, *measured]))
    if trace:
        out = []
        for key, hs in history.items():
            costs = [cost for cost, _ in hs] + [float(last[key][:, 1].sum())]
            moves = [0.0] + [moved for _, moved in hs]
            out.extend((*key, i, cost, moved) for i, (cost, moved) in enumerate(zip(costs, moves)))
        hschema = T.StructType(
            [*key_fields, T.StructField("iteration", T.IntegerType()), T.StructField("cost", T.DoubleType()), T.StructField("moved", T.DoubleType())]
        )
        model.history = spark.createDataFrame(out, hschema)
    return model


def _lloyd_local(
    vectors: DataFrame,
    init: DataFrame,
    *,
    dim: int,
    iterations: int,
    tolerance: float | None,
    features: str,
    trace: bool,
) -> ClusterModel:
    """One model: centers live on the driver (k x dim values), sums come from one job per round."""
    spark = vectors.sparkSession
    centers = sorted((r["cluster_id"], [float(v) for v in r["center"]]) for r in init.collect())
    history: list[tuple[int, float, float]] = []
    ran = 0
    f = F.col(features)
    copy = _training_copy(vectors, (), features, dim)
    coords = coordinate_columns(dim)
    for it in range(iterations):
        ids = [j for j, _ in centers]
        if len(centers) * dim <= MAX_UNROLLED_TERMS:
            best = nearest_literal(features, centers, dim, spread_columns=True)
            assigned = copy.select(*coords, best.alias("_b")).select(
                *coords, F.col("_b.cluster_id").alias("cluster_id"), F.col("_b.sq_dist").alias("sq_dist")
            )
            by_id = _cluster_sums(assigned, ids, dim, f, features, spread_columns=True)
        else:
            model = ClusterModel(centers_frame(spark, []), (), dim, len(centers), _local=centers)
            assigned = model.nearest(copy.select(features), features)
            by_id = _cluster_sums(assigned, ids, dim, f, features)
        rows = list(by_id.values())
        cost = sum(r["_cost"] for r in rows)
        new = []
        moved = 0.0
        for j, c in centers:
            r = by_id.get(j)
            nc = c if r is None else [r[f"_s{i}"] / r["_n"] for i in range(dim)]
            moved = max(moved, math.sqrt(sum((a - b) * (a - b) for a, b in zip(nc, c))))
            new.append((j, nc))
        history.append((it, cost, moved))
        centers = new
        ran = it + 1
        if tolerance is not None and moved <= tolerance:
            break
    copy.unpersist()
    final = ClusterModel(centers_frame(spark, [c for _, c in centers]), (), dim, len(centers), iterations_run=ran)
    final._local = centers
    if trace:
        final_cost = final.cost(vectors, features).first()
        last = final_cost["cost"] if final_cost is not None else 0.0
        rows = []
        for i in range(ran + 1):
            cost_i = history[i][1] if i < ran else last
            moved_i = 0.0 if i == 0 else history[i - 1][2]
            rows.append((i, cost_i, moved_i))
        schema = "iteration int, cost double, moved double"
        final.history = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in rows], schema)
    return final


def first_k_centers(ordered_vectors: DataFrame, k: int, order_by: Sequence[Column], features: str = "features") -> DataFrame:
    """Start centers 0..k-1 at the first k vectors in `order_by` order (one model).

    A top-k sort: every task keeps only its first k rows. Fewer than k rows
    give no centers.
    """
    top = ordered_vectors.orderBy(*order_by).limit(k).select(features).collect()
    if len(top) < k:
        return centers_frame(ordered_vectors.sparkSession, [])
    return centers_frame(ordered_vectors.sparkSession, [list(r[features]) for r in top])


# Vectors in one partition of a training copy.
VECTORS_PER_PARTITION = 500_000


@contextmanager
def training_copy(vectors: DataFrame, features: str = "features") -> Iterator[DataFrame]:
    """A cached copy of the feature column whose layout depends on stored values alone.

    Spark ML draws start points partition by partition, so a seed names the same clusters only if the
    partitions are the same however many files or cores there are. Rows are dealt out and sorted by the
    columns beside the features, such as ids, which come from the table as they are. Scaled features don't serve:
    their last digits follow the order in which means were summed.
    """
    stored = [c for c in vectors.columns if c != features] or [features]
    parts = max(1, -(-vectors.count() // VECTORS_PER_PARTITION))
    dealt = vectors.repartition(parts, *stored).sortWithinPartitions(*stored, features)
    copy = dealt.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield copy
    finally:
        copy.unpersist()


def seeded_kmeans(
    vectors: DataFrame,
    k: int,
    seed: int,
    *,
    dim: int,
    init_mode: str = "k-means||",
    init_steps: int = 5,
    iterations: int = 10,
    tolerance: float = 1e-4,
    features: str = "features",
) -> ClusterModel:
    """Train one seeded model with Spark ML's k-means (parallel k-means++ or random start).

    k = 1 has a fixed answer, the mean vector, or without iterations one vector drawn at random. Fewer distinct vectors than k
    give fewer centers, and no vectors give none. On a `training_copy`, the same
    vectors and seed give the same centers. Returned centers are numbered 0.. in model order.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = vectors.sparkSession
    if init_mode not in ("k-means||", "random"):
        raise ValueError(f"unknown k-means start {init_mode!r}")
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1 and not iterations:
        draws = vectors.select(features, F.xxhash64(F.monotonically_increasing_id(), F.lit(int(seed))).alias("_draw"))
        drawn = draws.agg(F.min_by(features, "_draw")).first()[0]
        return ClusterModel(centers_frame(spark, [] if drawn is None else [list(drawn)]), (), dim, 1)
    if k == 1:
        row = vectors.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.get(F.col(features), i)) for i in range(dim)]).first()
        centers = [] if row[0] == 0 else [[float(v) for v in row[1:]]]
        return ClusterModel(centers_frame(spark, centers), (), dim, 1)
    if vectors.isEmpty():
        return ClusterModel(centers_frame(spark, []), (), dim, 0)
    data = vectors.select(array_to_vector(F.col(features)).alias("_v"))
    km = KMeans(
        k=k,
        seed=int(seed),
        maxIter=int(iterations),
        initMode=init_mode,
        initSteps=int(init_steps),
        tol=float(tolerance),
        featuresCol="_v",
    )
    fitted = km.fit(data)
    centers = [[float(v) for v in c] for c in fitted.clusterCenters()]
    return ClusterModel(centers_frame(spark, centers), (), dim, len(centers))
