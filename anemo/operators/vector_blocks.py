"""Vectors packed into blocks, so that many models are measured in one pass with matrix arithmetic.

A block holds vectors of one group, such as a station, as one binary value with a coordinate after the other. Spark deals
out, caches and moves the blocks. Tasks measure each block against all models of its group and return sums per model
and cluster, which Spark adds up, so neither a group's size nor the number of its models matters to a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.vectors import coordinate_columns, spread

# Vectors grouped at once by a task that packs them, most vectors of a block, and vectors in a partition of blocks.
PACKED_ROWS = 500_000
BLOCK_ROWS = 16_384
PARTITION_ROWS = 1_000_000
# Distances held at once: few enough to stay in a core's cache.
HELD_DISTANCES = 16_384
# From this many clusters on, summing by label beats a matrix product.
SUMMED_BY_LABEL = 16


@dataclass(frozen=True)
class VectorBlocks:
    """Cached blocks: the `keys` columns, `_x` with the coordinates and, if asked for, `_ids`."""

    table: DataFrame
    keys: tuple[str, ...]
    dim: int

    def scan(self, measure: Callable[[Iterator[tuple]], Iterator[dict]], schema: str) -> DataFrame:
        """The rows that `measure` makes of a task's blocks, given as (key, coordinates, ids)."""
        keys, dim = self.keys, self.dim

        def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                names = [batch.column(k).to_pylist() for k in keys]
                for i, (x, ids) in enumerate(zip(batch.column("_x"), batch.column("_ids"))):
                    points = np.frombuffer(x.as_buffer(), float).reshape(dim, -1)
                    yield tuple(n[i] for n in names), points, np.frombuffer(ids.as_buffer(), np.int64) if ids.is_valid else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in measure(unpacked(batches)):
                yield pa.RecordBatch.from_pydict(columns)

        return self.table.mapInArrow(run, schema)


@contextmanager
def vector_blocks(
    vectors: DataFrame, keys: Sequence[str], dim: int, *, features: str = "features", row_id: str | None = None
) -> Iterator[VectorBlocks]:
    """Pack `vectors` and cache the blocks while the context is open. Rows with a null key belong to no group."""
    keys = tuple(keys)
    coordinates = coordinate_columns(dim)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PACKED_ROWS:
                yield from blocks(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield from blocks(pa.Table.from_batches(held))

    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        points = np.stack([table.column(c).to_numpy() for c in coordinates])
        ids = table.column("_id").to_numpy() if row_id else None
        groups = table.select(keys).to_pandas().groupby(list(keys), sort=False).indices
        for key, members in groups.items():
            key = key if isinstance(key, tuple) else (key,)
            for start in range(0, len(members), BLOCK_ROWS):
                part = members[start : start + BLOCK_ROWS]
                packed = {k: pa.array([v], table.schema.field(k).type) for k, v in zip(keys, key)}
                packed["_x"] = pa.array([points[:, part].tobytes()], pa.binary())
                packed["_ids"] = pa.array([ids[part].tobytes() if row_id else None], pa.binary())
                yield pa.RecordBatch.from_pydict(packed)

    rows = vectors.dropna(subset=list(keys))
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PARTITION_ROWS))
    wanted = rows.select(*keys, *([F.col(row_id).cast("long").alias("_id")] if row_id else []), *spread(features, dim))
    types = ", ".join(f"`{k}` {vectors.schema[k].dataType.simpleString()}" for k in keys)
    table = wanted.mapInArrow(pack, f"{types}, _x binary, _ids binary").repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield VectorBlocks(table, keys, dim)
    finally:
        table.unpersist()


def by_group(models: dict[tuple, np.ndarray], places: Sequence[int]) -> dict[tuple, list[tuple[np.ndarray, np.ndarray]]]:
    """Models, numbered in their order, by the group whose vectors they share: (numbers, centers) for each number of clusters.

    `places` are the positions of the group's columns in a model's key.
    """
    found: dict[tuple, dict[int, list[int]]] = {}
    centers = list(models.values())
    for number, key in enumerate(models):
        found.setdefault(tuple(key[p] for p in places), {}).setdefault(len(centers[number]), []).append(number)
    return {
        group: [(np.array(numbers), np.stack([centers[n] for n in numbers])) for numbers in sizes.values()]
        for group, sizes in found.items()
    }


def pieces(points: np.ndarray, n_models: int) -> Iterator[tuple[slice, slice]]:
    """Spans of vectors and of models whose distances are held at once."""
    rows = min(points.shape[1], 2048)
    step = max(1, HELD_DISTANCES // rows)
    for start in range(0, points.shape[1], rows):
        for model in range(0, n_models, step):
            yield slice(start, start + rows), slice(model, model + step)


def _nearest_of_many(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for one model with many centers: a matrix product finds the nearest one, and close calls are measured in full."""
    label = np.empty(points.shape[1], np.int64)
    lengths = (centers**2).sum(axis=1)
    step = max(1, 8 * HELD_DISTANCES // len(centers))
    for start in range(0, len(label), step):
        part = points[:, start : start + step]
        distance = lengths - 2 * (part.T @ centers.T)
        found = distance.argmin(axis=1)
        least = distance[np.arange(len(found)), found]
        margin = 1e-13 * ((part**2).sum(axis=0) + lengths.max())
        # written so that distances that are no number are measured in full too
        close = np.flatnonzero((~(distance > (least + margin)[:, None])).sum(axis=1) > 1)
        if len(close):
            found[close] = nearest_by_model(part[:, close], centers[None])[0][0]
        label[start : start + step] = found
    best = np.zeros(len(label))
    for x, c in zip(points, centers.T):
        best += (x - c[label]) ** 2
    return label, best


def nearest_by_model(points: np.ndarray, centers: np.ndarray, wide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each model (first axis of `centers`) and vector: position of the nearest center and squared distance.

    Terms are added in index order and ties go to the first center. Distances that are no number count as the greatest.
    `wide` suits models with very many centers.
    """
    if wide:
        labels, distances = zip(*[_nearest_of_many(points, c) for c in centers])
        return np.stack(labels), np.stack(distances)
    n_models, k, dim = centers.shape
    label = np.zeros((n_models, points.shape[1]), np.int64)
    best = distance = term = None
    for j in range(k):
        distance = np.empty(label.shape) if distance is None or distance is best else distance
        for i in range(dim):
            if i == 0:
                np.subtract(points[0], centers[:, j, 0, None], out=distance)
                np.multiply(distance, distance, out=distance)
                continue
            term = np.subtract(points[i], centers[:, j, i, None], out=term)
            np.multiply(term, term, out=term)
            np.add(distance, term, out=distance)
        if best is None:
            best = distance
            unknown = np.isnan(points.sum()) or np.isnan(centers.sum())
            continue
        closer = distance < best
        if unknown:
            closer |= np.isnan(best) & ~np.isnan(distance)
        np.copyto(best, distance, where=closer)
        np.copyto(label, j, where=closer)
    return label, best


def _sums(points: np.ndarray, label: np.ndarray, k: int) -> np.ndarray:
    """Per model and cluster: the number of vectors and the sums of their coordinates."""
    values = np.concatenate([np.ones((1, points.shape[1])), points])
    if k <= SUMMED_BY_LABEL and np.isfinite(values.sum()):
        member = (label[:, None, :] == np.arange(k)[:, None]).astype(float)
        return (member.reshape(-1, label.shape[1]) @ values.T).reshape(len(label), k, -1)
    return np.stack([np.stack([np.bincount(row, v, k) for v in values], axis=1) for row in label])


def cluster_sums(
    blocks: VectorBlocks, models: dict[tuple, np.ndarray], keys: Sequence[str], wide: bool = False
) -> dict[tuple, np.ndarray]:
    """Per model and cluster: the number of nearest vectors, their summed squared distance and summed coordinates.

    `models` maps each model's key (the `keys` columns, which include those of the blocks) to its centers.
    """
    dim = blocks.dim
    groups = by_group(models, [list(keys).index(k) for k in blocks.keys])
    names = ["n", "cost", *coordinate_columns(dim)]

    def measure(found: Iterator[tuple]) -> Iterator[dict]:
        total: dict[tuple, list[np.ndarray]] = {}
        for group, points, _ in found:
            if group not in groups:
                continue
            if group not in total:
                total[group] = [np.zeros((*centers.shape[:2], dim + 2)) for _, centers in groups[group]]
            for (_, centers), sums in zip(groups[group], total[group]):
                k = centers.shape[1]
                for rows, some in pieces(points, len(centers)):
                    label, best = nearest_by_model(points[:, rows], centers[some], wide)
                    part = _sums(points[:, rows], label, k)
                    sums[some, :, 0] += part[:, :, 0]
                    sums[some, :, 2:] += part[:, :, 1:]
                    places = (label + k * np.arange(len(label))[:, None]).ravel()
                    sums[some, :, 1] += np.bincount(places, best.ravel(), k * len(label)).reshape(-1, k)
        for group, parts in total.items():
            for (numbers, centers), sums in zip(groups[group], parts):
                k = centers.shape[1]
                flat = sums.reshape(-1, dim + 2)
                held = flat[:, 0] > 0
                columns = {"model": np.repeat(numbers, k)[held].astype("int32"), "cluster": np.tile(np.arange(k), len(numbers))[held].astype("int32")}
                yield columns | {name: flat[held, i] for i, name in enumerate(names)}

    schema = "model int, cluster int, " + ", ".join(f"{n} double" for n in names)
    rows = blocks.scan(measure, schema).groupBy("model", "cluster").agg(*[F.sum(n).alias(n) for n in names]).collect()
    sums = [np.zeros((len(centers), dim + 2)) for centers in models.values()]
    for r in rows:
        sums[r[0]][r[1]] = r[2:]
    return dict(zip(models, sums))
