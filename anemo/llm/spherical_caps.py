"""Near-duplicate vectors by spherical-cap filters from a structured random product code.

The dimensions are dealt into blocks, each with its own small random code. A filter is one word from
every block's code, so a few words make very many filters. A vector belongs to each filter whose
direction it agrees with beyond a threshold; these are found by list decoding, block sums first,
without trying all filters. A vector gets as many filters as it takes for vectors with a high cosine to
share one almost surely, however large the table. Only vectors that meet in a filter are compared, by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import connected_components, cut_lineage, run_bounds, spanning_links, whole_groups
from anemo.session import broadcast_if_small

MIN_COSINE = 0.93
BLOCKS = 4
# Fewest filters that a vector belongs to, on average; large tables need more.
FILTERS_EACH = 24
# How many of the pairs at the least cosine have to share a filter, measured on so many drawn pairs.
SHARING, DRAWN_PAIRS = 0.995, 2000
# Vectors of a filter compared at once with as many others; bounds the work and memory of a task.
COMPARED_AT_A_TIME = 1024
# Filters looked through at once for earlier meetings.
FILTERS_AT_A_TIME = 4096


def pairs_at(cosine: float, size: int, pairs: int = DRAWN_PAIRS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors and, for each, another one at the given cosine."""
    x, other = np.random.default_rng(seed).standard_normal((2, pairs, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other -= (other * x).sum(axis=1, keepdims=True) * x
    other /= np.maximum(1e-12, np.linalg.norm(other, axis=1, keepdims=True))
    y = cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * other
    return x, y / np.maximum(1e-12, np.linalg.norm(y, axis=1, keepdims=True))


@dataclass
class CapFilters:
    """Filters for vectors of `size` dimensions; `words` is the number of code words in each block."""

    size: int
    words: int
    each: int = FILTERS_EACH
    seed: int = 11

    @classmethod
    def for_rows(cls, rows: int, size: int, min_cosine: float = MIN_COSINE) -> CapFilters:
        """As many filters as keep the chance company in each small, and enough of them for each vector.

        More filters in all make it less likely that two similar vectors share one. So each vector gets more
        of them, until SHARING of the pairs drawn at `min_cosine` meet. Few vectors, or such of few dimensions,
        are all compared: they have one filter.
        """
        words, each = max(16, round((max(1, rows) / 4) ** (1 / BLOCKS))), FILTERS_EACH
        if rows <= COMPARED_AT_A_TIME or size < 2 * BLOCKS:
            words = each = 1
        pairs = pairs_at(min_cosine, size)
        while (filters := cls(size, words, each)).sharing(*pairs) < SHARING and each < words**BLOCKS:
            each += each // 4
        return cls(size, words, each)  # without the directions worked out here, as each task gets a copy

    def sharing(self, left: np.ndarray, right: np.ndarray) -> float:
        """The share of the pairs, one in each row of the two arrays, that have a filter in common."""
        met, step = 0, 100
        for at in range(0, len(left), step):
            found = zip(self.decode(left[at : at + step]), self.decode(right[at : at + step]), strict=True)
            met += sum(bool(np.intersect1d(a, b, assume_unique=True).size) for a, b in found)
        return met / len(left)

    @cached_property
    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Directions of the first and of the second two blocks' word pairs, one in each row."""
        draw = np.random.default_rng(self.seed)
        turn, blocks = draw.permutation(self.size), np.zeros((BLOCKS, self.words, self.size))
        for k, own in enumerate(np.array_split(turn, BLOCKS)):
            code = draw.standard_normal((self.words, len(own)))
            blocks[k][:, own] = code / np.maximum(1e-12, np.linalg.norm(code, axis=1, keepdims=True)) / np.sqrt(BLOCKS)
        pairs = [(blocks[k][:, None] + blocks[k + 1][None]).reshape(-1, self.size) for k in (0, 2)]
        return pairs[0], pairs[1]

    @cached_property
    def threshold(self) -> float:
        """Least agreement with a filter's direction that `each` filters of a random vector reach."""
        return NormalDist().inv_cdf(1 - min(0.5, self.each / self.words**BLOCKS)) / np.sqrt(self.size)

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of the filters of each unit vector, in rising order.

        Where fewer than `each` filters reach the threshold, it is lowered to the one that comes in that
        place, so that no vector has too few to meet its neighbours in.
        """
        left, right = unit @ self.halves[0].T, unit @ self.halves[1].T
        top = min(self.each, left.shape[1])
        best = [np.partition(side, -top, axis=1)[:, -top:] for side in (left, right)]
        sums = (best[0][:, :, None] + best[1][:, None]).reshape(len(unit), -1)
        enough = np.partition(sums, -top, axis=1)[:, -top] - 1e-12
        found = []
        for a, b, least in zip(left, right, np.minimum(self.threshold, enough), strict=True):
            i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
            x, y = np.nonzero(a[i][:, None] + b[j][None] >= least)
            found.append(np.sort(i[x] * len(b) + j[y]))
        return found


def filter_rows(vectors: DataFrame, filters: dict[int, CapFilters]) -> DataFrame:
    """A row for each vector and filter: label, filter, id, copies, unit (the scaled vector), filters.

    `filters` has those for each length of vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                same = batch.take(pa.array(np.flatnonzero(lengths == size)))
                for part in (same.slice(at, 128) for at in range(0, same.num_rows, 128)):
                    x = np.array(part.column("embedding").to_pylist(), np.float64)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    found = filters[size].decode(x)
                    rows = pa.array(np.repeat(np.arange(len(x)), [len(f) for f in found]))
                    columns = {c: part.column(c).take(rows) for c in ("label", "id", "copies")}
                    columns["unit"] = pa.array([v.tobytes() for v in x], pa.binary()).take(rows)
                    columns["filters"] = pa.array([f.tobytes() for f in found], pa.binary()).take(rows)
                    columns["filter"] = pa.array(np.concatenate(found))
                    yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(run, "label string, id long, copies long, unit binary, filters binary, filter long")


def in_blocks(rows: DataFrame, together: int) -> DataFrame:
    """Deal filters of more than `together` vectors into blocks, so that no task compares a whole large filter.

    A row goes to every pair of blocks that its own is in: `a` and `b` number the pair, `own` is the row's block.
    """
    large = rows.groupBy("label", "filter").count().where(F.col("count") > together)
    large = cut_lineage(large.select(F.col("label").alias("of"), F.col("filter").alias("at"), F.ceil(F.col("count") / together).cast("int").alias("blocks")))
    if large.isEmpty():
        return rows.select("*", *(F.lit(0).alias(c) for c in ("own", "a", "b")))
    number = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(broadcast_if_small(large, 64), (F.col("label") == F.col("of")) & (F.col("filter") == F.col("at")), "left")
    dealt = dealt.select(*rows.columns, F.pmod(F.xxhash64("id"), number).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), number - 1)).alias("other"))
    return dealt.select("*", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).drop("other")


def met_before(memberships: list[np.ndarray], left: np.ndarray, right: np.ndarray, here: int) -> np.ndarray:
    """Which of the members `left` and `right` of filter `here` share a filter of a lower number."""
    earlier = [f[: np.searchsorted(f, here)] for f in memberships]
    member = np.repeat(np.arange(len(earlier)), [len(f) for f in earlier])
    _, at, times = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    member, at = member[times[at] > 1], np.unique(at[times[at] > 1], return_inverse=True)[1]
    shared = np.zeros((len(left), len(right)), bool)
    for first in range(0, int(at.max(initial=-1)) + 1, FILTERS_AT_A_TIME):
        own = (at >= first) & (at < first + FILTERS_AT_A_TIME)
        table = np.zeros((len(earlier), FILTERS_AT_A_TIME), np.float32)
        table[member[own], at[own] - first] = 1
        shared |= table[left] @ table[right].T > 0
    return shared


def links_in_filters(rows: DataFrame, min_cosine: float, together: int = COMPARED_AT_A_TIME) -> DataFrame:
    """What each filter contributes: (id, n) link counts and (id, to) links that connect.

    A pair that meets in several filters is counted in the first of them only. Links that connect form a
    spanning tree of the linked vectors that are compared at once, at most `together` with as many others.
    """
    keys = ["label", "filter", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            label = table.column("label").combine_chunks().dictionary_encode()
            label = label.indices.to_numpy() if isinstance(label, pa.DictionaryArray) else label.combine_chunks().indices.to_numpy()
            number, a, b, block, ids, copies = (table.column(c).to_numpy() for c in ("filter", "a", "b", "own", "id", "copies"))
            starts, ends = run_bounds(label, number, a, b)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
                x = np.stack([np.frombuffer(v, np.float64) for v in table.column("unit").slice(s, e - s).to_pylist()])
                left, right = np.flatnonzero(block[s:e] == a[s]), np.flatnonzero(block[s:e] == b[s])
                near = x[left] @ x[right].T >= min_cosine
                if a[s] == b[s]:
                    np.fill_diagonal(near, False)
                if near.any():
                    lists = [np.frombuffer(v, np.int64) for v in table.column("filters").slice(s, e - s).to_pylist()]
                    near &= ~met_before(lists, left, right, int(number[s]))
                if not near.any():
                    continue
                counts = np.zeros(e - s, np.int64)
                counts[left] = near @ copies[s:e][right]
                if a[s] != b[s]:
                    counts[right] = copies[s:e][left] @ near
                links = spanning_links(e - s, lambda i, others, x=x: x[others] @ x[i] >= min_cosine)
                i, j = np.array(links, np.int64).reshape(-1, 2).T
                own = np.flatnonzero(counts)
                out += [(ids[s + i], ids[s + j], np.zeros(len(i), np.int64)), (ids[s + own], ids[s + own], counts[own])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["id", "to", "n"])

    sorted_rows = in_blocks(rows, together).repartition(*keys).sortWithinPartitions(*keys)
    return sorted_rows.mapInArrow(run, "id long, to long, n long")


def similar_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of vectors with the same label, linked by a cosine of `min_cosine` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links
    lead to) and kept (whether it is that one). Equal vectors are compared once and stand for all
    their copies. A vector without label, or that is null, empty or zero, or has a null or
    non-finite component, links with nothing. Vectors of different lengths don't link either.
    """
    usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.where(usable)
    distinct = cut_lineage(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sizes = {r["size"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("size")).count().collect()}
    filters = {size: CapFilters.for_rows(count, size, min_cosine) for size, count in sizes.items()}
    alike = distinct.withColumn("label", F.concat_ws(" ", F.size("embedding"), "label"))  # only vectors of one length are compared
    found = cut_lineage(links_in_filters(filter_rows(alike, filters), min_cosine))
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("n = 0").select("id", "to"))
    classes = distinct.join(counts, "id", "left").join(groups, "id", "left")
    classes = classes.select(
        "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    member = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return member.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
