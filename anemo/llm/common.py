"""Helpers that several text operators share: token rules, folds, grouped batches, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.session import work_dir

# A word is a run of characters other than these: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is.

    `lower` does just that on pure ASCII text and is several times faster than `translate`.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo `folds`."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store an intermediate table in the shared checkpoint folder and go on from there."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def binary_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `keys` so that no group is split between two tables.

    Memory holds one batch and the group that the batch ends in.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
        same_as_held = held and all(
            held[-1].column(k)[held[-1].num_rows - 1] == batch.column(k)[0] for k in keys
        )
        starts = np.flatnonzero(changed)
        if same_as_held and not len(starts):
            held.append(batch)
            continue
        last = int(starts[-1]) if len(starts) else 0
        done = [*held, *([batch.slice(0, last)] if last else [])]
        if done:
            yield pa.Table.from_batches(done)
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of equal keys in sorted arrays."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    return starts, np.concatenate([starts[1:], [len(keys[0])]])


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect just what the full link graph of items 0 to n-1 connects, at most n-1.

    `near(i, others)` tells which of `others` link with i. The walk compares every
    item with those not reached yet, so a tight group costs little more than one pass.
    """
    links: list[tuple[int, int]] = []
    unseen = np.arange(n)
    while len(unseen) > 1:
        frontier, unseen = [int(unseen[0])], unseen[1:]
        while frontier and len(unseen):
            i = frontier.pop()
            hit = near(i, unseen)
            found = unseen[hit].tolist()
            links += [(i, j) for j in found]
            frontier += found
            unseen = unseen[~hit]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that has a link: columns `id`, `component_id`.

    `links` has two columns of ids. Each round points the larger neighbours of an id at the
    smallest one and then joins the smaller ones to it, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Minima are summed up before the
    shuffle and joins are splittable, so an id with very many links is no single task's work.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    )
    edges, seen = cut_lineage(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        edges = cut_lineage(small.select("e.*").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
