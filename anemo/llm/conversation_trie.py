"""The trie of conversation openings: which beginnings conversations share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards. Each shard writes its part of the trie as balanced
parentheses, from which the size, members, leaves and savings of every subtree are read off. Nodes on a
shard's first and last path may go on in the next shard. Those few are merged in order afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import cut_lineage
from anemo.llm.parentheses import Parentheses
from anemo.llm.source_mixing import word_count
from anemo.session import broadcast_if_small

MARK_BYTES = 16
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_NODE_TYPES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# `node` and `parent` name the nodes that shards share; `ends` lists the ids that end there.
_PART_TYPES = f"{_NODE_TYPES}, shared boolean, shard long, place long, node binary, parent binary, words long, ends binary"


def turn_mark(role: Column, text: Column) -> Column:
    """16 bytes, in hexadecimal digits, of a digest of role and text that tell a turn from every other."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * MARK_BYTES)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, the marks of its turns in order as one binary `path`, and the `words` of each turn."""
    marks = turns.select("conv_id", F.struct("turn", turn_mark(F.col("role"), F.col("text")).alias("mark"), word_count(F.col("text")).alias("words")).alias("turn"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id", F.lit(None).cast(marks.schema["turn"].dataType).alias("turn")))
    ordered = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.mark", ""))
    return ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("turns.words").alias("words"))


def _node_name(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()[:MARK_BYTES]


def _id_list(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def shard_nodes(ids: np.ndarray, paths: list[bytes], words: np.ndarray, shard: int) -> pa.RecordBatch:
    """The trie nodes of conversations sorted by path and id; `words` lists those of all their turns.

    Nodes on the first and the last path are marked as shared. They carry only what the shard knows for sure: the
    conversations that end there and the sums of their subtrees that lie wholly inside.
    """
    depth = np.array([len(p) // MARK_BYTES for p in paths])
    starts = np.concatenate([[0], np.cumsum(depth)])
    marks = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, MARK_BYTES // 8)
    level = np.arange(len(marks)) - np.repeat(starts[:-1], depth)
    row = np.repeat(np.arange(len(paths)), depth)
    # turns that a conversation shares with the one before it: up to the first that differs
    before = np.where((row > 0) & (level < np.concatenate([[0], depth])[row]), np.concatenate([[0], starts])[row] + level, -1)
    same = before >= 0
    same[same] = (marks[same] == marks[before[same]]).all(axis=1)
    shared = depth.copy()
    np.minimum.at(shared, row[~same], level[~same])

    # preorder: the root, then the turns that each conversation adds; level 0 is the root
    fresh = level >= shared[row]
    tokens = np.concatenate([[0], words[fresh]])
    levels = np.concatenate([[0], level[fresh] + 1])
    added, n = depth - shared, len(levels)
    closing = np.concatenate([depth[:-1] - shared[1:], [depth[-1] + 1]])
    runs = np.stack([added, closing], axis=1).ravel()
    runs[0] += 1
    tree = Parentheses(np.repeat(np.tile([True, False], len(paths)), runs))
    places = np.flatnonzero(tree.opens)
    closes = tree.find_close(places)
    behind = np.arange(n) + (closes - places + 1) // 2  # the first node behind each subtree
    leaves = tree.leaves(places, closes)

    last = np.cumsum(added)  # the node at which each conversation ends
    total = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=n))])
    members = total[behind] - total[:n]
    saved = np.concatenate([[0], np.cumsum((members - 1) * tokens)])
    smallest = np.full(n + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, last, ids)
    least = np.minimum.reduceat(smallest, np.stack([np.arange(n), behind], axis=1).ravel())[::2]
    order = np.argsort(levels * n + np.arange(n))
    keys = levels[order] * n + order
    parent = np.where(levels > 0, order[np.searchsorted(keys, (levels - 1) * n + np.arange(n)) - 1], -1)
    children = np.bincount(parent[1:], minlength=n)

    open_here = (np.arange(n) <= depth[0]) | (behind == n)
    tops = np.flatnonzero(~open_here & open_here[parent])
    own = {name: np.zeros(n, np.int64) for name in ("members", "leaves", "saved", "children")}
    own["members"] += np.diff(total)
    for name, values in (("members", members), ("leaves", leaves), ("saved", saved[behind] - saved[:n]), ("children", np.ones(n, np.int64))):
        np.add.at(own[name], parent[tops], values[tops])
    nearest = smallest[:n].copy()
    np.minimum.at(nearest, parent[tops], least[tops])
    pick = lambda name, whole: np.where(open_here, own[name], whole)

    ends, digests = [None] * n, [hashlib.sha256(b"").hexdigest()] * n
    first = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)], strict=True):
        node, listed = int(last[a]), _id_list(ids[a:b])
        if open_here[node]:
            ends[node] = listed
        else:
            digests[node] = hashlib.sha256(listed).hexdigest()
    of_row = np.concatenate([[0], row[fresh]])
    names: list[bytes | None] = [None] * n
    for node in np.flatnonzero(open_here).tolist():
        names[node] = _node_name(paths[of_row[node]][: int(levels[node]) * MARK_BYTES])
    above = [names[p] if p >= 0 else None for p in parent.tolist()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.where(open_here, nearest, least)), pa.array(levels), pa.array(least[parent], mask=open_here[parent]),
            pa.array(pick("members", members)), pa.array(pick("children", children)), pa.array(pick("leaves", leaves)),
            pa.array(pick("saved", saved[behind] - saved[:n])), pa.array(digests), pa.array(open_here),
            pa.array(np.full(n, shard)), pa.array(np.arange(n)), pa.array(names, pa.binary()), pa.array(above, pa.binary()),
            pa.array(tokens), pa.array(ends, pa.binary()),
        ],
        [*NODE_COLUMNS, "shared", "shard", "place", "node", "parent", "words", "ends"],
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is not None:
        words = rows["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield shard_nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), words.astype(np.int64), TaskContext.get().partitionId())


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the parts that shards hold of them, which come in preorder, shard by shard.

    Only the nodes on the current path are in memory, with a running digest of the ids that end there.
    """
    path: list[dict] = []

    def close() -> dict:
        node = path.pop()
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if path:
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                path[-1][name] += node[name]
            path[-1]["conv_id"] = min(path[-1]["conv_id"], node["conv_id"])
            path[-1]["n_children"] += 1
        return node | {"ends_sha256": node["digest"].hexdigest()}

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), *[(c, pa.int64()) for c in NODE_COLUMNS[3:7]], ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())])
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            while len(path) > part["depth"] and path[part["depth"]]["node"] != part["node"]:
                done.append(close())
            if len(path) == part["depth"]:
                path.append(part | {"digest": hashlib.sha256(part["ends"] or b""), "begun": part["ends"] is not None})
                continue
            node = path[part["depth"]]
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += part[name]
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"] is not None:
                node["digest"].update(b"," * node["begun"] + part["ends"])
                node["begun"] = True
        yield pa.RecordBatch.from_pylist([{k: x[k] for k in schema.names} for x in done], schema)
    yield pa.RecordBatch.from_pylist([{k: x[k] for k in schema.names} for x in [close() for _ in range(len(path))]], schema)


def opening_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first, and turns that share their
    number by a digest. A null role or text counts as empty, and turns are equal if both are. `conversations` may
    name, by conv_id, conversations to count even if they have no turns. Rows that are repeated count as turns
    of their own. Other columns are not looked at, and without conversations there are no rows.

    Returns conv_id (the smallest of the conversations that begin so), depth (turns of the beginning),
    parent_conv_id (the same of the beginning that is one turn shorter), n_convs, n_children, n_leaves (in the
    subtree), saved_tokens (words that need not be stored again, over the subtree) and ends_sha256, the SHA-256 of
    the ids of the conversations that end there, in ascending order.

    Copies of one conversation are spread over shards like any others. A task holds its shard and 24 bytes for each
    turn of a conversation, not texts.
    """
    paths = cut_lineage(conversation_paths(turns, conversations))
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = cut_lineage(sorted_paths.mapInArrow(_shards, _PART_TYPES))
    shared = parts.where("shared").drop("shared", "parent_conv_id", "ends_sha256")
    merged_types = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary"
    merged = cut_lineage(shared.repartition(1).sortWithinPartitions("shard", "place").mapInArrow(_merged, merged_types))
    above = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), 64)
    inside = parts.where("NOT shared").select(*NODE_COLUMNS, "parent")
    nodes = inside.unionByName(merged.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*NODE_COLUMNS)
