"""The trie of conversation openings against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from anemo.llm import conversation_trie
from anemo.llm.parentheses import Parentheses

SCHEMA = "conv_id long, turn long, role string, text string, words string"


def plain_trie(turns: list[tuple], ids: list[int] = ()) -> set[tuple]:
    """Every node as a tuple of the operator's columns, found by looking at all beginnings one by one."""
    conversations: dict[int, list] = {i: [] for i in ids}
    for conv_id, turn, role, text, *_ in turns:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {i: tuple(x[2:] for x in sorted(ts)) for i, ts in conversations.items()}
    members: dict[tuple, list[int]] = {}
    for i, path in whole.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        kids = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(own) if whole[i] == path)
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(own), len(path), parent, len(own), len(kids), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_turns(seed: int, conversations: int) -> list[tuple]:
    """Chat turns that were made up for the test: few different ones, so that many conversations begin alike."""
    rng = random.Random(seed)
    says = ["hi", "hi there", None, "", "one two  three", "ünï\tcode"]
    turns = []
    for i in range(conversations):
        length = rng.choice([1, 2, 3, 5, 8]) if i % 3 else 4
        for place in range(length):
            text = says[place % 3] if i % 3 == 0 else rng.choice(says)
            turns.append((i * 7 - 20, None if place == 0 else place, rng.choice(["user", None]) if i % 3 else "user", text, "clash"))
    return turns


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_matches_all_beginnings(spark, shards):
    turns = made_up_turns(shards, 120)
    ids = [-500, 3, 10_000_000_000]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    try:
        named = spark.createDataFrame([(i,) for i in ids], "conv_id long")
        got = conversation_trie.opening_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), named)
        rows = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.columns == list(conversation_trie.NODE_COLUMNS)
    want = plain_trie(turns, ids)
    assert len(rows) == len(set(rows)) == len(want)
    assert set(rows) == want


def test_empty_table_and_repeated_turns(spark):
    assert conversation_trie.opening_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    turns = [(1, 0, "user", "a b", ""), (1, 0, "user", "a b", ""), (2, 0, "user", "a b", "")]
    got = {tuple(r) for r in conversation_trie.opening_trie(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert got == plain_trie(turns)


def test_find_close_on_deep_and_wide_trees():
    rng = random.Random(5)
    for bias in (0.5, 0.9, 0.1):
        opens, height = [True], 1
        while height:
            up = len(opens) < 3000 and (height == 1 or rng.random() < bias)
            opens.append(up)
            height += 1 if up else -1
        tree, stack, closes = Parentheses(np.array(opens)), [], {}
        for place, up in enumerate(opens):
            if up:
                stack.append(place)
            else:
                closes[stack.pop()] = place
        places = np.array(sorted(closes))
        found = tree.find_close(places)
        assert found.tolist() == [closes[p] for p in places.tolist()]
        leaves = [sum(opens[i] and not opens[i + 1] for i in range(p, closes[p])) for p in places.tolist()[:50]]
        assert tree.leaves(places, found)[:50].tolist() == leaves
