"""Token counts against the tokenizer itself on whole texts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from anemo.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string"

# Made-up pieces of text that are put together at random: spaces, line ends, special strings, letters of many kinds.
PIECES = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "é", "漢", "　", " ", "\r", "\x00", "<s>", "</s>", "<unk>", "▁", ".", "23", "🎉", "﻿"]


def plain_count(texts: list[str | None]) -> list[int]:
    model, _ = token_counts.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    return [len(model.encode(x or "")) for x in texts]


def test_whole_table_matches_the_tokenizer(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
    want = dict(zip(texts, plain_count(list(texts.values())), strict=True))
    got = token_counts.count_tokens(documents).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want and len(got) == len(want)
    assert all(r["n_bytes"] == len((texts[r["doc_id"]] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 4096) for r in got)


def test_odd_texts(spark):
    rng = random.Random(11)
    texts = [None, "", " ", "\n", *["".join(rng.choices(PIECES, k=rng.randrange(1, 14))) for _ in range(3000)]]
    texts += ["word " * 5000, "x" * 20_000, " " * 9000, "same", "same"]
    rows = spark.createDataFrame([(i // 2, x, "clash") for i, x in enumerate(texts)], SCHEMA).repartition(3)
    got = token_counts.count_tokens(rows, limit=3).groupBy("n_tokens", "over_limit").agg(F.count("*").alias("n")).collect()
    want = plain_count(texts)
    assert {(r["n_tokens"], r["over_limit"]): r["n"] for r in got} == {(n, n > 3): want.count(n) for n in set(want)}


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "BYTES_AT_A_TIME", 6)
    monkeypatch.setattr(token_counts, "REMEMBERED", 20)
    lengths = token_counts.TokenLengths(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), {b"the": 1})
    rng = random.Random(12)
    texts = ["".join(rng.choices(PIECES, k=40)) for _ in range(2000)]
    assert [lengths.of_text(x.encode()) for x in texts] == plain_count(texts)


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA)).collect() == []
