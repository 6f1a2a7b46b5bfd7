"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from anemo.llm import phrases

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_collocations(documents: list[tuple], min_count: int, each: int) -> list[tuple]:
    """The operator's rows, by counting every phrase of every text."""
    found: dict[str, Counter] = {}
    for _, text, lang, *_ in documents:
        counts = found.setdefault("und" if lang is None else lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = []
    for lang, counts in found.items():
        total = sum(v for k, v in counts.items() if len(k) == 1)
        frequent = {k: v for k, v in counts.items() if len(k) > 1 and v >= min_count}
        scored = []
        for phrase, a in frequent.items():
            longer = [v for k, v in frequent.items() if len(k) > len(phrase) and any(k[i : i + len(phrase)] == phrase for i in range(len(k)))]
            if any(100 * v >= 80 * a for v in longer):
                continue
            cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:each], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(rows)


def made_up_documents() -> list[tuple]:
    """Texts that were made up for the test, with odd spaces, marks and letters."""
    rng = random.Random(3)
    words = ["new", "York", "city", "HALL", "the", "of", "ÜBER", "über", "a", "　", "x y", "émoji🎉", "|"]
    between = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "; ", " ! "]
    texts = []
    for i in range(900):
        parts = [rng.choice(words[: 4 if i % 2 else None]) + rng.choice(between) for _ in range(rng.choice([0, 1, 5, 40]))]
        texts.append("".join(parts))
    texts += ["as soon as possible"] * 40 + ["soon as"] * 9 + [None, "", " ", ".", "la la la la la la"] * 8
    return [(i // 2, text, [None, "en", "de", "en", ""][i % 5], "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("least, each", [(30, 2000), (7, 25)])
def test_collocations_match_a_plain_count(spark, least, each):
    documents = made_up_documents()
    got = phrases.collocations(spark.createDataFrame(documents, SCHEMA).repartition(7), least, each)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = sorted(tuple(r) for r in got.collect())
    want = plain_collocations(documents, least, each)
    assert len(want) > 20
    assert rows == want


def test_blocks_cut_texts_at_words(monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_AT_A_TIME", 5)
    numbers = phrases.WordNumbers()
    found = phrases.word_numbers(b"One two, three  longerword\nx", numbers)
    assert [numbers.words[i] for i in found] == [b"one", b"two", b"\n", b"three", b"longerword", b"\n", b"x", b"\n"]


def test_blocks_hold_whole_texts_by_language(monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_A_TIME", 4)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en", "en"], "text": ["a b", "c", "d", None]})
    blocks = [(lang, [numbers.words[i] for i in found]) for lang, found, numbers in phrases.text_blocks(iter([batch]))]
    assert blocks == [("en", [b"a", b"b", b"\n"]), ("de", [b"c", b"\n"]), ("en", [b"d", b"\n", b"\n"])]


def test_scores_are_exact_for_very_large_counts(spark):
    a, left, right = 3 * 10**17 + 7, 9 * 10**17 + 1, 8 * 10**17 + 3
    frequent = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right)], "lang string, phrase string, size int, count long")
    row = phrases.scored_phrases(frequent).first()
    assert row["score"] == 2_000_000 * a // (left + right)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
