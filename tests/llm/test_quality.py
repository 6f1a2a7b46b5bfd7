"""The quality model against a plain computation, and on odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from anemo.llm import kneser_ney

# Invented texts.
TEXTS = ["the cat sat on the mat", "the dog sat on the log and sat", "a cat and a dog", "über den Fluss", "zzzz qqqq", "the", None, ""]
SCHEMA = "doc_id long, text string, lang string, key int, value int"


def _plain_perplexities(training, texts):
    """The same model in dictionaries, each byte looked up at its longest known gram."""
    order = kneser_ney.ORDER
    split = lambda text: [(bytes(order - 1) + text)[i : i + order] for i in range(len(text))]
    levels = [Counter(g for t in training for g in split(t))]
    while len(levels) < order:
        levels.append(Counter(g[1:] for g in levels[-1]))
    chance, left = {b"": 1 / 256}, {}
    for level in reversed(levels):
        off = kneser_ney.discounts(Counter(level.values()))
        total, given = Counter(), Counter()
        for g, n in level.items():
            total[g[:-1]] += n
            given[g[:-1]] += off[min(n, 3) - 1]
        left |= {c: given[c] / total[c] for c in total}
        for g, n in level.items():
            chance[g] = (n - off[min(n, 3) - 1]) / total[g[:-1]] + left[g[:-1]] * chance[g[1:]]

    def log_chance(g):
        return math.log(chance[g]) if g in chance else math.log(left.get(g[:-1], 1)) + log_chance(g[1:])

    return [math.exp(-sum(map(log_chance, split(t))) / len(t)) if t else None for t in texts]


@pytest.mark.parametrize("frequent", [1, 40, kneser_ney.FREQUENT])
def test_perplexities_match_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(kneser_ney, "FREQUENT", frequent)
    monkeypatch.setattr(kneser_ney, "BYTES_AT_A_TIME", 7)
    documents = spark.createDataFrame([(i, t, "en", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA)
    model = kneser_ney.train_model(documents.where("doc_id < 3"))
    got = {r.doc_id: r.perplexity for r in kneser_ney.perplexities(documents, model).collect()}
    raw = [(t or "").encode() for t in TEXTS]
    assert [got[i] for i in range(len(TEXTS))] == [p and pytest.approx(p) for p in _plain_perplexities(raw[:3], raw)]


def test_parts_of_a_model_do_not_multiply(spark):
    """Each part costs files in every later shuffle, so they must not grow with the number of gram lengths."""
    documents = spark.createDataFrame([(i, t, "en", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        model = kneser_ney.train_model(documents)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert model.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_junk_is_told_from_text(spark):
    """Made-up sentences in two languages; junk repeats one of their words. Some ids are null or repeated."""
    words = {"en": "the river rose and a town moved its market up this hill".split(), "de": "der Fluss stieg und die Stadt zog mit dem Markt".split()}
    rows = []
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        own = words[lang]
        rows.append((i, " ".join(own[(i * 7 + j * (1 + i % 4)) % len(own)] for j in range(40)), lang, 0, 0))
    junk = [(1000, "%$ " * 50, "en", 0, 0), (1001, "MarktMarkt" * 30, "de", 0, 0), (None, "<td></td>" * 9, None, 0, 0), (1002, None, "en", 0, 0)]
    documents = spark.createDataFrame([*rows, rows[5], *junk], SCHEMA)
    rated = kneser_ney.rate_quality(documents, documents.where("doc_id < 100")).collect()
    assert len(rated) == 125 and sum(r.doc_id == 5 for r in rated) == 2
    assert not any(r.kept for r in rated if r.doc_id is None or r.doc_id >= 1000)
    assert sum(r.kept for r in rated) >= 110
    assert all(r.kept == (r.perplexity is not None) for r in kneser_ney.rate_quality(documents, documents.limit(0)).collect())
    assert kneser_ney.rate_quality(documents.limit(0), documents).count() == 0
