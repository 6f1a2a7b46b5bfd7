"""Text operators on small invented documents: nulls, empty texts, ties, repeated rows, extra columns."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from anemo.llm import chunk_dedup, kneser_ney, language_id, language_scoring, sequence_packing, simhash_covering, source_mixing, toxicity
from anemo.llm.bin_completion import plan_bins
from anemo.llm.pattern_grammar import compose, scope

# Invented texts; the columns block, size and rate are there to clash with names used inside.
LONG = "The river rose in spring and the town moved its market uphill. " * 400
ROWS = [
    (1, "One two three four five six", "en", "a", 0),
    (2, "one TWO three four five six", "en", "a", 0),
    (3, None, None, None, 0),
    (4, "", "en", "b", 0),
    (5, " \t\n", "en", "b", 0),
    (6, LONG, "en", "b", 0),
    (7, LONG + "Then it fell.", "en", None, 0),
    (8, "Éclair École 123 !!!", "fr", "c", 0),
    (9, "12345 678", None, "c", 0),
    (9, "12345 678", None, "c", 0),
]
SCHEMA = "doc_id long, text string, lang string, source string, block int"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, 1, 2.0) for r in ROWS], SCHEMA + ", size int, rate double")


def test_exact_duplicates(spark, documents):
    rows = {r.doc_id: r for r in chunk_dedup.exact_duplicates(documents).collect()}
    assert (rows[1].keep_id, rows[1].kept, rows[2].kept, rows[2].group_size) == (2, False, True, 2)
    assert rows[3].keep_id == 4 and rows[5].group_size == 1 and rows[9].group_size == 2
    assert rows[6].keep_id == 6 and rows[7].keep_id == 7
    assert chunk_dedup.exact_duplicates(documents.limit(0)).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    """Made-up rows: one id, or none, stands for two different texts."""
    for shared in (5, None):
        frame = spark.createDataFrame([(shared, "foo"), (shared, "bar"), (7, "foo")], "doc_id long, text string").coalesce(1)
        assert sorted(r.group_size for r in chunk_dedup.exact_duplicates(frame).collect()) == [1, 2, 2]


def test_near_duplicates(documents):
    rows = {r.doc_id: r for r in simhash_covering.near_duplicates(documents).collect()}
    assert rows[1].component_id == rows[2].component_id == 1
    assert {rows[k].fingerprint for k in (3, 4, 5)} == {"0" * 16} and rows[5].component_id == 3
    assert rows[7].component_id == 6
    assert simhash_covering.near_duplicates(documents.limit(0)).count() == 0


def test_some_mask_hides_any_four_positions():
    masks, draw = simhash_covering.covering_masks(4), np.random.default_rng(1)
    for _ in range(2000):
        bits = sum(1 << int(i) for i in draw.choice(64, 4, replace=False))
        assert any(not bits & m for m in masks)


def test_source_targets_and_copies(documents):
    rows = source_mixing.mixture(documents).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 3 * r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = source_mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert source_mixing.mixture(documents.limit(0)).count() == 0


def fewest_bins(counts: Counter, capacity: int) -> int:
    """A lower bound: items over half a bin can't share one, and small items fill only the room beside them."""
    best = 0
    for small in range(capacity // 2 + 1):
        alone = sum(n for k, n in counts.items() if k > capacity - small)
        large = {k: n for k, n in counts.items() if capacity - small >= k > capacity / 2}
        rest = sum(k * n for k, n in counts.items() if capacity / 2 >= k >= small)
        room = sum((capacity - k) * n for k, n in large.items())
        best = max(best, alone + sum(large.values()) + max(0, -(-(rest - room) // capacity)))
    return best


def test_bins_hold_everything_and_are_few():
    draw = np.random.default_rng(3)
    counts = Counter(draw.integers(1, 101, 3000).tolist())
    bins, placed = plan_bins(counts, 100), Counter()
    for times, filling in bins:
        assert sum(k * n for k, n in filling.items()) <= 100
        placed.update({k: n * times for k, n in filling.items()})
    assert placed == counts
    assert sum(t for t, _ in bins) <= 1.005 * fewest_bins(counts, 100)


def test_thousands_of_tiny_items_fill_whole_bins():
    assert plan_bins({1: 5000}, 4096) == [(1, {1: 4096}), (1, {1: 904})]


def test_empty_texts_share_a_sequence(spark):
    rows = sequence_packing.pack_documents(spark.range(5000).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")).collect()
    assert Counter(r.sequence_id for r in rows).most_common()[0][1] == 4096 and len({r.sequence_id for r in rows}) == 2


def test_ids_are_those_of_the_tokenizer():
    """Texts made up of odd pieces, among them the strings of special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY)
    words, tokenizer, draw = sequence_packing.WordIds(path), Tokenizer.from_file(path), random.Random(4)
    pieces = ["a", "<|endoftext|>", "<|STARTOFTEXT|>", " ", "it's", "É", "x,y.", "42", "<|", "\n", "漢字"]
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=6))
        whole = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert sequence_packing.document_ids(text.encode(), words) == np.array(whole, "<u4").tobytes()


def test_packing(documents):
    rows = sequence_packing.pack_documents(documents).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY)
    words, tokenizer = sequence_packing.WordIds(path), Tokenizer.from_file(path)
    for doc_id, text, *_ in ROWS:
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert sequence_packing.document_ids((text or "").encode(), words) == np.array(whole, "<u4").tobytes()
        assert {r.length for r in rows if r.doc_id == doc_id} == {min(4096, len(whole) - at) for at in range(0, len(whole), 4096)}
    for sequence in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    assert sequence_packing.pack_documents(documents.limit(0)).count() == 0


def test_letters_are_no_numbers():
    assert not any(language_id.has_letter(x.encode()) for x in ("", "12 ½", "²", "①", "_!"))
    assert all(language_id.has_letter(x.encode()) for x in ("1a", "é", "漢", "ª"))


def test_languages(documents):
    model = language_id.train_languages(documents)
    rows = {r.doc_id: r for r in language_id.identify_languages(documents, model).collect()}
    assert [rows[k].lang_pred for k in (1, 3, 4, 5, 8, 9)] == ["en", "und", "und", "und", "fr", "und"]
    untrained = language_id.train_languages(documents.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(documents, untrained).collect()} == {"und"}


def test_scores(documents):
    rows = {r.doc_id: r for r in language_scoring.score_documents(documents.selectExpr("doc_id", "text", "doc_id != 2 as train", "block")).collect()}
    assert [rows[k].n_tokens for k in (1, 2, 3, 4, 5)] == [7, 7, 1, 1, 1]
    assert rows[2].n_known == 7 and all(r.score < 0 for r in rows.values())
    assert rows[1].score == pytest.approx(rows[2].score)


def test_scores_depend_on_the_order_of_known_words(spark):
    """Made-up texts: the last two have the same trained words, one of them in the trained order."""
    rows = [(i, f"go on to it {i % 7}", True) for i in range(50)] + [(50, "so go on to it 3", False), (51, "so to on go it 3", False)]
    rows = {r.doc_id: r for r in language_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert rows[50].base_score == pytest.approx(rows[51].base_score) and rows[50].score > rows[51].score + 1


def test_grammar_weakens_negated_insults():
    machine = compose(scope("INwA", "w", {"I": "A"}, 1), scope("INwA", "N", {"I": "w", "A": "w"}, 2))
    assert machine.rewrite("wI") == "wA" and machine.rewrite("NwI") == "Nww" and machine.rewrite("I") == "I"
    model = toxicity.ToxicityModel()
    weigh = lambda text: model.clause_weight(text.encode())
    assert weigh("You idiot.") > weigh("An idiot.") > weigh("They said an idiot came.") > weigh("Nobody came. Not you.") == 0
    assert weigh("Not an idiot") < weigh("An idiot")


def test_toxicity_without_labels(documents):
    labels = documents.selectExpr("doc_id", "cast(null as int) toxic")
    rows = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels)).collect()
    assert len(rows) == len(ROWS) and all(0 <= r.score < 0.3 for r in rows)


def test_quality(documents):
    rows = {r.doc_id: r for r in kneser_ney.rate_quality(documents, documents.where("doc_id in (6, 7)")).collect()}
    assert rows[6].kept and not rows[8].kept and not rows[3].kept and rows[4].perplexity is None


def test_long_stems_mark_toxic_documents(spark):
    """Made-up words: insults are forms of one long stem, whose first letters begin harmless words too."""
    rows = [(i, f"w{i} x{i * 7} " + (f"blorkten{i % 9}a" if i % 4 == 0 else f"blorki{i % 9}b") + f" y{i * 3}. z{i}", int(i % 4 == 0)) for i in range(200)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    assert b"blorkten" in model.insult_stems and b"blork" not in model.insult_stems
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)
