"""Language identification in two steps: the language family first, then the language within it.

At either step, linear support vector machines decide between each pair of classes and the class
with the most wins is taken. Close relatives, such as two Romance languages, are told apart by a
machine that was trained on nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import binary_values

UNDETERMINED = "und"

# Language codes by family; a language that is not listed forms a family with the others not listed.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}

# Documents that the machines are trained on, spread evenly over the languages.
TRAINING_DOCUMENTS = 2400
FEATURE_BITS = 12
# Bytes counted at a time; bounds the memory that a very long text takes.
BYTES_AT_A_TIME = 1 << 20
# Texts judged together; their features take 4 MB.
TEXTS_AT_A_TIME = 256


def letter_triples(text: bytes) -> np.ndarray:
    """Counts of hashed byte triples of the whole text, A-Z in lower case, square-rooted and scaled to length 1."""
    counts = np.zeros(1 << FEATURE_BITS)
    text = b" " + text.lower() + b" "
    for at in range(0, max(1, len(text) - 2), BYTES_AT_A_TIME):
        b = np.frombuffer(text[at : at + BYTES_AT_A_TIME + 2], np.uint8).astype(np.uint32)
        triples = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        counts += np.bincount(triples * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    roots = np.sqrt(counts)
    return (roots / max(1e-12, np.linalg.norm(roots))).astype(np.float32)


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    `y` is 1 or -1. Each class weighs the same in total, however many rows it has.
    """
    share = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    slack, alpha, weights = 1 / (2 * cost * share), np.zeros(len(y)), np.zeros(x.shape[1])
    norms, order = (x * x).sum(axis=1) + slack, np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            step = max(-alpha[i], (1 - y[i] * (x[i] @ weights) - slack[i] * alpha[i]) / norms[i])
            alpha[i] += step
            weights += step * y[i] * x[i]
    return weights


@dataclass
class PairwiseMachines:
    """One machine for every pair of classes."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes, found = sorted(set(labels.tolist())), []
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            found.append(linear_svm(x[own], np.where(labels[own] == a, 1.0, -1.0)))
        return cls(classes, np.array(found))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the most wins, margins breaking ties, and its confidence from 0 to 1."""
        n = len(self.classes)
        if n == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        wins, trust = np.zeros((len(x), n)), np.ones((len(x), n))
        margins = x @ self.weights.T
        for k, (a, b) in enumerate(combinations(range(n), 2)):
            chance = 1 / (1 + np.exp(np.clip(-4 * margins[:, k], -50, 50)))
            wins[:, a] += (chance >= 0.5) + chance / n
            wins[:, b] += (chance < 0.5) + (1 - chance) / n
            trust[:, a], trust[:, b] = np.minimum(trust[:, a], chance), np.minimum(trust[:, b], 1 - chance)
        best = wins.argmax(axis=1)
        return best, trust[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: PairwiseMachines
    within: dict[str, PairwiseMachines]

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Language and score of each text; `und` and 0 for one without letters."""
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if self.within and has_letter(t)]
        for at in range(0, len(lettered), TEXTS_AT_A_TIME):
            rows = lettered[at : at + TEXTS_AT_A_TIME]
            x = np.stack([letter_triples(texts[i]) for i in rows])
            family, sure = self.families.decide(x)
            for k, name in enumerate(self.families.classes):
                own = np.flatnonzero(family == k)
                if len(own):
                    best, also = self.within[name].decide(x[own])
                    for i, b, s in zip(own, best, sure[own] * also, strict=True):
                        langs[rows[i]], scores[rows[i]] = self.within[name].classes[b], float(s)
        return langs, scores


def train_languages(documents: DataFrame, sample: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Machines fitted on about `sample` documents with a language and a letter, as many of each language.

    The sample is drawn by a hash of doc_id, so it is the same in every run. Its size bounds what
    comes to the driver: one row of 4,096 numbers for each document.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(PairwiseMachines([]), {})
    each = max(1, sample // len(counts))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, each / n))).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) * F.lit(2.0**-53)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(lang, letter_triples(t).tobytes()) for lang, t in zip(batch.column("lang").to_pylist(), binary_values(batch.column("text")), strict=True) if has_letter(t)]
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.binary())], ["lang", "features"])

    rows = labelled.where(draw < share).drop("doc_id").mapInArrow(run, "lang string, features binary").collect()
    if not rows:
        return LanguageModel(PairwiseMachines([]), {})
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    x, labels = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]), np.array([r["lang"] for r in rows])
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    families = np.array([family_of.get(lang, "other") for lang in labels])
    within = {f: PairwiseMachines.train(x[families == f], labels[families == f]) for f in sorted(set(families.tolist()))}
    return LanguageModel(PairwiseMachines.train(x, families), within)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text alone.

    A text that is null or has no letter gets `und` and 0, and so does every text under a model that
    saw no language. Rows that share a doc_id are each returned. The model's size is fixed by the
    number of languages and features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = model.predict(binary_values(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
