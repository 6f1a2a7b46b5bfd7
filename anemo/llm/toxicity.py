"""Toxicity by a weighted grammar of clauses.

Words fall into classes: insult, threat, target, negation, reporting verb, other. Five transducers,
composed into one, then read each clause: heaped insults, threats that name a target, insults aimed at
one, and, weaker again, what is negated or only reported. The weights of the matches are added
up over the clauses of a text, and labelled documents set how a sum turns into a probability. They
also teach the insults in use, as word stems that occur in toxic documents and hardly elsewhere.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import binary_values, cut_lineage
from anemo.llm.pattern_grammar import compose_all, scope

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNRw"

# Words known from the start, in the languages of the corpora. Learned insults come on top.
WORDS = {
    INSULT: "idiot idiots moron loser scum trash stupid pathetic worthless disgusting dumb imbecile idiota estúpido basura "
    "imbécil crétin débile ordure dummkopf abschaum trottel",
    THREAT: "kill hurt destroy beat punch stab shoot töten schlagen umbringen matar golpear destruir tuer frapper détruire",
    TARGET: "you your you're u they them dich du dir euch ihr tú te ti usted vosotros tu toi vous",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie nunca jamás ne pas jamais",
    REPORT: "said says told wrote called quoted claimed sagte schrieb nannte dijo escribió llamó dit écrit appelé",
}

# Symbols that the grammar writes: heaped and aimed insults, threats with a target, negated, reported.
HEAPED, AIMED, THREATENED, NEGATED, REPORTED = "JABnq"
WEIGHTS = {INSULT: 1.0, HEAPED: 1.2, AIMED: 1.5, THREATENED: 1.5, NEGATED: 0.3, REPORTED: 0.4}

_SYMBOLS = INSULT + THREAT + TARGET + NEGATION + REPORT + OTHER + HEAPED + AIMED + THREATENED + NEGATED + REPORTED
_MATCHES = INSULT + HEAPED + AIMED + THREATENED
GRAMMAR = compose_all(
    scope(_SYMBOLS, INSULT, {INSULT: HEAPED}, 3),
    scope(_SYMBOLS, THREAT, {TARGET: THREATENED}, 3),
    scope(_SYMBOLS, TARGET, {INSULT: AIMED, HEAPED: AIMED}, 4),
    scope(_SYMBOLS, NEGATION, dict.fromkeys(_MATCHES, NEGATED), 2),
    scope(_SYMBOLS, REPORT, dict.fromkeys(_MATCHES, REPORTED), 5),
)

# Labelled documents that insults and the probability are learned from.
TRAINING_DOCUMENTS = 16_000
STEM_BYTES = range(4, 10)
# Stems that may pass as insults by chance alone, in expectation.
CHANCE_STEMS = 2.0
# Word classes remembered between texts, so that a frequent word is looked up once.
REMEMBERED_WORDS = 1 << 19

# Marks that end a clause become line feeds, other ASCII marks (but the apostrophe) become spaces.
_CLAUSES = bytes(10 if c in b".!?;\n\r" else 32 if c < 128 and not chr(c).isalnum() and c != 39 else c for c in range(256))


def stems(word: bytes) -> list[bytes]:
    return [word[:n] for n in STEM_BYTES if len(word) >= n]


@dataclass
class ToxicityModel:
    insult_stems: frozenset[bytes] = frozenset()
    bias: float = -3.0
    slope: float = 4.0
    classes: dict[bytes, str] = field(default_factory=lambda: {w.encode(): c for c, words in WORDS.items() for w in words.split()})
    remembered: dict[bytes, str] = field(default_factory=dict)

    def word_class(self, word: bytes) -> str:
        known = self.classes.get(word) or self.remembered.get(word)
        if known is None:
            known = INSULT if any(s in self.insult_stems for s in stems(word)) else OTHER
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            self.remembered[word] = known
        return known

    def clause_weight(self, text: bytes) -> float:
        """Sum of the weights of all matches in the clauses of a text."""
        text = text.lower().translate(_CLAUSES)
        found = {w: c for w in set(text.split()) if (c := self.word_class(w)) != OTHER}
        if not {INSULT, THREAT} & set(found.values()):
            return 0.0
        total = 0.0
        for clause in text.split(b"\n"):
            symbols = [found.get(w, OTHER) for w in clause.split()]
            if INSULT in symbols or THREAT in symbols:
                total += sum(WEIGHTS.get(s, 0.0) for s in GRAMMAR.rewrite(symbols))
        return total

    def probability(self, weight: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + self.slope * math.log1p(weight)))))


def fit_probability(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve over log(1 + weight), held near sensible values by a prior."""
    x, prior = np.stack([np.ones(len(weights)), np.log1p(weights)], axis=1), np.array([-3.0, 4.0])
    beta, strength = prior.copy(), np.array([0.2, 0.2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - strength * (beta - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(strength), slope)
        beta += np.clip(step, -1, 1)
    return float(beta[0]), float(max(0.1, beta[1]))


def near_copies(words: set[bytes]) -> int:
    """A number that near copies mostly share: it depends on two least word hashes alone."""
    return hash(tuple(min((xxhash.xxh64_intdigest(w, seed) for w in words), default=0) for seed in (1, 2)))


def learned_stems(samples: DataFrame) -> frozenset[bytes]:
    """Stems that mark toxic documents, from `samples` with `text`, `toxic` and `near`.

    A stem counts once for all near copies of a document, which share `near`. It is learned if it stands
    in toxic documents more often than chance explains, given how many stems are tested.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter[bytes]] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(binary_values(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
                words = set(text.lower().translate(_CLAUSES).split())
                counts[toxic].update({s for w in words for s in stems(w)} | {b""})
            for toxic, own in counts.items():
                columns = [pa.array(own.keys(), pa.binary()), pa.array([n * toxic for n in own.values()], pa.int64()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "all"])

    one_each = samples.groupBy("near", "toxic").agg(F.min("text").alias("text"))  # the same one in every run
    counts = one_each.select("text", "toxic").mapInArrow(run, "stem binary, toxic long, all long")
    counts = cut_lineage(counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).where("all >= 3 or stem = X''"))
    tested = counts.where(F.col("all") >= 3).agg(F.count("*")).first()[0]
    # the empty stem stands for every document
    rows = {bytes(r["stem"]): (r["toxic"], r["all"]) for r in counts.where("stem = X'' or (toxic >= 3 and toxic > 0.8 * all)").collect()}
    toxic, total = rows.pop(b"", (0, 0))
    if not 0 < toxic < total:
        return frozenset()
    usual = toxic / total

    def by_chance(t: int, n: int) -> float:  # Chernoff bound of the binomial tail
        part = t / n
        rest = (1 - part) * math.log((1 - part) / (1 - usual)) if t < n else 0.0
        return math.exp(-n * (part * math.log(part / usual) + rest)) if part > usual else 1.0

    return frozenset(s for s, (t, n) in rows.items() if by_chance(t, n) * tested <= CHANCE_STEMS)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model fitted on about `sample` documents that have a label in `labels` (doc_id, toxic).

    The sample is drawn by a hash of doc_id and bounds what is broadcast and what the driver sees.
    Without labels, the words known from the start and the default curve hold.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, sample / max(1, known.count()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("toxicity sample")), 11) * F.lit(2.0**-53)
    samples = documents.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [near_copies(set(t.lower().translate(_CLAUSES).split())) for t in binary_values(batch.column("text"))]
            yield batch.append_column("near", pa.array(near, pa.int64()))

    samples = samples.select("text", F.col("toxic").cast("int").cast("boolean").cast("int").alias("toxic"))
    samples = cut_lineage(samples.mapInArrow(sign, "text string, toxic int, near long"))
    model = ToxicityModel(learned_stems(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [model.clause_weight(t) for t in binary_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column("toxic")], ["weight", "toxic"])

    rows = samples.select("text", "toxic").mapInArrow(run, "weight double, toxic int").collect()
    if rows:
        model.bias, model.slope = fit_probability(np.array([r["weight"] for r in rows]), np.array([float(r["toxic"]) for r in rows]))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, clause_weight and score (0 to 1) of every document, from its whole text alone.

    A null or empty text has weight 0 and the lowest score. Rows that share a doc_id are each returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [model.clause_weight(t) for t in binary_values(batch.column("text"))]
            scores = [model.probability(w) for w in weights]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64()), pa.array(scores, pa.float64())], ["doc_id", "clause_weight", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, clause_weight double, score double")
