"""Collocations: phrases whose words stand together more often than the phrases' parts suggest.

Frequent phrases are found in two passes over the texts. First the documents are dealt into a few shards, and
each is mined completely for phrases that reach the proportionally lower support there. A phrase that is
frequent overall must reach it in at least one shard. Then the phrases found anywhere are counted exactly in
all texts. Between tasks, the first pass moves packed hashes and the second only phrases that passed the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.common import binary_values, cut_lineage
from anemo.session import work_dir

MAX_WORDS = 4
MIN_COUNT = 30
PHRASES_EACH = 2000
# A phrase is part of a longer one if that has at least so many hundredths of its occurrences.
PART_PERCENT = 80
SCORE_UNIT = 2_000_000
UNDETERMINED = "und"

# Shards that the documents are dealt into, at every size of the corpus.
SHARDS = 3
# Hashes that are counted together in one task, about.
HASHES_TOGETHER = 1 << 21
# Words counted at a time in a task; a longer text is counted as a whole.
WORDS_AT_A_TIME = 1 << 21
# Bytes split into words at a time.
BYTES_AT_A_TIME = 1 << 22
# Places of the filter that tells tasks which phrases may be frequent; it takes this many bits.
FILTER_PLACES = 1 << 27

# Marks that end a piece become a line feed, a tab becomes a space, and A-Z become lower case.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers of words in the order they are met; 0 ends a piece and -1 is no word."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0, b"": -1})
        self.words: list[bytes] = [b"\n"]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def word_numbers(text: bytes, numbers: WordNumbers) -> np.ndarray:
    """The words of a text by number, with a 0 where a piece ends and at the end."""
    plain, parts, at = text.translate(_PLAIN), [], 0
    while at < len(plain):
        cut = at + BYTES_AT_A_TIME
        if cut < len(plain):
            cut = min(x for x in (plain.find(b" ", cut), plain.find(b"\n", cut), len(plain)) if x >= 0)
        words = plain[at:cut].replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        parts.append(found[found >= 0])
        at = cut
    return np.concatenate([*parts, np.zeros(1, np.int32)])


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, WordNumbers]]:
    """Whole texts of one language at a time: the language, their words by number, and what the numbers mean."""
    held: dict[str, list[np.ndarray]] = {}
    numbers, size = WordNumbers(), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), binary_values(batch.column("text")), strict=True):
            found = word_numbers(text, numbers)
            held.setdefault(lang, []).append(found)
            size += len(found)
            if size >= WORDS_AT_A_TIME:
                for name, texts in held.items():
                    yield name, np.concatenate(texts), numbers
                held, numbers, size = {}, WordNumbers(), 0
    for name, texts in held.items():
        yield name, np.concatenate(texts), numbers


def word_hashes(lang: str, numbers: WordNumbers) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in numbers.words), np.uint64, len(numbers.words))


def phrase_hashes(words: np.ndarray, hashes: np.ndarray, passed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the phrases of `length` words that cross no piece end and have only `passed` words."""
    good = passed[words]
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = good[:count].copy()
    for i in range(1, length):
        whole &= good[i : i + count]
    starts = np.flatnonzero(whole)
    mixed = np.full(len(starts), length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[words[starts + i]]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return starts, mixed


def places(hashes: np.ndarray) -> np.ndarray:
    """Where hashes stand in a filter."""
    return hashes.astype(np.int64) & (FILTER_PLACES - 1)


class PhraseFilter:
    """A bitmap of bounded size of what may be frequent: never wrong about what is, now and then about what isn't."""

    def __init__(self, taken: DataFrame) -> None:
        """`taken` has one column `place`. Tasks reduce it to the filter's 64-bit cells, which are then few."""
        bit = F.expr("shiftleft(1L, cast(place % 64 AS INT))")
        found = taken.groupBy(F.expr("place div 64").alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(FILTER_PLACES // 64, np.int64)
        self.bits[found["cell"].to_numpy()] = found["bits"].to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = places(hashes)
        return (self.bits[at >> 6] >> (at & 63)) & 1 > 0


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")


def count_words(documents: DataFrame) -> DataFrame:
    """lang, word, count: every word of each language with its occurrences, counted in the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in text_blocks(batches):
            counts = np.bincount(words, minlength=1)[1:]
            used = np.flatnonzero(counts)
            named = pa.array([numbers.words[i + 1] for i in used.tolist()], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), named, pa.array(counts[used])], ["lang", "word", "count"])

    counted = _texts(documents).mapInArrow(run, "lang string, word string, count long")
    return counted.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def locally_frequent(documents: DataFrame, words: PhraseFilter, total: int, min_count: int = MIN_COUNT, shards: int = SHARDS) -> DataFrame:
    """The filter `place` of every phrase that reaches its share of `min_count` in one of the shards.

    A document belongs to the shard of the partition it is read in, and all of a shard's tasks count together. They
    send the lower half of each hash, in one row for all hashes with the same upper bits. `total` is the
    number of words, after which the hashes are dealt out.
    """
    sent = documents.sparkSession.sparkContext.broadcast(words)
    support = -(-min_count // shards)
    bits = max(6, (total * (MAX_WORDS - 1) // HASHES_TOGETHER).bit_length())
    kind = np.uint8 if support < 256 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, found, numbers in text_blocks(batches):
            hashes = word_hashes(lang, numbers)
            passed = sent.value.has(hashes)
            passed[0] = False
            all_phrases = np.concatenate([phrase_hashes(found, hashes, passed, n)[1] for n in range(2, MAX_WORDS + 1)])
            own, counts = np.unique(all_phrases, return_counts=True)
            groups, first = np.unique(own >> np.uint64(64 - bits), return_index=True)
            halves, enough = own.astype(np.uint32), np.minimum(counts, support).astype(kind)
            ends = [*first[1:].tolist(), len(own)]
            packed = [(halves[a:b].tobytes(), enough[a:b].tobytes()) for a, b in zip(first.tolist(), ends, strict=True)]
            half, count = zip(*packed, strict=True) if packed and len(own) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups.astype(np.int64)), pa.array(np.full(len(groups), shard, np.int32)), pa.array(half, pa.binary()), pa.array(count, pa.binary())],
                ["upper", "shard", "hashes", "counts"],
            )

    def mined(rows: pa.Table) -> pa.Table:
        reached, shard = [np.zeros(0, np.int64)], rows["shard"].to_numpy()
        for own in np.unique(shard).tolist():
            part = rows.filter(pa.array(shard == own))
            hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint32)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], np.frombuffer(b"".join(part["counts"].to_pylist()), kind)[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            reached.append(places(hashes[starts][np.add.reduceat(counts, starts, dtype=np.int64) >= support]))
        return pa.table({"place": np.unique(np.concatenate(reached))})

    packed = _texts(documents).mapInArrow(run, "upper long, shard int, hashes binary, counts binary")
    return packed.groupBy("upper").applyInArrow(mined, "place long")


def count_candidates(documents: DataFrame, words: PhraseFilter, candidates: PhraseFilter) -> DataFrame:
    """lang, phrase, size (words), count: exact counts over all texts of the phrases that `candidates` lets pass."""
    context = documents.sparkSession.sparkContext
    sent_words, sent = context.broadcast(words), context.broadcast(candidates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found, numbers in text_blocks(batches):
            hashes = word_hashes(lang, numbers)
            passed = sent_words.value.has(hashes)
            passed[0] = False
            for length in range(2, MAX_WORDS + 1):
                starts, mixed = phrase_hashes(found, hashes, passed, length)
                starts = starts[sent.value.has(mixed)]
                # phrases by the numbers of their words, which are exact, not by hash
                key = found[starts].astype(np.int64)
                for i in range(1, length):
                    if i > 1:
                        key = np.unique(key, return_inverse=True)[1]
                    key = key << 32 | found[starts + i]
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                named = [b" ".join([numbers.words[w] for w in row]) for row in found[starts[first][:, None] + np.arange(length)].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(named), pa.string()), pa.array(named, pa.binary()).cast(pa.string()), pa.array(np.full(len(named), length, np.int32)), pa.array(counts)],
                    ["lang", "phrase", "size", "count"],
                )

    counted = _texts(documents).mapInArrow(run, "lang string, phrase string, size int, count long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))


def _exact(name: str) -> Column:
    """A count as a decimal number, whose products do not overflow."""
    return F.col(name).cast("decimal(20,0)")


def _joined(first: Column, length: Column) -> Column:
    """`length` words of the column `words` from place `first`, as a phrase."""
    return F.array_join(F.slice("words", first, length), " ")


def scored_phrases(frequent: DataFrame, part_percent: int = PART_PERCENT) -> DataFrame:
    """lang, phrase, a, l, r, score of the frequent phrases that are no mere part of a longer one.

    `frequent` has lang, phrase, size and count of all frequent phrases and single words.
    """
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    starts = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("n"))
    starts = starts.select("*", F.explode(F.expr("sequence(1, size - n + 1)")).alias("start"))
    inner = starts.select("lang", "a", _joined(F.col("start"), F.col("n")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = _exact("longer") * 100 >= _exact("a") * part_percent
    whole = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(~covered, F.lit(True))).drop("longer")
    cuts = whole.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    left, right = _joined(F.lit(1), F.col("k")), _joined(F.col("k") + 1, F.col("size"))
    cuts = cuts.select("lang", "phrase", "a", "k", left.alias("left"), right.alias("right"))
    counts = frequent.select("lang", F.col("phrase").alias("part"), "count")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr(f"cast(a AS decimal(20,0)) * {SCORE_UNIT} div (cast(l AS decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, phrases_each: int = PHRASES_EACH) -> DataFrame:
    """Each language's phrases of 2 to 4 words that hold together best.

    A-Z count as a-z. Phrases lie within the pieces between the marks . , ; : ! ? and line ends, and occur at least
    `min_count` times in their language, overlaps included. A phrase is cut in two where that gives the lowest
    score 2,000,000 * a / (l + r), rounded down, with a, l and r the occurrences of the phrase and of both parts. Of
    equal cuts the first counts. A phrase is left out if a longer frequent one around it has 80% of its occurrences.

    Returns lang, rank (from 1, by score, then a, then phrase), phrase, a, l, r, n (all words of the language) and
    score. A null text counts as empty and a null lang as `und`. Repeated rows count each time; other columns are not
    looked at. An empty table gives no rows. A very long text is split part by part, but counted as a whole.
    """
    work_dir(documents.sparkSession)
    words = cut_lineage(count_words(documents))
    frequent_words = words.where(F.col("count") >= min_count)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    filter_words = PhraseFilter(_word_places(frequent_words))
    filter_phrases = PhraseFilter(locally_frequent(documents, filter_words, total, min_count))
    phrases = count_candidates(documents, filter_words, filter_phrases).where(F.col("count") >= min_count)
    single = frequent_words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "count")
    scored = scored_phrases(cut_lineage(phrases.unionByName(single)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases_each)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _word_places(words: DataFrame) -> DataFrame:
    """The filter `place` of each word of its language, as tasks compute it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("lang").to_pylist(), binary_values(batch.column("word")), strict=True)
            seeds: dict[str, int] = {}
            found = [xxhash.xxh3_64_intdigest(w, seeds.setdefault(lang, xxhash.xxh32_intdigest(lang))) for lang, w in rows]
            yield pa.RecordBatch.from_arrays([pa.array(places(np.array(found, np.uint64)))], ["place"])

    return words.select("lang", "word").mapInArrow(run, "place long")
