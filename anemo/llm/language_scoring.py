"""Score documents by a PPM model over bytes and by word frequencies, both learned from the corpus."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.byte_contexts import PART_BYTES, code_lengths, shard_of, text_events
from anemo.llm.common import binary_values

# Text whose different words and events are looked up together.
BLOCK_BYTES = 1 << 24
# Groups in which the different words of the corpus are counted.
WORD_GROUPS = 256
SMOOTHING = 0.1

WORD, EVENT = 0, 1


def plain_text(text: bytes) -> bytes:
    """A text as it is scored: its words in lower case, a space between them, and a line feed as its end."""
    return b" ".join(text.lower().split()) + b"\n"


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a plain text and its end."""
    return [*text.split(), b"\n"]


def hashes(words: Iterable[bytes], size: int) -> np.ndarray:
    """64-bit hashes, which stand for words between tasks; among 10^9, two will hardly ever agree."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, size)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with their counts added up."""
    key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(inverse, np.concatenate(counts), len(key)).astype(np.int64)


def training_totals(rows: DataFrame) -> tuple[int, int, int, np.ndarray]:
    """Bytes of all texts, training tokens, how many different ones, and how often each byte follows each other one."""
    PAIRS, SIZES = WORD_GROUPS, WORD_GROUPS + 256

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: set[bytes] = set()
        texts: list[bytes] = []
        pairs, sizes = np.zeros(1 << 16, np.int64), np.zeros(2, np.int64)

        def groups() -> pa.RecordBatch:
            data = np.frombuffer(b"\n" + b"".join(texts), np.uint8)
            for at in range(0, len(data), PART_BYTES):
                part = data[at : at + PART_BYTES + 1].astype(np.int64)
                pairs[:] += np.bincount(part[:-1] << 8 | part[1:], minlength=len(pairs))
            found = hashes(words, len(words))
            group = (found % WORD_GROUPS).astype(np.int64)
            order = np.argsort(group, kind="stable")
            split = np.split(found[order], np.searchsorted(group[order], np.arange(1, WORD_GROUPS)))
            return pa.RecordBatch.from_pydict({"part": pa.array(range(WORD_GROUPS), pa.int32()), "found": [x.tobytes() for x in split]})

        held = 0
        for batch in batches:
            for text, train in zip(binary_values(batch.column("text")), batch.column("train").to_pylist(), strict=True):
                sizes[0] += len(text)
                if not train:
                    continue
                text = plain_text(text)
                tokens = tokens_of(text)
                sizes[1] += len(tokens)
                words.update(tokens)
                texts.append(text)
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield groups()
                    held = 0
                    words.clear()
                    texts.clear()
        yield groups()
        found = [*(x.tobytes() for x in pairs.reshape(256, 256)), sizes.tobytes()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PAIRS, SIZES + 1), pa.int32()), "found": found})

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = key[0].as_py(), None
        for batch in batches:
            for x in batch.column("found").to_pylist():
                if part < PAIRS:
                    own = np.frombuffer(x, np.uint64)
                    found = own if found is None else np.union1d(found, own)
                else:
                    found = np.frombuffer(x, np.int64) + (0 if found is None else found)
        numbers = [len(np.unique(found))] if part < PAIRS else found.tolist()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "numbers": pa.array([numbers], pa.list_(pa.int64()))})

    found = rows.select("text", "train").mapInArrow(parts, "part int, found binary")
    totals = {r["part"]: r["numbers"] for r in found.groupBy("part").applyInArrow(total, "part int, numbers array<long>").collect()}
    n_bytes, tokens = totals.get(SIZES, (0, 0))
    kinds = sum(totals[g][0] for g in range(WORD_GROUPS) if g in totals)
    return n_bytes, tokens, kinds, np.array([totals.get(PAIRS + a, [0] * 256) for a in range(256)])


def questions(blocks: DataFrame, number: int) -> DataFrame:
    """The different words and byte events of each block of documents, with their counts in its training documents.

    Returns kind, shard, block, keys and counts: one row for all that a block asks of a shard, in order.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[bool, list[bytes]] = {True: [], False: []}
        words: Counter[bytes] = Counter()
        for batch in batches:
            for text, train in zip(binary_values(batch.column("text")), batch.column("train").to_pylist(), strict=True):
                text = plain_text(text)
                texts[train].append(text)
                words.update(tokens_of(text)) if train else words.update(dict.fromkeys(tokens_of(text), 0))
        found, times = [], []
        for train, some in texts.items():
            for events in text_events(b"".join(some)):
                event, count = np.unique(events, return_counts=True)
                found.append(event)
                times.append(count * train)
        event, event_times = summed(found, times)
        word, word_times = hashes(words, len(words)), np.fromiter(words.values(), np.int64, len(words))
        for kind, keys, counts, shards in ((WORD, word, word_times, word % number), (EVENT, event, event_times, shard_of(event))):
            order = np.lexsort((keys, shards))
            shard, starts = np.unique(shards[order], return_index=True)
            columns = {"kind": np.full(len(shard), kind, np.int32), "shard": shard.astype(np.int32), "block": np.full(len(shard), key[0].as_py(), np.int32)}
            for name, values in (("keys", keys), ("counts", counts.astype(np.uint32))):
                columns[name] = [x.tobytes() for x in np.split(values[order], starts[1:])]
            yield pa.RecordBatch.from_pydict(columns)

    return blocks.groupBy("block").applyInArrow(run, "kind int, shard int, block int, keys binary, counts binary")


def answers(asked: DataFrame, pairs: np.ndarray) -> DataFrame:
    """For each row of `asked`, the training counts of its words or the log10 probabilities of its events, in order."""

    def run(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        keys = [np.frombuffer(x, np.int64 if kind == EVENT else np.uint64) for x in table.column("keys").to_pylist()]
        key, count = summed(keys, [np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        value = code_lengths(key, count, pairs) if kind == EVENT else count.astype(float)
        found = pa.array([value[np.searchsorted(key, own)].tobytes() for own in keys], pa.binary())
        return pa.table({"kind": table.column("kind"), "shard": table.column("shard"), "block": table.column("block"), "found": found})

    return asked.groupBy("kind", "shard").applyInArrow(run, "kind int, shard int, block int, found binary")


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under two models of the rows whose `train` is true.

    `documents` has doc_id, text and train. A text is taken as its words, A-Z in lower case, and an end. The
    PPM model codes it byte by byte, each in the context of the bytes before it, whatever words they belong to. The
    base model gives a word seen c times (c + 0.1) / (N + 0.1 (V + 1)), with N training tokens of V kinds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens (N), base_score, score. A null
    text counts as empty and has just its end. Rows that share a doc_id are scored each. Without any
    training rows, all bytes are equally likely.

    Documents are gathered in blocks of some megabytes, and a block asks once for each of its different
    words and events. So a word in all documents is sent once for each block, not for each document. The
    trie is worked through in shards, by context.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train"))
    n_bytes, tokens, kinds, pairs = training_totals(rows)
    number = max(1, -(-n_bytes // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(number)).cast("int").alias("block")
    blocks = rows.select("*", block).repartition(number, "block")

    def run(documents: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
        kind, found = answers.column("kind").to_numpy(), answers.column("found").to_pylist()
        first = int(np.searchsorted(kind, EVENT))
        texts = [plain_text(t) for t in binary_values(documents.column("text"))]

        words: dict[bytes, int] = defaultdict(count().__next__)  # numbers each new word
        numbered = [np.fromiter(map(words.__getitem__, tokens_of(t)), np.int32) for t in texts]
        size, token = np.array([len(x) for x in numbered]), np.concatenate(numbered)
        word, times = hashes(words, len(words)), np.empty(len(words))
        times[np.lexsort((word, word % number))] = np.frombuffer(b"".join(found[:first]))
        share = np.log10((times + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1)))
        starts = np.cumsum(size) - size
        known, base = (np.add.reduceat(x[token], starts) for x in ((times > 0).astype(np.int64), share))

        ends = np.cumsum([len(t) for t in texts])
        parts = []
        for events in text_events(b"".join(texts)):
            inverse, event = pd.factorize(events)
            parts.append((event, inverse.astype(np.int32)))
        place, event = pd.factorize(np.concatenate([e for e, _ in parts]))
        value = np.empty(len(event))
        value[np.lexsort((event, shard_of(event)))] = np.frombuffer(b"".join(found[first:]))
        values = np.split(value[place], np.cumsum([len(e) for e, _ in parts])[:-1])
        score, at = np.zeros(len(texts)), 0
        for own, (_, inverse) in zip(values, parts):  # a text may go on in the next part
            a, b = np.searchsorted(ends, [at, at + len(inverse) - 1], "right")
            begins = np.concatenate([[0], ends[a:b] - at])
            score[a : b + 1] += np.add.reduceat(own[inverse], begins)
            at += len(inverse)
        columns = {"n_tokens": size, "n_known": known, "train_tokens": np.full(len(size), tokens), "base_score": base, "score": score}
        return pa.table({"doc_id": documents.column("doc_id")} | {n: pa.array(c) for n, c in columns.items()})

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = answers(questions(blocks, number), pairs)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, schema)
