"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anemo.llm.bin_completion import plan_bins
from anemo.llm.common import binary_values, cut_lineage

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

# Different words whose ids a Python worker remembers.
REMEMBERED_WORDS = 700_000
# Pieces of one length that are numbered in one task, roughly.
NUMBERED_TOGETHER = 50_000


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words as they stand between white space.

    The tokenizer never joins what white space separates, so a text's ids are its words' ids in order,
    and most words come again and again. The vocabulary ignores case, so words come with A-Z in
    lower case.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        # byte-level vocabularies write each byte as a visible character
        self.visible = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1:] in b".," and word[-2:-1].isalpha():  # a lone mark behind a letter is a token of its own
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(text) <= "\xff" and text == text.lower():  # nothing to normalise or split
                found = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.visible))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word ids that this Python worker keeps between its tasks."""
    return WordIds(path)


def document_ids(text: bytes, words: WordIds) -> bytes:
    """A text's token ids and the id that ends a document, as little-endian 32-bit numbers.

    A text with the string of a special token is given to the tokenizer as a whole.
    """
    end, lower = END_OF_DOCUMENT.to_bytes(4, "little"), text.lower()
    if any(x in lower for x in words.special):
        found = words.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes() + end
    return b"".join(map(words.__getitem__, lower.split())) + end


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of at most `capacity` tokens that each document is cut into.

    Returns doc_id, piece, start, length and ids_crc32, the CRC-32 of the piece's token ids as
    little-endian 32-bit numbers. A null text counts as empty and gives one piece with the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        for batch in batches:
            ids = [document_ids(x, words) for x in binary_values(batch.column("text"))]
            rows = [
                (row, at // capacity, at, min(capacity, len(x) // 4 - at), zlib.crc32(x[at * 4 : (at + capacity) * 4]))
                for row, x in enumerate(ids)
                for at in range(0, len(x) // 4, capacity)
            ]
            row, piece, start, length, crc = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def numbered_by_length(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in column `place`.

    A length that very many pieces share is numbered in several parts, each in its own task, and the
    parts' sizes are added up.
    """
    parts = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(16, total // NUMBERED_TOGETHER))).alias("part")
    split = pieces.select("*", parts)
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        split.withColumn("place", F.row_number().over(own) - 1)
        .join(sizes, ["length", "part"])
        .withColumn("place", F.col("place") + F.col("before"))
        .drop("part", "before")
    )


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens, without gaps.

    Only documents longer than a sequence are cut. The number of sequences comes close to the least
    possible: bins are completed on the counts of pieces by length, of which there are at most
    `capacity` different ones, whatever the corpus holds. Pieces then take the places planned for
    their length by their number.

    `vocabulary` is the path of a tokenizer file, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names; every task reads it. Returns the columns of `token_pieces` with sequence_id and
    offset. Rows that share a doc_id are packed each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = cut_lineage(token_pieces(documents, path, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, planned, sequences = dict.fromkeys(counts, 0), [], 0
    for times, filling in plan_bins(counts, capacity):
        offset = 0
        for length, many in filling.items():
            planned.append((length, used[length], many, sequences, offset))
            used[length] += many * times
            offset += many * length
        sequences += times
    planned.sort()
    length, first, many, sequence, offset = np.array(planned, np.int64).reshape(-1, 5).T
    starts = {k: (np.searchsorted(length, k), np.searchsorted(length, k, "right")) for k in counts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places = (batch.column(c).to_numpy() for c in ("length", "place"))
            at = np.zeros(len(lengths), np.int64)
            for k in np.unique(lengths).tolist():
                own, (low, high) = lengths == k, starts[k]
                at[own] = low + np.searchsorted(first[low:high], places[own], "right") - 1
            copy = places - first[at]
            rows = batch.drop_columns(["place"])
            rows = rows.append_column("sequence_id", pa.array(sequence[at] + copy // many[at]))
            yield rows.append_column("offset", pa.array(offset[at] + copy % many[at] * lengths))

    numbered = numbered_by_length(pieces, sum(counts.values())).select(*pieces.columns, F.col("place").cast("long"))
    return numbered.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
