"""Count a tokenizer's tokens in every text by looking words up instead of encoding them.

A text is cut into pre-tokens at places that no token spans, so its count is the sum of theirs. The
lengths of the corpus's frequent pre-tokens travel to every task as one small hash table. All others are
encoded where they occur, and each Python worker remembers those it has met. Pre-tokens are never
shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from anemo.llm.common import binary_values

VOCABULARY = "piece_bpe_32k.model"
MAX_TOKENS = 4096

# Pre-tokens in the table that goes to every task: at most this many, of at most this many bytes each.
FREQUENT = 1 << 16
FREQUENT_BYTES = 32
# Pre-tokens that a task names as its most frequent, and those it counts at a time to find them.
NAMED_BY_TASK = 1 << 12
COUNTED_BY_TASK = 1 << 18
# Pre-tokens that a Python worker remembers besides the table, and the longest it remembers.
REMEMBERED = 1 << 20
REMEMBERED_BYTES = 64
# Bytes cut into pre-tokens at a time; bounds the memory that a very long text takes.
BYTES_AT_A_TIME = 1 << 22

SPACE_MARK = "▁"
_PRE_TOKENS = re.compile(rb"(?: +[^ \n]*)|(?:\n[^ \n]*)")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tuple[SentencePieceProcessor, bool]:
    """The tokenizer, and whether no token of it reaches across the start of a run of spaces or a line end."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    apart = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces)
    keeps_spaces = len(model.encode("a  \n ")) > len(model.encode("a \n"))
    return model, apart and keeps_spaces


def text_parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of a few megabytes; the single space before each part but the first is left out."""
    at = 0
    while len(text) - at > BYTES_AT_A_TIME:
        cut = text.find(b" ", at + BYTES_AT_A_TIME)
        while cut > 0 and text[cut - 1] == 32:
            cut = text.find(b" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def pre_tokens(part: bytes) -> list[bytes]:
    """The pre-tokens of a text part, each without the one space that stands before it.

    A pre-token is a run of spaces and what follows up to the next space or line end, or a line end and what
    follows likewise. The tokenizer puts a space before each text, so the first one has a space as well.
    """
    if b"  " in part or part[:1] == b" ":
        return [x[1:] if x[0] == 32 else x for x in _PRE_TOKENS.findall(b" " + part)]
    return part.replace(b"\n", b" \n").split(b" ")


class TokenLengths(dict):
    """How many tokens a pre-token gives: the frequent ones, and others as they are met."""

    def __init__(self, path: str, frequent: dict[bytes, int]) -> None:
        super().__init__(frequent)
        self.model, self.apart = tokenizer(path)
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        # encode() puts a space before the word: the one that was left out, or before a line end one too many
        length = len(self.model.encode(word)) - (word[:1] == b"\n") if word else 1
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def of_text(self, text: bytes) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if not self.apart or SPACE_MARK.encode() in text:  # the tokenizer takes this mark for a space
            return len(self.model.encode(text))
        return sum(sum(map(self.__getitem__, pre_tokens(part))) for part in text_parts(text))


@lru_cache(maxsize=1)
def worker_lengths(path: str, frequent: Broadcast) -> TokenLengths:
    """The lengths that this Python worker keeps between its tasks."""
    return TokenLengths(path, frequent.value)


def frequent_lengths(documents: DataFrame, path: str) -> dict[bytes, int]:
    """Token lengths of the pre-tokens that the tasks name as their most frequent.

    Every text is counted, and each task sends only a short list. Which words get into the table decides how fast
    texts are counted, not the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in binary_values(batch.column("text")):
                for part in text_parts(text):
                    counts.update(pre_tokens(part))
                if len(counts) > COUNTED_BY_TASK:
                    counts = Counter(dict(counts.most_common(COUNTED_BY_TASK // 4)))
        named = [(w, n) for w, n in counts.most_common(NAMED_BY_TASK) if len(w) <= FREQUENT_BYTES]
        words, times = zip(*named, strict=True) if named else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])

    named = documents.select("text").mapInArrow(run, "word binary, times long")
    best = named.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(FREQUENT)
    lengths = TokenLengths(path, {})
    return {bytes(r["word"]): lengths[bytes(r["word"])] for r in best.select("word").collect()}


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = MAX_TOKENS) -> DataFrame:
    """Tokens of every whole text, without begin, end or other added tokens.

    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit (more than `limit` tokens). A null
    text counts as empty and has no tokens. Every row gives one row, those that share a doc_id too; other
    columns are not looked at. A very long text is counted part by part, and an empty table gives no rows.

    `vocabulary` is the path of a SentencePiece model, by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names; every machine reads it. With a model whose tokens reach across spaces, texts are
    encoded whole.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_lengths(path, frequent)
        for batch in batches:
            texts = binary_values(batch.column("text"))
            tokens = np.fromiter(map(lengths.of_text, texts), np.int64, len(texts))
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
