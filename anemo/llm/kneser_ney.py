"""Text quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte from the four before it. Junk (repeated words, markup debris, symbol noise) holds byte
sequences that running text of its language hardly ever has, and so is more perplexing than trusted text.

The model is a table that grows with the trusted text. Its most frequent rows, a fixed number, go to all tasks, and so
does a bitmap of fixed size that tells which other rows there may be. What a document has of those is counted within the
document and joined with the table, shard by shard. For that, the log probability of a byte is written as a sum over all orders n:

    log(1/256) + sum of gain(gram of length n) + sum of opening(context of length n - 1)

where a gram or context that trusted text doesn't have adds 0. A document is then the sum of its counts times values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.common import binary_values, cut_lineage
from anemo.session import broadcast_if_small

ORDER = 5
# Rows of the model that are sent to all tasks, 16 bytes each. The number changes speed only.
FREQUENT = 1 << 20
# Bits of the map of rows, a prime number. More rows than that only cost speed.
PLACES = 134_217_689
BITS_A_ROW = 1 << 15  # as Spark's bitmap functions split a map
# A document may be as perplexing as this share of the trusted documents in its language.
QUANTILE = 0.99
# One in so many trusted documents is kept from the model, which would find it too easy, and used for the limits.
JUDGED = 5
# Bytes of text worked on at a time; bounds the memory that long texts take.
BYTES_AT_A_TIME = 1 << 21

# What a row of the model holds; the number stands before the length and the bytes in its key.
GAIN, OPENING, WHOLE = 0, 1, 2
BASE = float(np.log(1 / 256))


def key_start(kind: int, length: int) -> int:
    """What is added to the bytes of a gram or context, read as a number, to make its key."""
    return (kind * 8 + length) << 8 * ORDER


def pieces(text: bytes) -> Iterator[np.ndarray]:
    """The five-byte grams of a text as numbers, one ending at each byte; zeros stand before the start."""
    padded = bytes(ORDER - 1) + text
    for at in range(0, len(text), BYTES_AT_A_TIME):
        part = np.frombuffer(padded[at : at + BYTES_AT_A_TIME + ORDER - 1], np.uint8).astype(np.int64)
        n = len(part) - ORDER + 1
        yield reduce(lambda gram, i: gram << 8 | part[i : i + n], range(1, ORDER), part[:n])


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each five-byte gram occurs in the column `text`: gram, count."""

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        gram, count = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(count.astype(np.int64))], ["gram", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for text in binary_values(batch.column("text")):
                for part in pieces(text):
                    held.append(part)
                    waiting += len(part)
                    if waiting > BYTES_AT_A_TIME:
                        yield summed(held)
                        held, waiting = [], 0
        if held:
            yield summed(held)

    return texts.select("text").mapInArrow(run, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def discounts(times: dict[int, int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, given how many grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (times.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(k - 0.01, max(0.01, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def counts_by_length(grams: DataFrame) -> DataFrame:
    """length, gram, count for the table `grams` (gram, count) and all shorter grams that end them.

    The longest grams keep their counts. A shorter one is counted by how many different bytes stand before it; these
    are gathered as the bits of four numbers, so that all lengths are counted in one pass.
    """
    ends = [
        F.struct(
            F.lit(n).alias("length"),
            F.col("gram").bitwiseAND(F.lit(256**n - 1)).alias("gram"),
            F.shiftright("gram", 8 * n).bitwiseAND(F.lit(255)).cast("int").alias("before"),
            F.col("count") if n == ORDER else F.lit(0).cast("long").alias("count"),
        )
        for n in range(1, ORDER + 1)
    ]
    bit = F.expr("shiftleft(1L, before % 64)")
    sets = [F.bit_or(F.when(F.floor(F.col("before") / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"set{i}") for i in range(4)]
    found = grams.select(F.inline(F.array(*ends))).groupBy("length", "gram").agg(F.sum("count").alias("count"), *sets)
    different = reduce(Column.__add__, [F.bit_count(f"set{i}") for i in range(4)]).cast("long")
    return found.select("length", "gram", F.when(F.col("length") == ORDER, F.col("count")).otherwise(different).alias("count"))


def train_model(texts: DataFrame) -> DataFrame:
    """The model of the column `text`: key, value, count (how often the row was of use in the training text).

    The longest grams are counted as they occur, shorter ones by how many different bytes stand before them. Each order
    shares what its discounts leave by the next shorter one, and the shortest by an even chance of all bytes. All orders
    are worked out together, in groups of bounded size: the grams of one context, and those with the same last three bytes.
    """
    counts = cut_lineage(counts_by_length(gram_counts(texts)))
    times: dict[int, dict[int, int]] = {n: {} for n in range(1, ORDER + 1)}
    for r in counts.where("count <= 4").groupBy("length", "count").agg(F.count("*").alias("n")).collect():
        times[r["length"]][r["count"]] = r["n"]
    off = F.array(*[F.array(*map(F.lit, discounts(t))) for t in times.values()])
    taken = F.get(F.get(off, F.col("length") - 1), F.least("count", F.lit(3)).cast("int") - 1)
    context = Window.partitionBy("length", "context")
    grams = counts.withColumn("taken", taken).withColumn("context", F.shiftright("gram", 8))
    grams = grams.withColumn("total", F.sum("count").over(context)).withColumn("open", F.sum("taken").over(context) / F.col("total"))
    grams = grams.withColumn("first", F.col("gram") == F.min("gram").over(context))
    own = ((F.col("count") - F.col("taken")) / F.col("total")).alias("own")
    grams = cut_lineage(grams.select("length", "gram", "count", "context", "total", "open", "first", own))

    # There are at most 256 + 65,536 grams of one and two bytes, whose chances go to all tasks.
    chance = F.col("own") + F.col("open") * F.col("low")
    tail = F.col("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * (length - 1)) - 1"))
    following = [(F.col("length") + 1).alias("length"), F.col("gram").alias("tail"), chance.alias("low")]
    one = grams.where("length = 1").withColumn("low", F.lit(1 / 256)).select(*following)
    two = grams.where("length = 2").withColumn("tail", tail).join(F.broadcast(one.drop("length")), "tail").select(*following)
    grams = grams.withColumn("tail", tail).join(F.broadcast(one.unionByName(two)), ["length", "tail"], "left")
    grams = grams.withColumn("low", F.when(F.col("length") == 1, 1 / 256).otherwise(F.col("low")))
    ends = [F.col("gram").bitwiseAND(F.lit(256**n - 1)) for n in range(3, ORDER)]
    for n in range(4, ORDER + 1):
        shorter = F.max(F.when(F.col("length") == n - 1, chance)).over(Window.partitionBy(*ends[: n - 3]))
        grams = grams.withColumn("low", F.when(F.col("length") == n, shorter).otherwise(F.col("low")))

    def row(kind: int, length: Column, gram: str, value: Column, count: str) -> Column:
        key = F.col(gram) + F.shiftleft((length + 8 * kind).cast("long"), 8 * ORDER)
        return F.struct(key.alias("key"), value.alias("value"), F.col(count).alias("count"))

    length = F.col("length")
    gain = row(GAIN, length, "gram", F.ln("chance") - F.ln("open") - F.ln("low"), "count")
    opening = F.when(F.col("first"), row(OPENING, length - 1, "context", F.ln("open"), "total"))
    whole = F.when(length == ORDER, row(WHOLE, length, "gram", F.ln("chance"), "count"))
    rows = grams.withColumn("chance", chance).select(F.explode(F.array(gain, opening, whole)).alias("row"))
    return cut_lineage(rows.where("row IS NOT NULL").select("row.*"))


def map_of_rows(model: DataFrame) -> np.ndarray:
    """One bit for each remainder of a key by PLACES, set where the model has such a key; 16 MB."""
    place = F.col("key") % PLACES + 1
    parts = model.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((PLACES // BITS_A_ROW + 1, BITS_A_ROW // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def perplexities(documents: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, lang and the perplexity per byte of every whole text; null for a null or empty one."""
    # the gain of a longest gram is only asked for where its whole chance isn't at hand
    useful = model.where(~F.col("key").between(key_start(GAIN, ORDER), key_start(GAIN, ORDER + 1) - 1))
    top = useful.orderBy(F.desc("count"), "key").limit(FREQUENT).select("key", "value").orderBy("key").toArrow()
    context = documents.sparkSession.sparkContext
    at_hand = context.broadcast((top.column("key").to_numpy(), top.column("value").to_numpy()))
    row_map = context.broadcast(map_of_rows(model))

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = at_hand.value
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = known[place] == keys
        return found, np.where(found, values[place], 0.0)

    def in_model(keys: np.ndarray) -> np.ndarray:
        """False where the model surely lacks a key."""
        place = keys % PLACES
        return (row_map.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def weigh(grams: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The part of the log probability that is at hand, and the keys and counts of what is to be joined."""
        grams, times = np.unique(grams, return_counts=True)
        found, values = look_up(grams + key_start(WHOLE, ORDER))
        at_once = (values * times).sum()
        rare, times = grams[~found], times[~found].astype(np.float64)
        if not len(rare):
            return at_once, rare, times
        keys = [(rare & 256**n - 1) + key_start(GAIN, n) for n in range(1, ORDER + 1)]
        keys += [(rare >> 8 & 256**n - 1) + key_start(OPENING, n) for n in range(ORDER)]
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(place, np.tile(times, 2 * ORDER), len(keys))
        had, parts = look_up(keys)
        asked_for = ~had
        asked_for[asked_for] = in_model(keys[asked_for])
        return at_once + BASE * times.sum() + (counts * parts).sum(), keys[asked_for], counts[asked_for]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, held, own, waiting = [], [], [], 0
            ids = (batch.column(c).to_pylist() for c in ("row", "doc_id", "lang"))
            for row, doc_id, lang, text in zip(*ids, binary_values(batch.column("text")), strict=True):
                total = 0.0
                for part in pieces(text):
                    known, keys, counts = weigh(part)
                    total += known
                    owners.append(np.full(len(keys), row))
                    held.append((keys, counts))
                    waiting += len(keys)
                    if waiting > BYTES_AT_A_TIME:
                        yield asked(owners, held)
                        owners, held, waiting = [], [], 0
                own.append({"doc_id": doc_id, "lang": lang, "bytes": len(text), "known": total})
            if owners:
                yield asked(owners, held)
            # keys of their own, which the model doesn't have, spread these rows over the shards
            rows = batch.column("row").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(-1 - rows), pa.array(np.zeros(len(rows))), pa.array(own, document)], names)

    def asked(owners: list[np.ndarray], held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(owners), *map(np.concatenate, zip(*held, strict=True))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(columns[0]), document)], names)

    names = ["row", "key", "times", "document"]
    document = pa.struct([("doc_id", pa.int64()), ("lang", pa.string()), ("bytes", pa.int64()), ("known", pa.float64())])
    schema = "row long, key long, times double, document struct<doc_id: long, lang: string, bytes: long, known: double>"
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "lang", "text").mapInArrow(run, schema)
    joined = rows.join(model.select("key", "value"), "key", "left").where("value IS NOT NULL OR document IS NOT NULL")
    sums = joined.groupBy("row").agg(F.sum(F.col("times") * F.col("value")).alias("joined"), F.max("document").alias("document"))
    total = F.col("document.known") + F.coalesce("joined", F.lit(0.0))
    perplexity = F.when(F.col("document.bytes") > 0, F.exp(-total / F.col("document.bytes")))
    return sums.select("document.doc_id", "document.lang", perplexity.alias("perplexity"))


def rate_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Which documents read like the trusted ones, whose ids `trusted` lists (doc_id).

    Returns doc_id, lang, perplexity, threshold and kept, one row for each row of `documents`, repeated ones too. The
    threshold is the given quantile of perplexity in the document's language (a null language is one of its own), over
    trusted documents that the model was not trained on; a language without any takes that over all of them. A null or
    empty text has no perplexity and isn't kept. With no trusted document at all, every other text is kept.
    """
    judged = F.pmod(F.xxhash64("doc_id"), F.lit(JUDGED)) == 0
    ids = cut_lineage(trusted.select("doc_id").distinct().withColumn("judged", judged))
    if ids.where("judged").isEmpty() or ids.where("NOT judged").isEmpty():  # too few to keep some apart
        learned = known = ids
    else:
        learned, known = ids.where("NOT judged"), ids.where("judged")
    # else every text is shuffled to find the trusted ones
    model = train_model(documents.join(broadcast_if_small(learned, 16), "doc_id", "left_semi"))
    scored = cut_lineage(perplexities(documents, model))
    known = scored.join(broadcast_if_small(known, 16), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = known.agg(limit).first()[0]
    limits = known.groupBy(F.col("lang").alias("of")).agg(limit.alias("own"))
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf"))).alias("threshold")
    rated = scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select("doc_id", "lang", "perplexity", threshold)
    return rated.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
