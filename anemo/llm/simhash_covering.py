"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

For a radius of r bits, 2^(r+1) - 1 structured masks each keep about half of the 64 bits. Every bit
position carries a non-zero vector of r+1 bits, and mask v keeps the positions whose vector has an
odd overlap with v. Up to r differing positions span at most r dimensions, so some v is orthogonal to
all of them: that mask hides every difference and the pair meets in its table. No pair within the
radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import binary_values, connected_components, cut_lineage, run_bounds, spanning_links, whole_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Words hashed at a time; bounds the memory that a very long text takes.
WORDS_AT_A_TIME = 1 << 18
_EACH_BYTE = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):  # eight counters of a byte each are summed at once, 255 hashes at a time
        sums = ((padded >> np.uint64(bit)) & _EACH_BYTE).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.ravel()


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case; 0 for a text without words.

    Repeated shingles count each time. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size, digest = min(shingle_words, len(words)), xxhash.xxh64_intdigest
    counts, total = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, total, WORDS_AT_A_TIME):
        part = words[at : min(at + WORDS_AT_A_TIME, total) + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[: len(part) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
        counts += bit_counts(np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64))
    bits = np.packbits(counts * 2 > total, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and `bits`, the SimHash as a signed long, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x, shingle_words) for x in binary_values(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits of which one at least keeps none of any `radius` positions."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `radius` bits of each other.

    `distinct` has one row per fingerprint: `bits` and `id`. Rows meet in a table when they agree on the
    kept bits, and are then compared in full. Each meeting place gives links of a spanning tree, not
    all of its pairs.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)]))
    rows = distinct.select("id", "bits", tables.alias("at")).select("at.mask", "at.part", "bits", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "part"]):
            mask, part, bits, ids = (table.column(c).to_numpy() for c in ("mask", "part", "bits", "id"))
            starts, ends = run_bounds(mask, part)
            bits = bits.view(np.uint64)
            first = starts[ends - starts == 2]
            first = first[np.bitwise_count(bits[first] ^ bits[first + 1]) <= radius]
            a, b = [ids[first]], [ids[first + 1]]
            for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
                own = bits[s:e]
                links = spanning_links(e - s, lambda i, others, own=own: np.bitwise_count(own[others] ^ own[i]) <= radius)
                if links:
                    i, j = np.array(links).T
                    a.append(ids[s + i])
                    b.append(ids[s + j])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return rows.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most `max_bits` bits.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the smallest doc_id that
    can be reached. Texts that are null, empty or blank have fingerprint 0 and are linked like any
    other. Rows that share a doc_id are each returned. Other columns are not looked at.
    """
    marked = cut_lineage(fingerprints(documents, shingle_words))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = distinct.join(connected_components(close_links(distinct, max_bits)), "id", "left")
    groups = groups.select("bits", F.coalesce("component_id", "id").alias("component_id"))
    hex_digits = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return marked.join(groups, "bits").select("doc_id", hex_digits, "component_id")
