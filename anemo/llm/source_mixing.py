"""Mix sources to target weights by repeating documents, in DataFrame functions only.

A source's target is its share, by weight, of all words. The repetition rate of a source is
target / size: each of its documents is taken floor(rate) times and once more with probability
equal to the fraction, drawn from a seeded hash of its id, so that every run takes the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.common import WORD_PATTERN, cut_lineage
from anemo.session import broadcast_if_small

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target and repetition rate of every source.

    `sizes` has `source` and `size` for each document. Sources in code point order, null last, get
    the weights in turn and share the total size by them. No target passes `max_repeats` times the
    source's size; what is above goes to the other sources by weight. So every target is
    min(cap, level * weight) with one common level: with sources sorted by cap / weight, it is the
    highest of the levels that arise when the sources before each one stand at their caps.

    The windows run over one row per source, not per document. Returns source, source_size, target,
    rate (0 for a source without words).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return levels.withColumn("target", target).select("source", "source_size", "target", rate.alias("rate"))


def copies(rate: Column, doc_id: Column, seed: int = SEED) -> Column:
    """How often a document is taken: floor(rate), and once more with the fraction as probability."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixture(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, copies, taken.

    A null text has size 0, a null source is a source of its own. Rows that share a doc_id are
    counted each and drawn alike. Sizes are counted in one pass over the texts.
    """
    sizes = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    rates = source_rates(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    taken = sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies(F.col("rate"), F.col("doc_id"), seed))
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    sizes = documents.select("source", word_count(F.col("text")).alias("size"))
    rates = cut_lineage(source_rates(sizes, weights, max_repeats).select(F.col("source").alias("of"), "rate"))
    rows = documents.select(F.struct("*").alias("document"))
    taken = rows.join(broadcast_if_small(rates, 256), F.col("document.source").eqNullSafe(F.col("of")))
    times = copies(F.col("rate"), F.col("document.doc_id"), seed)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")
