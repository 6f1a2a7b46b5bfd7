"""Exact deduplication by chunk recipes, in DataFrame functions only.

A text is cut into chunks where its own content says so, so that a passage gives the same
chunks wherever it stands. Equal chunks share one identifier, and a document becomes the
ordered list of its chunks' identifiers. Two documents are equal when their lists are equal.
Only digests and identifiers are moved between tasks; the texts are read once and stay put.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.common import cut_lineage, lower_ascii

# A chunk has at least 512 characters and ends behind a line or sentence end that follows one of
# these letters, or after 16,384 characters where no such place comes.
CHUNK_PATTERN = r"(?s).{512,16384}?(?<=[adehnort][.!?\n])|.{1,16384}"


def content_chunks(text: Column) -> Column:
    """The chunks of a text, in order; put together they are the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """Per document its id, the SHA-256 of its normalised text, and the marks of its chunks.

    A mark is the chunk's SHA-256 with two facts to verify it by: length and another hash.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    mark = lambda c: F.struct(
        F.unhex(F.sha2(c, 256)).alias("digest"), F.length(c).alias("length"), F.xxhash64(c).alias("check")
    )
    return documents.select("doc_id", text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform(content_chunks(F.col("text")), mark).alias("marks")
    )


def verified_chunk_ids(recipes: DataFrame) -> DataFrame:
    """One row per distinct chunk: its digest and identifier.

    The identifier is the digest's smallest place in the corpus, told by `row`, which is unique where a
    doc_id may repeat or be null. So distinct chunks never share one. Should two chunks that differ carry the same digest, the job fails instead of
    taking them for equal.
    """
    marks = recipes.select("row", F.posexplode("marks").alias("place", "mark")).select("row", "place", "mark.*")
    same = (F.min("length") == F.max("length")) & (F.min("check") == F.max("check"))
    return marks.groupBy("digest").agg(
        F.when(same, F.min(F.struct("row", "place"))).otherwise(F.raise_error("different chunks with one SHA-256")).alias("chunk_id")
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents with equal texts, A-Z in lower case.

    Returns for every document: doc_id, keep_id (the largest doc_id of its group), group_size,
    kept (whether it is that one) and text_sha256 of the normalised text in UTF-8. A null text counts
    as empty, and all empty texts are equal. Other columns of the input are not looked at. If a
    doc_id stands in several rows, each counts in the group size and each is returned.
    """
    recipes = cut_lineage(chunk_recipes(documents).withColumn("row", F.monotonically_increasing_id()))
    places = recipes.select("row", F.posexplode("marks").alias("place", "mark")).select("row", "place", "mark.digest")
    lists = (
        places.join(verified_chunk_ids(recipes), "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))).alias("recipe"))
        .select("row", F.col("recipe.chunk_id").alias("recipe"))
    )
    rows = recipes.drop("marks").join(lists, "row", "left")
    rows = cut_lineage(rows.select("doc_id", "text_sha256", F.coalesce("recipe", F.array().cast(lists.schema["recipe"].dataType)).alias("recipe")))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
