"""Jobs over the `documents`, `pages`, `embeddings` and `labels` tables of a data folder.

Each job applies one operator, with the settings meant for production, to its whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import (
    chunk_dedup,
    kneser_ney,
    language_id,
    language_scoring,
    phrases,
    sequence_packing,
    simhash_covering,
    source_mixing,
    spherical_caps,
    token_counts,
    toxicity,
    warc_archives,
)
from anemo.llm.common import fold_of
from anemo.session import work_dir
from anemo.sources.tables import read_table

# Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return chunk_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints within four bits of each other."""
    return simhash_covering.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language_id.train_languages(documents.where(~held_out))
    return language_id.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of each document."""
    return source_mixing.mixture(read_table(spark, data_dir, "documents")).drop("copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return sequence_packing.pack_documents(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels))
    flagged = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", flagged, "clause_weight")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return spherical_caps.similar_vectors(read_table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under models learned from nine tenths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 10) == 0
    scored = language_scoring.score_documents(documents.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from them."""
    folder = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc_archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc_archives.read_archives(spark, folder).drop("url", "payload")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled good, a quarter of which the model does not see."""
    held_out = fold_of(F.col("doc_id"), 4) == 2
    trusted = read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & ~held_out)
    return kneser_ney.rate_quality(read_table(spark, data_dir, "documents"), trusted)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and which are longer than a training sequence."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases that hold together best."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
