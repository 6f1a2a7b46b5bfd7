"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, and all but the last return documents
with all their columns.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import chunk_dedup, language_id, sequence_packing, simhash_covering, source_mixing
from anemo.session import work_dir


# A row's number is its file's number and, in the lower bits, its place in the file.
PLACE_BITS = 36


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a unique number for each row, as a doc_id may repeat or be null: row, document.

    Rows read from Parquet files are told by file and place, which every reading of them gives alike. Documents that come
    from elsewhere are stored first.
    """
    try:
        rows = docs.select(F.struct("*").alias("document"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        path = f"{work_dir(spark)}/rows-{uuid.uuid4().hex}"
        docs.write.parquet(path)
        return _numbered(spark, spark.read.parquet(path))
    names = sorted(r["file"] for r in rows.select("file").distinct().collect())
    files = spark.createDataFrame(list(enumerate(names)), "number long, file string")
    number = F.shiftleft("number", PLACE_BITS) + F.col("place")
    return rows.join(F.broadcast(files), "file").select(number.alias("row"), "document")


def _texts(rows: DataFrame) -> DataFrame:
    """The text of every row, with the row's number as its doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of the rows whose number is in `kept`."""
    return rows.join(kept, "row", "left_semi").select("document.*")


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; texts without a letter go."""
    rows = _numbered(spark, docs)
    found = language_id.identify_languages(_texts(rows), language_id.train_languages(docs))
    return _only(rows, found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(F.col("doc_id").alias("row")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, that with the largest id."""
    rows = _numbered(spark, docs)
    groups = chunk_dedup.exact_duplicates(_texts(rows)).select(F.col("doc_id").alias("row"), "keep_id")
    ids = rows.select("row", F.struct("document.doc_id", "row").alias("order"))
    return _only(rows, groups.join(ids, "row").groupBy("keep_id").agg(F.max("order").alias("last")).select("last.row"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    rows = _numbered(spark, docs)
    groups = simhash_covering.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row"), "component_id")
    no_id = F.col("document.doc_id").isNull().alias("no_id")
    ids = rows.select("row", F.struct(no_id, "document.doc_id", "row").alias("order"))
    return _only(rows, groups.join(ids, "row").groupBy("component_id").agg(F.min("order").alias("first")).select("first.row"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return source_mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each result is stored as Parquet for the next stage.

    A stage's result is deleted once the next one is stored. Only the last one stays.
    """
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            _delete(spark, f"{folder}/{number - 1}")
    return docs
