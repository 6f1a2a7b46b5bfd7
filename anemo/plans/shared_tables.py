"""Scaling and clustering on the shared wide (embeddings) and high-volume (lineitem) tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.missing import all_present
from anemo.functions.vectors import assemble
from anemo.operators.features import ScalerModel, fit_scaler
from anemo.operators.kmeans import first_k_centers, lloyd, seeded_kmeans, training_copy
from anemo.schema import DEFAULT_INIT_STEPS, DEFAULT_ITERATIONS, DEFAULT_TOLERANCE
from anemo.sources.tables import read_table

EMBEDDING_DIM = 64
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def embedding_vectors(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """vec_id, label, features: complete `dim`-long embeddings widened to double."""
    complete = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == dim)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    )
    return df.where(complete).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("features"))


def scaled_embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ScalerModel]:
    vectors = embedding_vectors(read_table(spark, data_dir, "embeddings"))
    names = [f"d{i}" for i in range(EMBEDDING_DIM)]
    scaler = fit_scaler(vectors, names, allow_empty=True)
    return scaler.transform(vectors), scaler


def standardize_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id and the z-scored 64 dimensions of every complete embedding."""
    scaled, _ = scaled_embeddings(spark, data_dir)
    return scaled.select("vec_id", "features")


def kmeans_embeddings_fixed_start_job(
    spark: SparkSession, data_dir: str, k: int = 8, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """cluster_id, size, cost of fixed-start k-means from the k lowest vec_id vectors."""
    scaled, _ = scaled_embeddings(spark, data_dir)
    cached = scaled.select("vec_id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        init = first_k_centers(cached, k, [F.col("vec_id").asc()])
        if init.isEmpty():
            return spark.createDataFrame([], "cluster_id int, size bigint, cost double")
        model = lloyd(cached.select("features"), init, dim=EMBEDDING_DIM, iterations=iterations)
    finally:
        cached.unpersist()
    return model.clusters(scaled).select("cluster_id", "size", "cost")


def kmeans_embeddings_seeded_job(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """cluster_id, label, n_rows: seeded k-means clusters against the stored labels."""
    scaled, _ = scaled_embeddings(spark, data_dir)
    with training_copy(scaled) as cached:
        model = seeded_kmeans(
            cached, k, seed, dim=EMBEDDING_DIM, init_steps=DEFAULT_INIT_STEPS,
            iterations=DEFAULT_ITERATIONS, tolerance=DEFAULT_TOLERANCE,
        )
    assigned = model.nearest(scaled.select("label", "features"))
    return assigned.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def lineitem_vectors(df: DataFrame) -> DataFrame:
    """l_orderkey, l_linenumber, features: the four measures of complete order lines."""
    return df.where(all_present(df, LINEITEM_MEASURES)).select(
        "l_orderkey", "l_linenumber", *LINEITEM_MEASURES, assemble(LINEITEM_MEASURES).alias("features")
    )


def scaled_lineitem(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ScalerModel]:
    vectors = lineitem_vectors(read_table(spark, data_dir, "lineitem"))
    scaler = fit_scaler(vectors, LINEITEM_MEASURES, allow_empty=True)
    return scaler.transform(vectors), scaler


def standardize_lineitem_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """l_orderkey, l_linenumber and the z-scored four measures of every complete line."""
    scaled, _ = scaled_lineitem(spark, data_dir)
    return scaled.select("l_orderkey", "l_linenumber", "features")


def lineitem_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the lineitem scaling: feature, mean, stddev."""
    _, scaler = scaled_lineitem(spark, data_dir)
    return scaler.long_stats().select("feature", "mean", "stddev")


def kmeans_lineitem_fixed_start_job(
    spark: SparkSession, data_dir: str, k: int = 5, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """cluster_id, center, size, cost of fixed-start k-means on the scaled lineitem measures."""
    scaled, _ = scaled_lineitem(spark, data_dir)
    cached = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order = [F.col(c).asc() for c in ("l_orderkey", "l_linenumber", *LINEITEM_MEASURES)]
        init = first_k_centers(cached, k, order)
        if init.isEmpty():
            return spark.createDataFrame([], "cluster_id int, center array<double>, size bigint, cost double")
        model = lloyd(cached.select("features"), init, dim=len(LINEITEM_MEASURES), iterations=iterations)
    finally:
        cached.unpersist()
    return model.clusters(scaled)
