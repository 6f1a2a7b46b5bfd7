"""Readings that don't fit their station's normal weather, judged by all measures together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.plans.hourly import NO_TEMPERATURE
from anemo.plans.station import clean_rows
from anemo.schema import DEFAULT_FEATURES
from anemo.session import broadcast_if_small, materialize
from anemo.sources.tables import readings

DIM = len(DEFAULT_FEATURES)
# One in a thousand normally distributed readings is farther from the mean than this.
DISTANCE_LIMIT = 24.32
# Smallest eigenvalue of a correlation matrix that counts as having an inverse.
LEAST_SPREAD = 1e-10

PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


def inverse_covariance(packed: list[float | None]) -> list[float] | None:
    """The inverse of a symmetric matrix given by its upper triangle, row by row, in the same form.

    None if it has no inverse. That is judged on correlations, so units don't matter.
    """
    if any(v is None or not np.isfinite(v) for v in packed):
        return None
    matrix = np.zeros((DIM, DIM))
    for (i, j), v in zip(PAIRS, packed, strict=True):
        matrix[i, j] = matrix[j, i] = v
    spread = np.sqrt(np.diag(matrix))
    if not spread.all():
        return None
    correlation = matrix / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_SPREAD:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(spread, spread)
    return [float(inverse[i, j]) for i, j in PAIRS]


def station_normals(rows: DataFrame) -> DataFrame:
    """station_id, means and the inverse covariance matrix of each station, from one grouped aggregate."""
    normal = rows.where(F.col("air_temp") != NO_TEMPERATURE)
    means = F.array(*[F.avg(c) for c in DEFAULT_FEATURES]).alias("means")
    covariances = F.array(*[F.covar_samp(DEFAULT_FEATURES[i], DEFAULT_FEATURES[j]) for i, j in PAIRS]).alias("covariances")
    inverse = F.udf(inverse_covariance, "array<double>", useArrow=False)  # called once for each station
    return normal.groupBy("station_id").agg(means, covariances).select("station_id", "means", inverse("covariances").alias("inverse"))


def unusual_readings(df: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """station_id, obs_id, obs_ts, distance, unusual of every complete reading.

    `distance` is the squared distance from the station's mean in units of its covariance, so a reading can be far
    out although each measure alone looks ordinary. It is null where the station's measures don't vary
    independently, as with fewer than eight different readings.
    """
    rows = clean_rows(df.where("station_id IS NOT NULL").select("station_id", "obs_id", "obs_ts", *DEFAULT_FEATURES))
    normals = broadcast_if_small(materialize(station_normals(rows)), 8 * (DIM + len(PAIRS)) + 64)
    terms = []
    for n, (i, j) in enumerate(PAIRS):
        weight = "" if i == j else "2 * "
        terms.append(f"{weight}inverse[{n}] * ({DEFAULT_FEATURES[i]} - means[{i}]) * ({DEFAULT_FEATURES[j]} - means[{j}])")
    measured = rows.join(normals, "station_id", "left").withColumn("distance", F.expr(" + ".join(terms)))
    return measured.select("station_id", "obs_id", "obs_ts", "distance", (F.col("distance") > limit).alias("unusual"))


def unusual_readings_job(spark: SparkSession, data_dir: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Readings of all stations with their distance from the station's normal weather."""
    return unusual_readings(readings(spark, data_dir), limit)
