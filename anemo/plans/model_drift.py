"""How well each station's clustering model still fits newer readings, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.operators.features import fit_scaler
from anemo.plans.every_station import clean_vectors_by_station, fixed_start_by_group
from anemo.schema import DEFAULT_FEATURES
from anemo.sources.tables import readings

DRIFT_SCHEMA = "station_id int, month date, readings bigint, mean_sq_dist double, trained_sq_dist double, share_shift double"


def model_drift(df: DataFrame, k: int, cutoff: dt.datetime) -> DataFrame:
    """Fit every station's model on its readings before `cutoff` and compare each later month with them.

    Returns station_id, month, readings, mean_sq_dist, trained_sq_dist (the mean squared distances of the month's and of
    the training readings to their nearest centers) and share_shift: the part of the readings that would have to change
    their cluster for the month to have the clusters' old shares. Stations with fewer than k training readings have no rows.
    """
    # A wall-clock literal, so the cutoff does not depend on the session time zone.
    limit = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    vectors = clean_vectors_by_station(df).where("obs_ts IS NOT NULL")
    training = vectors.where(F.col("obs_ts") < limit)
    scaler = fit_scaler(training, DEFAULT_FEATURES, keys=["station_id"])
    model = fixed_start_by_group(scaler.transform(training), ["station_id"], [k])
    if model is None:
        return df.sparkSession.createDataFrame([], DRIFT_SCHEMA)
    # one pass labels all readings; those of the training have no month
    month = F.when(F.col("obs_ts") >= limit, F.trunc("obs_ts", "month")).alias("month")
    labelled = model.nearest(scaler.transform(vectors)).select("station_id", month, "cluster_id", "sq_dist")
    shares = F.array(*[F.avg((F.col("cluster_id") == j).cast("double")) for j in range(k)]).alias("shares")
    periods = labelled.groupBy("station_id", "month").agg(F.count("*").alias("readings"), F.avg("sq_dist").alias("mean_sq_dist"), shares)
    trained = periods.where("month IS NULL").select("station_id", F.col("mean_sq_dist").alias("trained_sq_dist"), F.col("shares").alias("old"))
    moved = F.aggregate(F.zip_with("shares", "old", lambda new, old: F.abs(new - old)), F.lit(0.0), lambda total, x: total + x)
    months = periods.where("month IS NOT NULL").join(trained, "station_id")
    return months.select("station_id", "month", "readings", "mean_sq_dist", "trained_sq_dist", F.least(F.lit(1.0), moved / 2).alias("share_shift"))


def station_model_drift_job(spark: SparkSession, data_dir: str, k: int = 4, cutoff: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Which stations' models, fitted before `cutoff`, no longer fit the months since."""
    return model_drift(readings(spark, data_dir), k, cutoff)
