"""Readings of all stations beside those of a reference station that are nearest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.times import SECOND, epoch_micros
from anemo.functions.vectors import assemble
from anemo.operators.numbering import slice_width, time_slice
from anemo.operators.revisions import dedup_by_key
from anemo.plans.station import clean_rows, to_mph
from anemo.schema import DEFAULT_FEATURES, DEFAULT_STATION
from anemo.session import broadcast_if_small
from anemo.sources.tables import readings


def nearest_in_time(rows: DataFrame, others: DataFrame, low: int, high: int, count: int) -> DataFrame:
    """Append `match` to `rows`: the row of `others` whose time `at` is nearest, as a struct.

    Of two that are equally near the earlier one is taken. `others` has one row for each time, and `match` is null if it
    is empty. All times lie between `low` and `high`. For about `count` rows, both tables are cut into the same time slices, so that a task sees one slice of both. What lies
    beyond a slice's borders comes from a small table with the first and last row of `others` in every slice.
    """
    width = slice_width(low, high, count)
    cut = time_slice(F.col("at"), low, width).alias("_slice")
    match, row = F.struct(*others.columns), F.struct(*rows.columns)
    no_match, no_row = (F.lit(None).cast(df.select(c).schema[0].dataType) for df, c in ((others, match), (rows, row)))
    both = rows.select(cut, "at", row.alias("_row"), no_match.alias("_other"))
    both = both.unionByName(others.select(cut, "at", no_row.alias("_row"), match.alias("_other")))

    # the last match seen so far, walking forwards and backwards through a slice
    forwards = Window.partitionBy("_slice").orderBy("at", F.col("_other").isNull())
    backwards = Window.partitionBy("_slice").orderBy(F.desc("at"), F.col("_other").isNull())
    near = both.withColumn("_before", F.last("_other", True).over(forwards)).withColumn("_after", F.last("_other", True).over(backwards))

    edges = others.groupBy(cut).agg(F.max_by(match, "at").alias("_last"), F.min_by(match, "at").alias("_first"))
    slices = rows.sparkSession.range((high - low) // width + 1).toDF("_slice").join(edges, "_slice", "left")
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", F.last("_last", True).over(earlier).alias("_earlier"), F.last("_first", True).over(later).alias("_later"))

    found = near.where("_row IS NOT NULL").join(slices, "_slice")
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    nearer = F.when(after["at"] - F.col("at") < F.col("at") - before["at"], after).otherwise(F.coalesce(before, after))
    return found.select("_row.*", nearer.alias("match"))


def readings_beside(df: DataFrame, reference: int = DEFAULT_STATION) -> DataFrame:
    """Every complete reading of the other stations with the nearest one of `reference`, before or after."""
    known = clean_rows(df.where("station_id IS NOT NULL AND obs_ts IS NOT NULL").select("obs_id", "station_id", "obs_ts", *DEFAULT_FEATURES))
    once = to_mph(dedup_by_key(known))
    once = once.select("obs_id", "station_id", "obs_ts", epoch_micros(once, "obs_ts").alias("at"), assemble(DEFAULT_FEATURES).alias("features"))
    own = once.where(F.col("station_id") == reference).drop("station_id")
    own = own.groupBy("at").agg(F.min_by(F.struct("obs_id", "obs_ts", "features"), "obs_id").alias("_first")).select("at", "_first.*")
    count, low, high = known.select(epoch_micros(known, "obs_ts").alias("at")).agg(F.count("at"), F.min("at"), F.max("at")).first()
    found = nearest_in_time(once.where(F.col("station_id") != reference), own, low or 0, high or 0, count)
    apart: Column = F.abs(F.col("at") - F.col("match.at")) / SECOND
    return found.select(
        "obs_id", "station_id", "obs_ts", "features", F.col("match.obs_id").alias("ref_obs_id"), F.col("match.obs_ts").alias("ref_obs_ts"),
        F.col("match.features").alias("ref_features"), apart.alias("seconds_apart"),
    )


def readings_side_by_side_job(spark: SparkSession, data_dir: str, reference: int = DEFAULT_STATION) -> DataFrame:
    """Compare all stations with a reference station, reading by reading."""
    return readings_beside(readings(spark, data_dir), reference)
