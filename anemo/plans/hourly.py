"""Station measures on an even hourly grid, with gaps filled from the readings on both sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.times import HOUR, epoch_micros, ntz_from_micros
from anemo.plans.station import to_mph
from anemo.schema import DEFAULT_FEATURES
from anemo.sources.tables import readings

# Reported by stations in place of an air temperature that they did not measure.
NO_TEMPERATURE = -9999.0

DIRECTIONS = ("avg_wind_direction", "max_wind_direction")


def usable(name: str) -> Column:
    """A measure's value, or null if it is NaN or stands for a missing temperature."""
    value = F.col(name)
    if name in DIRECTIONS:
        return value
    bad = F.isnan(value) | (value == NO_TEMPERATURE) if name == "air_temp" else F.isnan(value)
    return F.when(~bad, value)


def _between(before: Column, after: Column, at: Column) -> Column:
    """The value at a time by a straight line between two readings; null if one is missing."""
    share = (at - before["at"]) / (after["at"] - before["at"])
    return F.when(after["at"] == at, after["value"]).otherwise(before["value"] + (after["value"] - before["value"]) * share)


def _nearest(before: Column, after: Column, at: Column) -> Column:
    """The value of the reading nearest to a time, the earlier one if both are equally near."""
    return F.when(after["at"] - at < at - before["at"], after["value"]).otherwise(F.coalesce(before["value"], after["value"]))


def hourly_series(df: DataFrame) -> DataFrame:
    """station_id, hour and the seven measures for every full hour between a station's first and last reading.

    Speeds are in miles per hour. Readings are first reduced to the first and the last usable value of each station,
    hour and measure. Only this table, whose size depends on the time span and not on the number of readings, is
    walked through in order, forwards for the values before an hour and backwards for those after it.
    """
    rows = df.where("station_id IS NOT NULL AND obs_ts IS NOT NULL")
    rows = rows.select("station_id", "obs_id", epoch_micros(rows, "obs_ts").alias("at"), *[usable(c).alias(c) for c in DEFAULT_FEATURES])
    hour = (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("hour")
    ends = []
    for name in DEFAULT_FEATURES:  # of values with one time, that of the highest obs_id counts
        known = F.col(name).isNotNull()
        first = F.min(F.when(known, F.struct("at", (-F.col("obs_id")).alias("tie"), F.col(name).alias("value"))))
        last = F.max(F.when(known, F.struct("at", F.col("obs_id").alias("tie"), F.col(name).alias("value"))))
        ends += [first.alias(f"first_{name}"), last.alias(f"last_{name}")]
    by_hour = rows.groupBy("station_id", hour).agg(*ends)

    spans = rows.groupBy("station_id").agg(F.min("at").alias("begin"), F.max("at").alias("end"))
    begun = F.col("begin") + F.pmod(-F.col("begin"), F.lit(HOUR))
    # the hour that the first reading falls into is walked through too, but is part of the grid only if it is full
    hours = F.explode(F.sequence(F.col("begin") - F.pmod("begin", F.lit(HOUR)), F.col("end"), F.lit(HOUR)))
    grid = spans.select("station_id", begun.alias("begun"), hours.alias("hour")).join(by_hour, ["station_id", "hour"], "left")

    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("station_id").orderBy(F.desc("hour"))
    grid = grid.withColumns({f"before_{c}": F.last(f"last_{c}", True).over(earlier) for c in DEFAULT_FEATURES})
    grid = grid.withColumns({f"after_{c}": F.last(f"first_{c}", True).over(later) for c in DEFAULT_FEATURES})
    at, measures = F.col("hour"), []
    for name in DEFAULT_FEATURES:
        fill = _nearest if name in DIRECTIONS else _between
        measures.append(fill(F.col(f"before_{name}"), F.col(f"after_{name}"), at).alias(name))
    return to_mph(grid.where("hour >= begun").select("station_id", ntz_from_micros(at).alias("hour"), *measures))


def station_hourly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations on one hourly grid, so that stations and periods can be compared."""
    return hourly_series(readings(spark, data_dir))
