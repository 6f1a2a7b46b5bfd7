"""Quantiles of station measures for any period, answered from stored daily summaries.

A summary is a quantile sketch of one station's values of one measure on one day, with their exact number. Sketches
merge, so a load of new readings only has to read those, and a question only the summaries of its days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.plans.hourly import usable
from anemo.plans.station import to_mph
from anemo.schema import SPEED_COLUMNS
from anemo.session import output_path
from anemo.sources.tables import readings
from anemo.sources.versions import read_latest, write_next

MEASURES = ("air_pressure", "air_temp", *SPEED_COLUMNS, "relative_humidity")
# Accuracy of the sketches: at this size, a merged sketch is off by about 0.4% of the values.
SKETCH_SIZE = 800
PROBABILITIES = (0.05, 0.5, 0.95)

_KEYS = ("station_id", "measure", "day")


def daily_values(df: DataFrame) -> DataFrame:
    """station_id, measure, day and value of every usable value in `df`, speeds in miles per hour."""
    rows = df.where("station_id IS NOT NULL AND obs_ts IS NOT NULL")
    rows = to_mph(rows.select("station_id", F.col("obs_ts").cast("date").alias("day"), *[usable(c).alias(c) for c in MEASURES]))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in MEASURES])).alias("v")
    return rows.select("station_id", "day", values).select("station_id", "v.measure", "day", "v.value").where("value IS NOT NULL")


def daily_summaries(df: DataFrame) -> DataFrame:
    """station_id, measure, day, n, low, high and sketch of the usable values in `df`."""
    return daily_values(df).groupBy(*_KEYS).agg(
        F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE})").alias("sketch"),
    )


def merged(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One summary for each value of `keys`, from any number of them."""
    ordered = F.array_sort(F.collect_list(F.struct(F.hash("day", "n", "low", "high").alias("order"), "sketch")))
    whole = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), ordered.alias("sketches"))
    sketch = F.expr("aggregate(slice(sketches, 2, size(sketches)), sketches[0].sketch, (whole, next) -> kll_sketch_merge_double(whole, next.sketch))")
    return whole.select(*keys, "n", "low", "high", sketch.alias("sketch"))


def add_readings(df: DataFrame, path: str) -> DataFrame:
    """Add the readings `df` to the summaries stored at `path`, whatever day they are from; returns all as stored."""
    stored, new = read_latest(df.sparkSession, path), daily_summaries(df)
    return write_next(new if stored is None else merged(stored.unionByName(new), _KEYS), path)


def period_quantiles(summaries: DataFrame, first_day: dt.date, last_day: dt.date, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """station_id, measure, probability, n and value over the days from `first_day` to `last_day`.

    At most (p + 0.01) n of the n values lie below `value`, and at least (p - 0.01) n at or below it.
    """
    period = merged(summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day))), ("station_id", "measure"))
    asked = F.array(*[F.lit(float(p)) for p in sorted(probabilities)])
    listed = ", ".join(f"{float(p)!r}D" for p in sorted(probabilities))
    found = F.arrays_zip(asked.alias("probability"), F.expr(f"kll_sketch_get_quantile_double(sketch, array({listed}))").alias("value"))
    rows = period.select("station_id", "measure", "n", "low", "high", F.explode(found).alias("q"))
    return rows.select("station_id", "measure", "q.probability", "n", F.greatest("low", F.least("high", "q.value")).alias("value"))


def station_period_quantiles_job(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2025, 11, 1),
    last_day: dt.date = dt.date(2025, 12, 31),
    probabilities: Sequence[float] = PROBABILITIES,
    cutoff: dt.datetime = dt.datetime(2025, 12, 1),
) -> DataFrame:
    """Quantiles for a period after two loads: readings that came in before `cutoff`, and all later ones."""
    df, path = readings(spark, data_dir), output_path(spark, "daily_summaries", uuid.uuid4().hex)
    early = F.col("ingested_at") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    add_readings(df.where(early), path)
    return period_quantiles(add_readings(df.where(~early), path), first_day, last_day, probabilities)
