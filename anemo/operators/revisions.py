"""Deduplicating exported readings and merging corrections into them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns a correction replaces, in readings order.
REVISED_COLUMNS: tuple[str, ...] = (
    "station_id",
    "obs_ts",
    "air_pressure",
    "air_temp",
    "avg_wind_direction",
    "avg_wind_speed",
    "max_wind_direction",
    "max_wind_speed",
    "relative_humidity",
)


def dedup_by_key(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per `key`. Rows sharing a key are identical copies, so any copy is kept.

    Planned as an aggregate with map-side partial aggregation: copies collapse
    in the task that reads them, so even a key repeated very often is cheap.
    """
    return df.dropDuplicates([key])


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """obs_id, revision, revised_at and the replaced columns of each reading's winning correction.

    The winner has the highest `revision`, ties broken by the latest
    `revised_at`; it is a `max` over a struct led by those two fields, so it is
    partially aggregated like any other aggregate.
    """
    best = F.max(
        F.struct(
            F.col("revision").alias("revision"),
            F.col("revised_at").alias("revised_at"),
            F.struct(*REVISED_COLUMNS).alias("v"),
        )
    ).alias("w")
    return revisions.groupBy("obs_id").agg(best).select(
        "obs_id", "w.revision", "w.revised_at", *[F.col(f"w.v.{c}").alias(c) for c in REVISED_COLUMNS]
    )


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge the newest correction of each reading into `base` (one row per obs_id).

    A winning correction replaces station_id, obs_ts and the seven measures,
    nulls included; other columns keep the reading's values, or are null for a
    reading known only from corrections. `revision` and `revised_at` tell the
    applied correction. When `base` already has them (a stored, merged table), a
    correction that is older than the stored one does not apply, so merging the
    same corrections again, or in another order, changes nothing.
    """
    base = dedup_by_key(base)
    if "revision" not in base.columns:
        base = base.withColumn("revision", F.lit(None).cast("int"))
    if "revised_at" not in base.columns:
        base = base.withColumn("revised_at", F.lit(None).cast(revisions.schema["revised_at"].dataType))
    win = newest_revisions(revisions).select(
        F.col("obs_id").alias("_r_obs_id"),
        F.col("revision").alias("_r_revision"),
        F.col("revised_at").alias("_r_revised_at"),
        *[F.col(c).alias(f"_r_{c}") for c in REVISED_COLUMNS],
    )
    joined = base.join(win, base["obs_id"] == win["_r_obs_id"], "full_outer")
    applies = F.col("_r_revision").isNotNull() & (
        F.col("revision").isNull()
        | (F.struct("_r_revision", "_r_revised_at") >= F.struct("revision", "revised_at"))
    )
    out = []
    for c in base.columns:
        if c == "obs_id":
            out.append(F.coalesce(F.col("obs_id"), F.col("_r_obs_id")).alias("obs_id"))
        elif c in REVISED_COLUMNS:
            out.append(F.when(applies, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c))
        elif c in ("revision", "revised_at"):
            out.append(F.when(applies, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_readings(stored: DataFrame, base: DataFrame) -> DataFrame:
    """A stored, merged table with the readings that have arrived since.

    New readings are added. A stored row keeps its values, but columns that it
    lacks because it was known only from a correction are filled in.
    """
    new = dedup_by_key(base)
    new = new.select(*[F.col(c).alias(f"_n_{c}") for c in new.columns])
    joined = stored.join(new, stored["obs_id"] == new["_n_obs_id"], "full_outer")
    known = F.col("obs_id").isNotNull()
    out = []
    for c in stored.columns:
        if f"_n_{c}" not in new.columns:
            out.append(F.col(c))
        elif c in REVISED_COLUMNS:
            out.append(F.when(known, F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c))
    return joined.select(*out)
