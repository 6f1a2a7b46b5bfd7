"""Row numbering by time that does not put a large group into one task.

`Window.partitionBy(station).orderBy(ts)` sends every row of a station to one task, and one station can
hold a large share of the table. Here each group is cut into time slices, as narrow as the size of
the table needs. Rows are numbered within their slice, in as many tasks as there are slices, and a small table
with the count of every slice adds what comes before:

    row_number = rows of the group in earlier slices + position in this slice

Slices follow from the times alone. So nothing has to be stored between counting and numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.times import epoch_micros

# Rows of all groups together that a slice holds on average.
ROWS_PER_SLICE = 200_000


def time_order(ts_col: str = "obs_ts", tie_col: str | None = "obs_id") -> list[Column]:
    """Ascending time with null times last, then the tie-breaker ascending."""
    order = [F.col(ts_col).asc_nulls_last()]
    if tie_col:
        order.append(F.col(tie_col).asc())
    return order


def slice_width(low: int | None, high: int | None, rows: int) -> int:
    """How wide slices between `low` and `high` must be for each to hold its share of `rows` rows."""
    return max(1, ((high or 0) - (low or 0) + 1) * ROWS_PER_SLICE // max(rows, ROWS_PER_SLICE))


def time_slice(value: Column, low: int | None, width: int) -> Column:
    """The number of the slice that a value lies in, counted from `low`."""
    return F.floor((value - F.lit(low or 0)) / F.lit(width))


def number_by_time(
    df: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    time_col: str = "obs_ts",
    tie_col: str | None = "obs_id",
    out: str = "row_number",
) -> DataFrame:
    """Append `out` (bigint), numbering rows from 1 within each `partition_by` group.

    Rows are ordered by time, null times last, ties by `tie_col`. Rows equal in both take consecutive numbers in any
    order. The table is read once for its time range before it is numbered. Rows without a time are
    sliced by `tie_col` if that is a whole number. Many rows of one group with the very same time share a slice.
    """
    keys = list(partition_by)
    whole = tie_col is not None and isinstance(df.schema[tie_col].dataType, T.IntegralType)
    tie = F.when(F.col(time_col).isNull(), F.col(tie_col)).cast("long") if whole else F.lit(None).cast("long")
    timed = df.select(epoch_micros(df, time_col).alias("at"), tie.alias("tie"))
    seen = timed.agg(F.count("at"), F.min("at"), F.max("at"), F.count("tie"), F.min("tie"), F.max("tie")).first()
    in_time = time_slice(epoch_micros(df, time_col), seen[1], slice_width(seen[1], seen[2], seen[0]))
    late = time_slice(tie, seen[4], slice_width(seen[4], seen[5], seen[3]))
    # one column for group and slice, in which nulls are equal, so that counting, numbering and the join share a layout
    group = F.struct(*keys, in_time.alias("_nr_slice"), late.alias("_nr_late"))
    rows = df.withColumn("_nr_group", group)

    order = [F.col(f"_nr_group.{c}").asc_nulls_last() for c in ("_nr_slice", "_nr_late")]
    before = Window.partitionBy(*[f"_nr_group.{k}" for k in keys]).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_nr_group").agg(F.count(F.lit(1)).alias("_nr_count"))
    offsets = counts.select("_nr_group", F.coalesce(F.sum("_nr_count").over(before), F.lit(0)).alias("_nr_offset"))

    position = F.row_number().over(Window.partitionBy("_nr_group").orderBy(*time_order(time_col, tie_col)))
    placed = rows.withColumn("_nr_position", position).join(offsets, "_nr_group")
    return placed.select(*df.columns, (F.col("_nr_offset") + F.col("_nr_position")).cast("long").alias(out))
