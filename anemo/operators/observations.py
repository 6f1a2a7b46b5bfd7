"""Selecting one station's readings: filter, projection, numbering by time, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.operators.numbering import number_by_time
from anemo.schema import DEFAULT_FEATURES


def check_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return `names` as a list; raise on an unknown or repeated name."""
    names = list(names)
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"column listed twice: {n!r}")
        seen.add(n)
        if n not in df.columns:
            raise ValueError(f"unknown column {n!r}; have {df.columns}")
    return names


def filter_station(df: DataFrame, station: int, *, station_col: str = "station_id") -> DataFrame:
    """Rows whose station equals `station`; a null station never matches.

    The comparison is a plain equality on a literal, so it is pushed into the
    Parquet or JDBC scan.
    """
    return df.where(F.col(station_col) == F.lit(station))


def select_columns(df: DataFrame, names: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Project onto `names` in order; an unknown or repeated name raises."""
    return df.select(*check_columns(df, names))


def station_query(
    df: DataFrame,
    station: int,
    columns: Sequence[str] = DEFAULT_FEATURES,
    *,
    with_row_number: bool = True,
    key_col: str | None = "obs_id",
    station_col: str = "station_id",
    time_col: str = "obs_ts",
    tie_col: str | None = "obs_id",
) -> DataFrame:
    """One station's chosen columns, optionally numbered by time.

    Output: `key_col` (if given), the chosen columns in order with their values
    and types unchanged, then `row_number`. Nothing is dropped for nulls.
    """
    columns = check_columns(df, columns)
    lead = [key_col] if key_col and key_col not in columns else []
    rows = filter_station(df, station, station_col=station_col)
    if not with_row_number:
        return rows.select(*lead, *columns)
    helpers = [c for c in (time_col, tie_col) if c and c not in lead + columns]
    numbered = number_by_time(
        rows.select(*lead, *columns, *helpers), time_col=time_col, tie_col=tie_col
    )
    return numbered.select(*lead, *columns, "row_number")


def row_count(df: DataFrame) -> DataFrame:
    """One row: `row_count`, the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def first_rows(
    df: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    time_col: str = "obs_ts",
    tie_col: str = "obs_id",
) -> DataFrame:
    """The earliest row of each group (null times last, ties by `tie_col`).

    Computed as a `min` over a struct whose leading fields are the sort key, so
    partial aggregation keeps one candidate per group per task and a hot group
    never gathers in one place. A group with no rows gives no row.
    """
    keys = list(partition_by)
    others = [c for c in df.columns if c not in keys]
    best = F.min(
        F.struct(
            F.col(time_col).isNull().alias("_null_ts"),
            F.col(time_col).alias("_ts"),
            F.col(tie_col).alias("_tie"),
            F.struct(*others).alias("row"),
        )
    ).alias("_best")
    if keys:
        picked = df.groupBy(*keys).agg(best)
    else:
        picked = df.groupBy(F.lit(0).alias("_all")).agg(best)
    return picked.select(*keys, "_best.row.*")
