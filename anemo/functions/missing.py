"""Missing-value tests. A value is missing when it is null or, for floating columns, NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when column `name` of `df` is null, or NaN for a float or double column."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_present(df: DataFrame, names: Sequence[str]) -> Column:
    """True when none of `names` is missing.

    Written as explicit `isNotNull` terms so the null part reaches the Parquet
    reader as pushed filters; `na.drop` compiles to a predicate that is not pushed.
    """
    cond = F.lit(True)
    for name in names:
        cond = cond & ~is_missing(df, name)
    return cond


def missing_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """Array of the names among `names` whose value is missing, in the given order."""
    return F.filter(
        F.array(*[F.when(is_missing(df, n), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
