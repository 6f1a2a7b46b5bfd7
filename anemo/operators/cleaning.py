"""Null removal and speed unit conversion."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.missing import all_present
from anemo.functions.units import unit_factor
from anemo.operators.observations import check_columns
from anemo.schema import SPEED_COLUMNS

log = logging.getLogger(__name__)


class UnknownUnitError(ValueError):
    """A unit name outside the supported pair, raised in strict mode."""


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which any column of `subset` (default: all) is null or NaN.

    Infinities, empty strings and nulls nested inside arrays or structs are kept,
    as `DataFrame.na.drop` does. Project first when only some columns should count.
    """
    names = list(subset) if subset is not None else df.columns
    return df.where(all_present(df, names))


def convert_units(
    df: DataFrame,
    columns: Sequence[str] | str = SPEED_COLUMNS,
    from_unit: str = "meters per second",
    to_unit: str = "miles per hour",
    *,
    strict: bool = False,
) -> DataFrame:
    """Replace each listed column in place by its value times the unit factor, as a double.

    `columns` may be a comma-separated string; names are trimmed. Units are
    compared ignoring case, untrimmed. An unknown pair converts with factor 1.0
    and logs a warning, or raises `UnknownUnitError` when `strict`. A repeated or
    unknown column name raises. Null stays null and NaN stays NaN.
    """
    if isinstance(columns, str):
        columns = [c.strip() for c in columns.split(",")]
    names = check_columns(df, [c.strip() for c in columns])
    factor, known = unit_factor(from_unit, to_unit)
    if not known:
        message = f"unknown unit conversion {from_unit!r} -> {to_unit!r}; using factor 1.0"
        if strict:
            raise UnknownUnitError(message)
        log.warning(message)
    return df.withColumns({n: F.col(n).cast("double") * F.lit(factor) for n in names})
