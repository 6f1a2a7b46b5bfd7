"""Column expressions shared by the operators: missing-value tests, unit factors, vector math."""

from anemo.functions.missing import all_present, is_missing, missing_columns
from anemo.functions.vectors import (
    assemble,
    nearest_center,
    squared_distance,
)

__all__ = [
    "all_present",
    "assemble",
    "is_missing",
    "missing_columns",
    "nearest_center",
    "squared_distance",
]
