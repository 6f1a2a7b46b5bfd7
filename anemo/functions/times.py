"""Timestamps as numbers, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds from 1970 to the timestamp column `name`; a timestamp without zone counts as UTC.

    Later times always give larger numbers, which a cast in a zone with summer time would not.
    """
    if not isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.unix_micros(F.col(name).cast("timestamp"))
    days, second = F.unix_date(F.col(name).cast("date")), (F.expr(f"extract(SECOND FROM `{name}`)") * SECOND).cast("long")
    return days.cast("long") * DAY + (F.hour(name) * 60 + F.minute(name)).cast("long") * (60 * SECOND) + second


def ntz_from_micros(micros: Column) -> Column:
    """The timestamp without zone that `epoch_micros` gives the number for."""
    in_day = F.pmod(micros, F.lit(DAY))
    midnight = F.date_from_unix_date(((micros - in_day) / DAY).cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=(in_day / SECOND).cast("decimal(18,6)"))
