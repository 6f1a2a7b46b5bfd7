"""Null removal and unit conversion."""

from __future__ import annotations

import logging
import math

import pytest

from anemo.operators.cleaning import UnknownUnitError, convert_units, drop_null_rows


def test_null_removal_fixture(spark):
    rows = [
        (1, 1.0, "a", [1.0]),
        (2, None, "a", [1.0]),
        (3, float("nan"), "a", [1.0]),
        (4, float("inf"), "a", [1.0]),
        (5, 1.0, "", [1.0]),
        (6, 1.0, None, [1.0]),
        (7, 1.0, "a", [None]),
        (8, 1.0, "NaN", [float("nan")]),
    ]
    df = spark.createDataFrame(rows, "id int, x double, s string, a array<double>")
    kept = sorted(r.id for r in drop_null_rows(df).collect())
    assert kept == [1, 4, 5, 7, 8]


def _speed(spark, value, dtype="double"):
    return spark.createDataFrame([(value,)], f"speed {dtype}")


@pytest.mark.parametrize(
    "src,dst,expected",
    [
        ("meters per second", "miles per hour", 22.3694),
        ("Miles Per Hour", "METERS PER SECOND", 4.4704),
        ("meters per second", "meters per second", 10.0),
    ],
)
def test_conversion_factors(spark, src, dst, expected):
    got = convert_units(_speed(spark, 10.0), ["speed"], src, dst).first().speed
    assert math.isclose(got, expected, abs_tol=1e-9)


def test_round_trip_is_not_exact(spark):
    once = convert_units(_speed(spark, 10.0), ["speed"], "meters per second", "miles per hour")
    back = convert_units(once, ["speed"], "miles per hour", "meters per second").first().speed
    assert math.isclose(back, 10.000016576, abs_tol=1e-9)


def test_integer_becomes_double_and_null_stays(spark):
    df = spark.createDataFrame([(10,), (None,)], "speed int")
    out = convert_units(df, "speed", "meters per second", "meters per second")
    assert dict(out.dtypes)["speed"] == "double"
    assert sorted(out.collect(), key=lambda r: r.speed is None)[0].speed == 10.0
    assert sum(1 for r in out.collect() if r.speed is None) == 1


def test_unknown_unit_warns_or_raises(spark, caplog):
    df = _speed(spark, 10.0)
    with caplog.at_level(logging.WARNING):
        got = convert_units(df, ["speed"], " meters per second", "miles per hour").first().speed
    assert got == 10.0
    assert "unknown unit" in caplog.text
    with pytest.raises(UnknownUnitError):
        convert_units(df, ["speed"], "knots", "miles per hour", strict=True)


def test_repeated_or_unknown_column_fails(spark):
    df = _speed(spark, 10.0)
    with pytest.raises(ValueError):
        convert_units(df, "speed, speed")
    with pytest.raises(ValueError):
        convert_units(df, ["gust"])
