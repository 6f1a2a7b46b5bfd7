"""Feature vectors and standardization."""

from __future__ import annotations

import math

import pytest

from anemo.functions.vectors import assemble
from anemo.operators.features import EmptyInputError, fit_scaler, standardize


def _vectors(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c bigint")
    return df.select(assemble(["a", "b", "c"]).alias("features"))


def test_standardization_fixture(spark):
    scaled, model = standardize(_vectors(spark, [(1.0, 5.0, 10), (2.0, 5.0, 20), (3.0, 5.0, 60)]), ["a", "b", "c"])
    assert model.means == (2.0, 5.0, 30.0)
    assert model.stddevs[0] == 1.0 and model.stddevs[1] == 0.0
    assert math.isclose(model.stddevs[2], 26.457513, rel_tol=1e-7)
    got = sorted(tuple(round(v, 6) for v in r.features) for r in scaled.collect())
    assert got == [(-1.0, 0.0, -0.755929), (0.0, 0.0, -0.377964), (1.0, 0.0, 1.133893)]


def test_single_row_gives_zeros(spark):
    scaled, _ = standardize(_vectors(spark, [(4.0, 5.0, 6)]), ["a", "b", "c"])
    assert scaled.first().features == [0.0, 0.0, 0.0]


def test_empty_input_raises(spark):
    with pytest.raises(EmptyInputError):
        fit_scaler(_vectors(spark, [(1.0, 1.0, 1)]).limit(0), ["a", "b", "c"])


def test_grouped_statistics_match_single(spark):
    rows = [(g, float(i), float(i * i % 7)) for g in (1, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, x double, y double").select("g", assemble(["x", "y"]).alias("features"))
    grouped = {r.g: r for r in fit_scaler(df, ["x", "y"], keys=["g"]).stats.collect()}
    for g in (1, 2):
        single = fit_scaler(df.where(f"g = {g}"), ["x", "y"])
        assert [round(v, 9) for v in grouped[g]["_mean"]] == [round(v, 9) for v in single.means]
        assert [round(v, 9) for v in grouped[g]["_stddev"]] == [round(v, 9) for v in single.stddevs]
