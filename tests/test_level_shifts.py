"""Level shifts against all ways to split a few days."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from anemo.plans import level_shifts
from anemo.schema import READINGS_SCHEMA

START = dt.datetime(2025, 6, 1)


def plain_segments(days: dict[dt.date, list[float]], penalty: float) -> list[list[dt.date]]:
    """The cheapest of all ways to split the days, by adding up every value."""
    order, values = sorted(days), [v for vs in days.values() for v in vs]
    mean = sum(values) / len(values)
    price = penalty * math.log(len(values)) * (sum((v - mean) ** 2 for v in values) / (len(values) - 1) if len(values) > 1 else 0)
    ways = []
    for count in range(len(order)):
        for borders in combinations(range(1, len(order)), count):
            parts = [order[a:b] for a, b in zip((0, *borders), (*borders, len(order)))]
            cost = 0.0
            for part in parts:
                own = [v for d in part for v in days[d]]
                cost += sum((v - sum(own) / len(own)) ** 2 for v in own) + price
            ways.append((round(cost, 6), len(parts), borders, parts))
    return min(ways)[3]


def test_segments_are_the_cheapest(spark):
    """Made-up readings: levels that jump, a constant, and single readings."""
    draw, rows, days = random.Random(8), [], {}
    for station in range(12):
        level = 20.0
        for day in range(1 if station == 11 else 9):
            if draw.random() < 0.3:
                level += draw.choice([-9, 7, 15])
            for _ in range(1 if station == 11 else draw.choice([0, 1, 4, 6])):
                value = 12.3 if station == 10 else level + draw.random() * 4
                at = START + dt.timedelta(days=day, minutes=draw.randrange(1440))
                rows.append((len(rows), station, at, 1000.0, value, 1, None, 2, math.nan, 1, 0.0, None, None, 50.0, at))
                days.setdefault(station, {}).setdefault(at.date(), []).append(value)
    rows.append((-1, 3, START, None, -9999.0, 1, None, 2, None, 1, 0.0, None, None, None, START))
    got = level_shifts.level_shifts(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert {r.measure for r in got} == {"air_pressure", "air_temp", "relative_humidity"}
    for station, own in days.items():
        found = sorted((r for r in got if r.station_id == station and r.measure == "air_temp"), key=lambda r: r.segment)
        want = plain_segments(own, level_shifts.PENALTY)
        assert [(r.segment, r.first_day, r.last_day) for r in found] == [(i, p[0], p[-1]) for i, p in enumerate(want, 1)]
        values = [[v for d in p for v in own[d]] for p in want]
        means = [sum(v) / len(v) for v in values]
        assert [r.readings for r in found] == [len(v) for v in values]
        assert [r["mean"] for r in found] == pytest.approx(means)
        assert found[0]["shift"] is None and [r["shift"] for r in found[1:]] == pytest.approx([b - a for a, b in zip(means, means[1:])])
    assert level_shifts.level_shifts(spark.createDataFrame([], READINGS_SCHEMA)).count() == 0
