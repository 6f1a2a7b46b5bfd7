"""Quantiles from stored daily summaries against exact ones."""

from __future__ import annotations

import datetime as dt
import math

from anemo.plans import quantiles
from anemo.schema import MPS_TO_MPH, SPEED_COLUMNS
from anemo.sources.tables import readings


def test_quantiles_are_as_near_as_promised(spark, sf01):
    first, last = dt.date(2025, 11, 1), dt.date(2025, 12, 31)
    values = {}
    for r in readings(spark, sf01).where("station_id IS NOT NULL").collect():
        if r.obs_ts and first <= r.obs_ts.date() <= last:
            for c in quantiles.MEASURES:
                if r[c] is not None and not math.isnan(r[c]) and not (c == "air_temp" and r[c] == -9999):
                    values.setdefault((r.station_id, c), []).append(r[c] * (MPS_TO_MPH if c in SPEED_COLUMNS else 1))
    got = quantiles.station_period_quantiles_job(spark, sf01).collect()
    assert {(r.station_id, r.measure, r.probability) for r in got} == {(*k, p) for k in values for p in (0.05, 0.5, 0.95)}
    assert len(got) == 3 * len(values)
    for r in got:
        own, p = values[r.station_id, r.measure], r.probability
        assert r.n == len(own) and min(own) <= r.value <= max(own)
        assert sum(v < r.value for v in own) <= (p + 0.01) * r.n and sum(v <= r.value for v in own) >= (p - 0.01) * r.n
    rising = sorted((r.station_id, r.measure, r.probability, r.value) for r in got)
    assert all(a[:2] != b[:2] or a[3] <= b[3] for a, b in zip(rising, rising[1:]))


def test_large_days_merge_within_the_allowed_error(spark, tmp_path):
    """Made-up readings: 60 loads of 4,000 values for one station, each value once."""
    from pyspark.sql import functions as F

    values = spark.range(240_000).withColumn("value", (F.col("id") * 7919 % 240_000).cast("double"))
    day = F.date_add(F.lit(dt.date(2025, 11, 1)), (F.col("id") % 60).cast("int")).cast("timestamp_ntz")
    rows = values.select(F.lit(1).alias("station_id"), day.alias("obs_ts"), *[F.col("value").alias(c) for c in quantiles.MEASURES])
    asked = (0.01, 0.25, 0.5, 0.9, 1.0)
    summaries = quantiles.add_readings(rows.where("id % 2 = 0"), str(tmp_path / "s")), quantiles.add_readings(rows.where("id % 2 = 1"), str(tmp_path / "s"))
    for r in quantiles.period_quantiles(summaries[1], dt.date(2025, 11, 1), dt.date(2025, 12, 31), asked).where("measure = 'air_temp'").collect():
        assert r.n == 240_000 and abs(r.value / r.n - r.probability) <= 0.01
