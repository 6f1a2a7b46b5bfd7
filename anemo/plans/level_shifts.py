"""Days on which a station's measures moved to a new level, as after a recalibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.plans.quantiles import daily_values
from anemo.sources.tables import readings

# How much a new segment must explain, in variances of the measure and per logarithm of the number of values.
PENALTY = 2.0

SEGMENT_SCHEMA = "station_id int, measure string, segment int, first_day date, last_day date, readings bigint, mean double, shift double"


def best_segments(counts: np.ndarray, means: np.ndarray, spreads: np.ndarray, penalty: float) -> list[int]:
    """Where the segments begin that split the days with the least total cost.

    Each day is given by the count, mean and sum of squared differences of its values, which is all that a segment's
    cost depends on. The cost of a segment is the squared differences of its values from their mean, and `penalty` for
    having it. Of equal totals fewer segments win, then the earlier border.
    """
    n, center = counts.sum(), np.average(means, weights=counts)
    off = means - center
    size, total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts * off, spreads + counts * off * off))
    price = penalty * np.log(n) * square[-1] / max(n - 1, 1)
    rounding = 1e-12 * square[-1] + 1e-18 * n * center * center
    days = len(counts)
    cost, pieces, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for i in range(days - 1, -1, -1):  # the best way from day i to the end
        ends = np.arange(i + 1, days + 1)
        own = square[ends] - square[i] - (total[ends] - total[i]) ** 2 / (size[ends] - size[i])
        whole = np.maximum(own, 0) + price + cost[ends]
        equal = ends[whole <= whole.min() + rounding]
        chosen = equal[np.argmin(pieces[equal])]
        cost[i], pieces[i], following[i] = whole[chosen - i - 1], pieces[chosen] + 1, chosen
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The segments of even level of every station and measure, with the shift from the segment before.

    Speeds are in miles per hour. Readings are summed up by day first, in the tasks that read them, so a task holds one
    row for each day of a station and measure.
    """

    def segments(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        counts, means = days["n"].to_numpy(float), days["mean"].to_numpy()
        starts = best_segments(counts, means, days["spread"].to_numpy(), penalty)
        sizes = np.add.reduceat(days["n"].to_numpy(), starts)
        levels = np.add.reduceat(counts * means, starts) / sizes
        return pd.DataFrame({
            "station_id": key[0], "measure": key[1], "segment": np.arange(1, len(starts) + 1), "first_day": days["day"].to_numpy()[starts],
            "last_day": days["day"].to_numpy()[[*(s - 1 for s in starts[1:]), -1]], "readings": sizes, "mean": levels, "shift": [None, *np.diff(levels)],
        })

    spread = (F.var_pop("value") * F.count("value")).alias("spread")
    by_day = daily_values(df).groupBy("station_id", "measure", "day").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), spread)
    return by_day.groupBy("station_id", "measure").applyInPandas(segments, SEGMENT_SCHEMA)


def station_level_shifts_job(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """When each station's measures changed their level."""
    return level_shifts(readings(spark, data_dir), penalty)
