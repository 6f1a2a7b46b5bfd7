"""The likeliest sequence of weather states of every station, in which one noisy reading changes nothing.

A station's states are the centers of its clustering. A sequence costs half the squared distance of every reading to
its state's center, and more for a change of state than for staying. The cheapest sequence of a whole station depends
on all its readings, but a station may hold a large share of the table. So stations are cut into time slices:

1. Each slice is cut into pieces, and tells what the best way through each piece costs, for every state before it and
   every state at its end.
2. One small row for each piece is enough to choose the states at all borders of a station.
3. Each slice then fills in its own states between the borders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.times import epoch_micros
from anemo.functions.vectors import squared_distance
from anemo.operators.numbering import slice_width, time_slice
from anemo.plans.every_station import fixed_start_by_group, scaled_vectors_by_station
from anemo.schema import DEFAULT_FEATURES
from anemo.session import broadcast_if_small
from anemo.sources.tables import readings

DIM = len(DEFAULT_FEATURES)
# Totals this close count as equal, and the lower state wins.
TOLERANCE = 1e-9
# Readings in a piece of a slice. All pieces of a slice are followed step by step together.
PIECE_ROWS = 128

BORDER_SCHEMA = "station_id int, slice bigint, piece int, readings bigint, costs array<double>, ranks array<int>"
CHOICE_SCHEMA = "station_id int, slice bigint, piece int, before int, last int, offset bigint"
STATE_SCHEMA = "station_id int, position bigint, obs_id bigint, obs_ts timestamp_ntz, state int, sq_dist double"


def change_costs(k: int, stay: float) -> np.ndarray:
    """What each state costs after each other one; the row after the last state is for a start without a state before."""
    if k < 1 or not 0 < stay < 1:
        raise ValueError(f"need at least one state and a chance of staying between 0 and 1, not {k} and {stay}")
    costs = np.full((k + 1, k), -np.log((1 - stay) / max(k - 1, 1)))
    np.fill_diagonal(costs, -np.log(stay))
    costs[k] = 0
    return costs


def lowest_onward(change: np.ndarray, onward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least total of a change to a state and the way onward from it, and the first state with that total or as good as equal.

    `change` is pieces (or 1) x from x to, `onward` is pieces x to x last; the results are pieces x from x last.
    """
    totals = [change[:, :, j, None] + onward[:, None, j] for j in range(onward.shape[1])]
    least = totals[0]
    for total in totals[1:]:
        least = np.minimum(least, total)
    state = np.zeros(least.shape, np.uint16)
    for j in range(len(totals) - 1, 0, -1):
        np.putmask(state, totals[j] <= least + TOLERANCE, j)
    np.putmask(state, totals[0] <= least + TOLERANCE, 0)
    return least, state


def ways_through(own: np.ndarray, change: np.ndarray, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest ways through readings with the costs `own` (readings x states).

    Returns their costs (before x last), less a common amount, and their states (readings x before x last), for every
    state in `before` that may precede the first reading and every state in `last` that the last one may have. Of equal
    ways, that with the lower state where they first differ is taken.
    """
    costs, states = ways_through_pieces(own[:, None], change, before[None], last[None])
    return costs[0], states[:, 0]


def ways_through_pieces(own: np.ndarray, change: np.ndarray, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`ways_through` for many pieces of the same length at once, which are the second axis of `own` and the first of the others."""
    n, pieces, k = own.shape
    onward = np.where(np.arange(k)[:, None] == last[:, None], own[-1][:, :, None], np.inf)  # from each state to each last one
    onward -= onward.min(axis=(1, 2), keepdims=True)
    following = np.zeros((n, pieces, k, last.shape[1]), np.uint16)
    for i in range(n - 1, 0, -1):
        least, following[i] = lowest_onward(change[None, :k], onward)
        onward = least + own[i - 1][:, :, None]
        onward -= onward.min(axis=(1, 2), keepdims=True)
    states = np.zeros((n, pieces, before.shape[1], last.shape[1]), np.uint16)
    costs, states[0] = lowest_onward(change[before], onward)
    piece, ends = np.arange(pieces)[:, None, None], np.arange(last.shape[1])
    for i in range(1, n):
        states[i] = following[i][piece, states[i - 1], ends]
    return costs, states


def choose_borders(costs: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states before and at the end of each slice on the cheapest way through all of them.

    `costs` and `ranks` (slices x states before x last states) are those of the slices' own best ways. Among ways of
    equal cost the one with the lowest rank comes first in the order of states.
    """
    slices, _, k = costs.shape
    onward = np.zeros((slices, k))
    for i in range(slices - 1, 0, -1):
        onward[i - 1] = (costs[i, :k] + onward[i]).min(axis=1)
        onward[i - 1] -= onward[i - 1].min()
    before, last = np.full(slices, k), np.zeros(slices, int)
    for i in range(slices):
        before[i] = last[i - 1] if i else k
        totals = costs[i, before[i]] + onward[i]
        equal = np.flatnonzero(totals <= totals.min() + TOLERANCE)
        last[i] = equal[ranks[i, before[i]][equal].argmin()]
    return before, last


def in_pieces(own: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Readings cut into pieces of about PIECE_ROWS: (number of the first piece, readings x pieces x states).

    Readings left over are a piece by themselves, with fewer of them than there are other pieces.
    """
    whole = max(1, len(own) // PIECE_ROWS)
    length = len(own) // whole
    full, rest = own[: whole * length], own[whole * length :]
    parts = [(0, full.reshape(whole, length, own.shape[1]).swapaxes(0, 1)), (whole, rest[:, None])]
    return [(number, np.ascontiguousarray(part)) for number, part in parts if part.size]


def smoothed_states(rows: DataFrame, k: int, stay: float) -> DataFrame:
    """station_id, position, obs_id, obs_ts, state, sq_dist of every row on its station's cheapest sequence.

    `rows` has station_id, slice, obs_id, obs_ts and the squared distances to the k centers as d0, d1 and so on. A
    slice is held in one task, which follows all its pieces at once.
    """
    change = change_costs(k, stay)
    distances = [f"d{j}" for j in range(k)]

    def borders(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        own = part.sort_values(["obs_ts", "obs_id"])[distances].to_numpy(float) / 2
        found = []
        for number, pieces in in_pieces(own):
            n = pieces.shape[1]
            costs, states = ways_through_pieces(pieces, change, np.tile(np.arange(k + 1), (n, 1)), np.tile(np.arange(k), (n, 1)))
            ways = np.ascontiguousarray(states.astype(">u2").transpose(1, 2, 3, 0))
            ranks = np.zeros((n, k + 1, k), int)
            for p, b in np.ndindex(n, k + 1):
                ranks[p, b, sorted(range(k), key=[w.tobytes() for w in ways[p, b]].__getitem__)] = np.arange(k)
            found += [
                {"station_id": key[0], "slice": key[1], "piece": number + p, "readings": len(pieces), "costs": costs[p].ravel(), "ranks": ranks[p].ravel()}
                for p in range(n)
            ]
        return pd.DataFrame(found)

    def choices(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["slice", "piece"])
        costs, ranks = (np.stack(pieces[c].to_list()).reshape(-1, k + 1, k) for c in ("costs", "ranks"))
        before, last = choose_borders(costs, ranks)
        offset = pieces["readings"].cumsum() - pieces["readings"]
        return pieces[["station_id", "slice", "piece"]].assign(before=before, last=last, offset=offset)

    def fill(part: pd.DataFrame, choice: pd.DataFrame) -> pd.DataFrame:
        part, choice = part.sort_values(["obs_ts", "obs_id"]), choice.sort_values("piece")
        squares = part[distances].to_numpy(float)
        state = []
        for number, pieces in in_pieces(squares / 2):
            chosen = choice.iloc[number : number + pieces.shape[1]]
            _, states = ways_through_pieces(pieces, change, chosen[["before"]].to_numpy(), chosen[["last"]].to_numpy())
            state.append(states[:, :, 0, 0].T.ravel())
        state, place = np.concatenate(state).astype(int), np.arange(len(part))
        return part[["station_id", "obs_id", "obs_ts"]].assign(
            position=choice["offset"].iloc[0] + 1 + place, state=state, sq_dist=squares[place, state]
        )

    by_slice = rows.groupBy("station_id", "slice")
    chosen = by_slice.applyInPandas(borders, BORDER_SCHEMA).groupBy("station_id").applyInPandas(choices, CHOICE_SCHEMA)
    return by_slice.cogroup(chosen.groupBy("station_id", "slice")).applyInPandas(fill, STATE_SCHEMA)


def weather_states_smoothed_job(spark: SparkSession, data_dir: str, k: int = 4, stay: float = 0.9) -> DataFrame:
    """Every station's likeliest weather states, given the chance `stay` that the next reading has the same state.

    The states are the clusters of the station's fixed-start model. Rows without a time are left out, repeated rows are
    placed each time, and stations with fewer than k usable readings have no states.
    """
    change_costs(k, stay)
    scaled, _ = scaled_vectors_by_station(readings(spark, data_dir))
    model = fixed_start_by_group(scaled, ["station_id"], [k])
    if model is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    centers = model.centers.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("cluster_id", "center")))["center"].alias("centers"))
    centers = broadcast_if_small(centers, row_bytes=k * (8 * DIM + 32) + 64)
    timed = scaled.where("obs_ts IS NOT NULL")
    at = epoch_micros(timed, "obs_ts")
    stations = timed.groupBy("station_id").agg(F.min(at).alias("low"), F.max(at).alias("high"), F.count(at).alias("n"))
    # by the largest station, since slices with more pieces take hardly longer than those with few
    low, high, n = stations.agg(F.min("low"), F.max("high"), F.max("n")).first()
    # a slice's table of ways grows with the square of the number of states, so slices get shorter
    width = slice_width(low, high, (n or 0) * max(1, k * k // 16))
    squares = [squared_distance(F.col("features"), F.get("centers", j), DIM).alias(f"d{j}") for j in range(k)]
    rows = timed.join(centers, "station_id").select("station_id", time_slice(at, low, width).alias("slice"), "obs_id", "obs_ts", *squares)
    return smoothed_states(rows, k, stay)
