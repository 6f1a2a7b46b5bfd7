"""Bin completion: pack lengths into as few bins as possible, working on counts of equal lengths.

Each bin is built around the largest length left. A branch-and-bound search goes through the fillings of the
rest of the bin, larger lengths and more of each first. So the first is the best-fit filling, which stands
until another wastes less. A branch is cut when all that it could still take would waste as much, which cuts
every filling that another dominates by a larger length in place of one it has. The filling found is repeated as
often as the counts allow, so work depends on the number of different lengths, not of items.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

# Steps of the search for one bin; then the best filling found so far stands.
SEARCH_STEPS = 3000


def best_filling(lengths: list[int], counts: dict[int, int], room: int, steps: int = SEARCH_STEPS) -> dict[int, int]:
    """How many of each length to take, at most as many as `counts` has, to leave as little of `room` as possible.

    `lengths` is sorted upwards. No filling is returned that has room for another item.
    """
    upto = list(accumulate(k * counts[k] for k in lengths[: bisect_right(lengths, room)]))  # all items up to each length
    best: tuple[tuple[int, int], ...] = ()
    least = room + 1
    # open branches: lengths still to choose from, room left, what is chosen, and how many to take of the next length
    branches: list[tuple[int, int, tuple, int | None]] = [(len(upto), room, (), None)]
    while branches and least and (steps > 0 or least > room):
        top, left, chosen, take = branches.pop()
        steps -= 1
        at = bisect_right(lengths, left, 0, top) - 1
        if at < 0:
            if left < least:
                best, least = chosen, left
            continue
        if left - upto[at] >= least:
            continue
        length = lengths[at]
        if take is None:
            take = min(counts[length], left // length)
        if take:
            branches.append((top, left, chosen, take - 1))
            branches.append((at, left - take * length, (*chosen, (length, take)), None))
        else:
            branches.append((at, left, chosen, None))
    return dict(best)


def plan_bins(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[int, dict[int, int]]]:
    """Bins for `counts` items of each length: (how many bins, how many of each length in one), every item placed."""
    left = {k: v for k, v in counts.items() if v > 0}
    if left and (min(left) < 1 or max(left) > capacity):
        raise ValueError("every length must lie between 1 and the capacity")
    order, bins = sorted(left), []
    while order:
        largest = order[-1]
        left[largest] -= 1
        filling = best_filling(order if left[largest] else order[:-1], left, capacity - largest, steps)
        left[largest] += 1
        filling[largest] = filling.get(largest, 0) + 1
        times = min(left[k] // n for k, n in filling.items())
        bins.append((times, filling))
        for k, n in filling.items():
            left[k] -= n * times
            if not left[k]:
                order.remove(k)
                del left[k]
    return bins
