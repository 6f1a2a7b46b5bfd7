"""Trees as balanced parentheses, with blocks of smallest excess to find where a subtree ends.

A tree in preorder is written as one parenthesis pair for each node. The excess at a place is the number
of pairs open there. A subtree ends at the first place behind its opening where the excess falls below
the opening's own, which is found by smallest values of blocks, and of blocks of blocks, without reading
what lies between.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16


class Parentheses:
    """`opens` tells for each place whether a pair opens (True) or closes there."""

    def __init__(self, opens: np.ndarray) -> None:
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        levels = [self.excess]
        while len(levels[-1]) > 1:
            below = levels[-1]
            padded = np.full(-(-len(below) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
            padded[: len(below)] = below
            levels.append(padded.reshape(-1, BLOCK).min(axis=1))
        self.levels = levels  # smallest excess of each place, of each block of places, of each block of those ...
        self.leaf_pairs = np.concatenate([[0], np.cumsum(opens[:-1] & ~opens[1:])])

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """Where the pairs that open at `places` close."""
        found = np.zeros(len(places), np.int64)
        bound = self.excess[places]
        at, level = places + 1, np.zeros(len(places), np.int64)
        todo, done = np.arange(len(places)), np.zeros(len(places), bool)
        while len(todo):
            # one step for every search: on to the next entry, up to the block behind, or down into the right block
            for height in np.unique(level[todo]).tolist():
                own = todo[level[todo] == height]
                values, here = self.levels[height], at[own]
                hit = values[here] < bound[own]
                down = own[hit]
                if height:
                    at[down], level[down] = at[down] * BLOCK, height - 1
                else:
                    found[down], done[down] = at[down], True
                on = own[~hit]
                at[on] += 1
                edge = on[at[on] % BLOCK == 0]
                at[edge], level[edge] = at[edge] // BLOCK, height + 1
            todo = todo[~done[todo]]
        return found

    def leaves(self, places: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Number of leaves between each opening and its close, by rank of the pairs without anything inside."""
        return self.leaf_pairs[closes] - self.leaf_pairs[places]
