"""Weighted finite-state transducers over word classes, and their composition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce


@dataclass
class Transducer:
    """Reads one symbol at a time; each arc leads to a state and writes one symbol.

    State 0 is the start. `arcs[state]` has an arc for every symbol of the alphabet.
    """

    alphabet: str
    arcs: list[dict[str, tuple[int, str]]]

    def rewrite(self, symbols: Iterable[str]) -> str:
        state, written = 0, []
        for symbol in symbols:
            state, out = self.arcs[state][symbol]
            written.append(out)
        return "".join(written)


def scope(alphabet: str, triggers: str, changes: dict[str, str], reach: int) -> Transducer:
    """A transducer that rewrites by `changes` the `reach` symbols behind any of the triggers."""
    near = [{s: (1 if s in triggers else (k + 1 if k < reach else 0), changes.get(s, s)) for s in alphabet} for k in range(1, reach + 1)]
    return Transducer(alphabet, [{s: (int(s in triggers), s) for s in alphabet}, *near])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that writes what `second` writes on reading what `first` writes."""
    number, waiting, arcs = {(0, 0): 0}, [(0, 0)], []
    for a, b in waiting:  # grows while new pairs of states are found
        row = {}
        for symbol in first.alphabet:
            next_a, middle = first.arcs[a][symbol]
            next_b, out = second.arcs[b][middle]
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                waiting.append((next_a, next_b))
            row[symbol] = (number[next_a, next_b], out)
        arcs.append(row)
    return Transducer(first.alphabet, arcs)


def compose_all(*machines: Transducer) -> Transducer:
    return reduce(compose, machines)
