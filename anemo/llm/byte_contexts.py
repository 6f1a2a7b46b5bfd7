"""Code lengths of texts under prediction by partial matching (PPM) over bytes.

A text is coded byte by byte, with a line feed behind it as its last symbol. The context of a byte is the
text before it, up to ORDER bytes, across words and sentences; at the start of a text, the context begins
with a line feed. An event is a context and the symbol that follows, packed into one number: the symbol in
the lowest byte, then the context, nearest byte first, and zeros before the text. Events that share the nearest
two context bytes form one shard of the context trie, in which all longer contexts can be followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ORDER = 5
END = 10
# Bytes whose events are worked out at once.
PART_BYTES = 1 << 20


def text_events(texts: bytes) -> Iterator[np.ndarray]:
    """The event of every byte of some texts in a row, each with a line feed at its end and nowhere else."""
    for at in range(0, len(texts), PART_BYTES):
        before = texts[at - ORDER : at] if at >= ORDER else b"\n" + texts[:at]
        text = np.frombuffer(before + texts[at : at + PART_BYTES], np.uint8).astype(np.int64)
        events = text.copy()
        for back in range(1, ORDER + 1):
            events[back:] |= text[:-back] << (8 * back)
        ends = np.flatnonzero(text == END)
        for behind in range(1, ORDER):  # nothing before the text belongs to the context
            events[ends[ends < len(text) - behind] + behind] &= (1 << 8 * (behind + 1)) - 1
        yield events[len(before) :]


def shard_of(events: np.ndarray) -> np.ndarray:
    """The nearest two context bytes of each event."""
    return events >> 8 & 0xFFFF


def code_lengths(events: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each event's symbol in its context, for the distinct events of whole shards.

    `counts` says how often the training text has each event, which may be never. `pairs[a, b]` counts
    symbol b behind byte a over all shards and gives the contexts of one byte and of none.

    In a context with n sightings of d different symbols, a symbol seen c times has probability
    c / (n + d), and escaping to the next shorter context has d / (n + d). Symbols that the longer context
    has seen are excluded from the shorter one. A context in which nothing is left is passed free
    of charge. The last resort is an even share among the byte values never seen at all.
    """
    keys, at, seen, below = [], [], [], events
    for order in range(ORDER, 1, -1):  # from the longest contexts down to those of two bytes
        key, inverse = np.unique(below & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        keys.append(key)
        at.append(inverse)
        seen.append(np.bincount(inverse, counts if order == ORDER else seen[-1], len(key)))
        below = key
    key, inverse = np.unique(below & 0xFFFF, return_inverse=True)
    keys.append(key)
    at.append(inverse)
    seen.append(pairs[key >> 8, key & 255].astype(float))
    symbol, inverse = np.unique(key & 255, return_inverse=True)
    single = pairs.sum(axis=0).astype(float)
    keys.append(symbol)
    at.append(inverse)
    seen.append(single[symbol])

    n, d = single.sum(), (single > 0).sum()
    # chance of a symbol when its own context has been left by an escape, context by context upwards
    left = np.full(len(symbol), 1 / max(1, 256 - d))
    total, kinds = np.full(len(symbol), n), np.full(len(symbol), float(d))
    for level in range(len(keys) - 2, -1, -1):
        key, parent = keys[level], at[level + 1]
        above_seen, above_total, above_kinds = seen[level + 1][parent], total[parent], kinds[parent]
        context, inside = np.unique(key >> 8, return_inverse=True)
        if level == len(keys) - 2:  # contexts of one byte: all their symbols, also those in other shards
            rows = pairs[context]
            own_total, own_kinds = rows.sum(axis=1).astype(float), (rows > 0).sum(axis=1).astype(float)
            excluded = (rows > 0) @ single
        else:
            has = seen[level] > 0
            own_total = np.bincount(inside, seen[level], len(context))
            own_kinds = np.bincount(inside, has, len(context))
            excluded = np.bincount(inside, above_seen * has, len(context))
        rest, kinds_left = above_total - excluded[inside], above_kinds - own_kinds[inside]
        size = np.maximum(rest + kinds_left, 1e-300)
        left = np.where(kinds_left > 0, np.where(above_seen > 0, above_seen, kinds_left * left[parent]) / size, left[parent])
        total, kinds = own_total[inside], own_kinds[inside]
    size = np.maximum(total + kinds, 1e-300)
    chance = np.where(kinds > 0, np.where(seen[0] > 0, seen[0], kinds * left) / size, left)
    return np.log10(chance)[at[0]]
