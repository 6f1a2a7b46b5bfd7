"""PPM code lengths against a plain walk through the contexts of each symbol."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from anemo.llm import byte_contexts
from anemo.llm.byte_contexts import ORDER, code_lengths, text_events

# Invented texts with repeats; the last three are never seen in training.
TRAINED = [b"the", b"then the other", b"other", b"the", b"that", b"", b"", b"a\x00b", "été".encode(), b"thethethethe"]
UNSEEN = [b"thaw", b"q\xff", b"then the thaw"]


def contexts(text: bytes):
    """Each symbol of a text with what stands before it, spaces and the line feed in front included."""
    text = b"\n" + text + b"\n"
    return [(text[max(0, i - ORDER) : i], text[i]) for i in range(1, len(text))]


def plain_chance(seen, context: bytes, symbol: int) -> float:
    chance, excluded = 1.0, set()
    for start in range(len(context) + 1):
        left = {s: c for s, c in seen[context[start:]].items() if s not in excluded}
        if not left:
            continue
        total = sum(left.values()) + len(left)
        if symbol in left:
            return chance * left[symbol] / total
        chance *= len(left) / total
        excluded |= left.keys()
    return chance / (256 - len(excluded))


@pytest.fixture(scope="module")
def seen():
    found = defaultdict(Counter)
    for word in TRAINED:
        for context, symbol in contexts(word):
            for start in range(len(context) + 1):
                found[context[start:]][symbol] += 1
    return found


def events_of(texts: list[bytes]) -> np.ndarray:
    return np.concatenate(list(text_events(b"".join(t + b"\n" for t in texts))))


def test_code_lengths_match_a_plain_walk(seen):
    texts = sorted({*TRAINED, *UNSEEN})
    event, inverse = np.unique(events_of(texts), return_inverse=True)
    times = np.repeat([TRAINED.count(t) for t in texts], [len(t) + 1 for t in texts])
    counts = np.bincount(inverse, times, len(event)).astype(int)
    pairs = np.zeros((256, 256), int)
    np.add.at(pairs, (event >> 8 & 255, event & 255), counts)
    values = code_lengths(event, counts, pairs)[inverse]
    expected = [log10(plain_chance(seen, c, s)) for t in texts for c, s in contexts(t)]
    assert values == pytest.approx(expected)


def test_contexts_run_on_across_words_and_parts(monkeypatch):
    whole = events_of([b"so the end", b"", b"to the end"])
    assert whole[6:11].tolist() == whole[18:23].tolist() and whole[5] != whole[17]  # the first letters are ORDER bytes away
    monkeypatch.setattr(byte_contexts, "PART_BYTES", 4)
    assert events_of([b"so the end", b"", b"to the end"]).tolist() == whole.tolist()


def test_chances_of_all_symbols_add_up_to_one(seen):
    for context in (b"\nth", b"\n", b"zz", b"\nthet", b"n the"):
        assert sum(plain_chance(seen, context, s) for s in range(256)) == pytest.approx(1)
