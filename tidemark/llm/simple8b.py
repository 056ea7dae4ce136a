"""Word-aligned coding of integers: each 64-bit word packs as many values as their widths allow.

The top four bits of a word select how many values its other 60 bits hold.  A value of
more than 60 bits takes an escape word followed by the value itself.
"""

from __future__ import annotations

import numpy as np

#: (values in a word, bits for each), by selector; the last selector is the escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; large ones may get one more, which only costs space."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position the selector of the word that may start there: the most values that fit."""
    n = len(values)
    best = np.full(n, ESCAPE, np.uint8)
    widest = widths = _widths(values)  # of the next ``span`` values from each position
    span = 1
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        while span < min(count, n):
            widest = np.maximum(widest[:-1], widths[span:])
            span += 1
        if count <= n:
            np.putmask(best[: len(widest)], widest <= bits, selector)
    return best


def encode(values: np.ndarray) -> np.ndarray:
    """The words (unsigned 64-bit) that hold ``values`` in order."""
    values = np.ascontiguousarray(values, np.uint64)
    best = _selectors(values)
    counts = np.array([c for c, _ in LAYOUTS] + [0] * (ESCAPE - len(LAYOUTS)) + [1])
    steps = counts[best].tolist()
    starts, at, n = [], 0, len(values)
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)[:-1]]).astype(np.int64) if len(starts) else starts
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        at = starts[chosen == selector]
        if len(at):
            word = np.full(len(at), selector << 60, np.uint64)
            for k in range(count):
                word |= values[at + k] << np.uint64(k * bits)
            words[place[chosen == selector]] = word
    escaped = chosen == ESCAPE
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = values[starts[escaped]]
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """The values (unsigned 64-bit) that ``words`` hold."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    follows = np.zeros(len(words), bool)
    if (selectors == ESCAPE).any():  # the word after an escape is a value, whatever its top bits say
        for at in np.flatnonzero(selectors == ESCAPE).tolist():
            follows[at + 1 : at + 2] = not follows[at]
    counts = np.array([c for c, _ in LAYOUTS] + [0] * (ESCAPE - len(LAYOUTS)) + [0])[selectors]
    counts[follows] = 1
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    starts = ends - counts
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = (selectors == selector) & ~follows
        if mine.any():
            word, start, mask = words[mine], starts[mine], np.uint64((1 << bits) - 1)
            for k in range(count):
                out[start + k] = (word >> np.uint64(k * bits)) & mask
    out[starts[follows]] = words[follows]
    return out
