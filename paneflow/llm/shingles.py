"""Hashes of words and of word shingles, computed with NumPy over the bytes of a text.

Words are runs of anything but ASCII white space; A-Z count as a-z.  Hashes have 64
bits, so two different shingles of a pair of texts practically never collide.
"""

from __future__ import annotations

import numpy as np

SEPARATORS = b"\t\n\v\f\r "
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_BYTE[list(SEPARATORS)] = 0
_INSIDE = _BYTE != 0
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, _ODD)], dtype=np.uint64)
    return _powers


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, in order, and the place where each text's words begin.

    The second array has one entry more than there are texts; the last is the number of words.
    """
    parts = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    inside = _INSIDE[raw]
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    raw = raw[starts[0] :]
    starts -= starts[0]
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(len(raw), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), lengths)
    values = _BYTE[raw]
    values *= _powers_to(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts)), bounds


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words (or null) has none.
    """
    words, bounds = word_hashes(texts)
    last = max(0, len(words) - width + 1)
    total = np.zeros(last, np.uint64)
    for j in range(width):
        total *= _ODD
        total += words[j : last + j]
    total = mixed(total)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= width:
            own = np.sort(total[begin : end - width + 1])
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        else:
            own = np.zeros(min(1, end - begin), np.uint64)
            for word in words[begin:end]:
                own = own * _ODD + word
            sets.append(mixed(own + np.uint64(end - begin)))
    return sets
