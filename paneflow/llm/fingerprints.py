"""Fingerprints of texts that stay alike where the texts are alike.

A text is cut into phrases by locally consistent parsing, level upon level.  Each symbol
gets a small label from how it differs from its left neighbour (deterministic coin
tossing); phrases start at local maxima of the labels and are named by a hash of their
symbols.  Cuts depend only on a few neighbours, so equal passages get equal phrase names
wherever they stand.  The fingerprint samples the names of two levels by smallest hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from paneflow.llm.shingles import mixed

#: Levels whose names are kept (about 10 and 30 bytes a phrase), and samples of each.
LEVELS, SAMPLES = (2, 3), 64
TEXTS_AT_ONCE = 200
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _toss(left: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from its left, plus that bit."""
    apart = left ^ own
    place = np.bitwise_count((apart & (~apart + _ONE)) - _ONE).astype(np.uint64)
    return (2 * place + ((own >> np.minimum(place, np.uint64(63))) & _ONE)).astype(np.uint8)


_ALL = np.arange(256, dtype=np.uint64)
_TOSS = _toss(np.repeat(_ALL, 256), np.tile(_ALL, 256))


def _toss_small(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    left = np.empty(len(labels), np.uint16)
    left[1:] = labels[:-1]
    left[first] = 255
    return _TOSS[(left << np.uint16(8)) | labels]


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase from its symbols in order."""
    lengths = np.diff(starts, append=len(symbols))
    power = np.cumprod(np.r_[_ONE, np.full(int(lengths.max()), _ODD)], dtype=np.uint64)
    place = np.arange(len(symbols)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat((symbols + _ONE) * power[place], starts))


def _level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases and the first phrase of every text."""
    # A run of one symbol is a phrase of its own kind, so neighbours differ from here on.
    fresh = np.ones(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=fresh[1:])
    fresh[first] = True
    runs = np.flatnonzero(fresh)
    if len(runs) < len(symbols):
        first = np.cumsum(fresh)[first] - 1
        length = np.diff(runs, append=len(symbols)).astype(np.uint64)
        single = symbols[runs].astype(np.uint64)
        symbols = np.where(length > 1, mixed(single * _ODD + length), single)
    # Bytes are tossed as often as names, whatever other texts are cut in the same call.
    symbols = symbols.astype(np.uint64, copy=False)
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[first] = ~symbols[first]
    labels = _toss(left, symbols)
    for _ in range(3):
        labels = _toss_small(labels, first)
    labels = labels.astype(np.int16)
    right = np.append(labels[1:], np.int16(-1))
    right[first[1:] - 1] = -1
    begin = np.zeros(len(labels), bool)
    begin[1:] = (labels[1:] > labels[:-1]) & (labels[1:] > right[1:])
    begin[first] = True
    return _named(symbols, np.flatnonzero(begin)), np.cumsum(begin)[first] - 1


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of bytes per text; 0 marks a sample that no phrase fell into."""
    parts = [(t or "").encode() for t in texts]
    filled = np.flatnonzero([len(p) > 0 for p in parts])
    found = np.zeros((len(texts), len(LEVELS), SAMPLES), np.uint8)
    if not len(filled):
        return found.reshape(len(texts), -1)
    symbols = np.frombuffer(b"".join(parts), np.uint8)
    first = np.cumsum([0] + [len(parts[i]) for i in filled[:-1]])
    for level in range(1, max(LEVELS) + 1):
        symbols, first = _level(symbols, first)
        if level in LEVELS:
            owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(symbols)))
            least = np.full(len(first) * SAMPLES, 2**32 - 1, np.uint32)
            np.minimum.at(least, owner * SAMPLES + (symbols % np.uint64(SAMPLES)).astype(np.int64), (symbols >> np.uint64(32)).astype(np.uint32))
            kept = np.where(least == 2**32 - 1, 0, 1 + least % 255)
            found[filled, LEVELS.index(level)] = kept.reshape(-1, SAMPLES)
    return found.reshape(len(texts), -1)


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text in hexadecimal.  A null counts as the empty text."""
    texts, found = text.tolist(), []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        found += [row.tobytes().hex() for row in fingerprints(texts[at : at + TEXTS_AT_ONCE])]
    return pd.Series(found, dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """About the share of phrases that two texts have in common, from their fingerprints.

    It is 1 for equal fingerprints, also of empty texts, and null if one of them is null.
    """
    known = (left.notna() & right.notna()).to_numpy()
    size = len(LEVELS) * SAMPLES
    a, b = (np.frombuffer(bytes.fromhex("".join(x[known])), np.uint8).reshape(-1, size) for x in (left, right))
    either = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    found = np.full(len(known), np.nan)
    found[known] = np.where(either > 0, same / np.maximum(either, 1), 1.0)
    return pd.Series(found)
