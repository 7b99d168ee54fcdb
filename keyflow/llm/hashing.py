"""Vectorised hashes of words and byte windows over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15 | 1
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=8)
def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit number for every byte value."""
    return np.random.default_rng(seed).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash base modulo 2**64, and of its inverse."""
    return _powers(1 << max(16, int(size).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterable[pd.DataFrame], max_chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Batches cut so that one holds about ``max_chars`` characters of ``text``, or a single longer text."""
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).to_numpy(np.int64)
        part = (np.cumsum(sizes) - sizes) // max_chars
        for start, end in zip(*(lambda c: (np.r_[0, c], np.r_[c, len(batch)]))(np.flatnonzero(np.diff(part)) + 1)):
            if end > start:
                yield batch.iloc[start:end]


def word_hashes(texts: Iterable[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text.

    A word is a run of bytes other than blanks (space, tab to carriage return).
    ``lower`` takes A to Z as a to z.
    """
    raw = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(raw), np.int64)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(1)[data] * power[:len(data)])])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([0, *[len(r) + 1 for r in raw]])
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` successive hashes."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i:i + len(out)]
    return mixed(out)
