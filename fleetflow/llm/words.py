"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

A word is a run of bytes other than the ASCII blank, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@dataclass
class Words:
    """``start``, ``end``: byte places in ``joined``; ``text``: number of the word's text; ``key``: hash of its bytes."""

    joined: np.ndarray
    breaks: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; a bijection."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def hash_spans(joined: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes: a polynomial in an odd number, summed from one running total."""
    if not len(start):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(joined), STEP, np.uint64))
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[joined] * powers)])
    back = np.cumprod(np.full(len(joined), inverse, np.uint64))
    return mix((totals[end] - totals[start]) * back[start] + (end - start).astype(np.uint64))


def words_of(texts: list[str], lower: bool = False) -> Words:
    """The words of all texts in order; ``lower`` turns A-Z into a-z first."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    if lower:
        joined = LOWER_ASCII[joined]
    breaks = np.cumsum([len(p) + 1 for p in parts]) - 1
    edges = np.diff(np.concatenate([[True], IS_SPACE[joined]]).astype(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    return Words(joined, breaks, start, end, np.searchsorted(breaks, start), hash_spans(joined, start, end))


def shingles(keys: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the word each starts at."""
    if len(keys) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(len(keys) - size + 1, np.uint64)
    for i in range(size):
        total = total * STEP + keys[i : len(keys) - size + 1 + i]
    at = np.flatnonzero(text[: len(total)] == text[size - 1 :])
    return mix(total[at]), at
