"""Token ids of repeated pieces of text, looked up instead of computed again."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

CACHED_PIECES = 1_000_000


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for; ``new`` lists those since it was last emptied."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


def _with_room(array: np.ndarray, used: int, more: int) -> np.ndarray:
    """The array, or a larger copy of its used part, with place for ``more`` values."""
    if used + more <= len(array):
        return array
    return np.concatenate([array[:used], np.empty(used + 2 * more, array.dtype)])


class PieceCache:
    """Ids of the pieces seen so far, as one flat array; it starts anew when it is full."""

    def __init__(self, encode_new: Callable[[list[bytes]], list[list[int]]]):
        self.encode_new = encode_new
        self.clear()

    def clear(self) -> None:
        self.places = _Numbers()
        self.flat, self.used = np.empty(1 << 16, np.uint32), 0
        self.first = np.zeros(1 << 16, np.int64)  # where each piece's ids begin, and the last ones' end

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each piece has."""
        if len(self.places) > CACHED_PIECES or self.places.new:  # full, or an earlier call was stopped half-way
            self.clear()
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        if self.places.new:
            found = self.encode_new(self.places.new)
            ends = self.used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self.first = _with_room(self.first, known + 1, len(found))
            self.first[known + 1 : known + 1 + len(found)] = ends
            self.flat = _with_room(self.flat, self.used, int(ends[-1]) - self.used)
            self.flat[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - self.used)
            self.used = int(ends[-1])
            self.places.new = []

        counts = self.first[at + 1] - self.first[at]
        ends = np.cumsum(counts)
        shift = np.repeat(self.first[at] - (ends - counts), counts)
        return self.flat[shift + np.arange(len(shift))], counts
