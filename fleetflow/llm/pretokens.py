"""Pre-token boundaries of many texts at once, found by scanning transition functions.

The rule is the usual one of byte-level vocabularies: a contraction ('s 't 're
've 'm 'll 'd), a run of letters, of numbers or of other signs, each with at
most one leading blank; a run of white space gives its last character to what
follows.  A small automaton decides after each character whether the next one
starts a pre-token.  Characters act on it as functions from state to state, and
functions compose associatively: blocks of characters are composed side by
side, the blocks' functions are combined by a doubling scan, and a last pass
replays each block from its true entry state.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from itertools import compress

import numpy as np
import tiktoken

LETTER, NUMBER, SIGN, SPACE = range(4)

# What a character does: letter, number, sign, apostrophe of a contraction with one
# or two letters, white space before more of it, the last blank, the last other
# white space of a run, and the line break put between two texts.
(A_LETTER, A_NUMBER, A_SIGN, SHORT, LONG, MID_SPACE, LAST_BLANK, LAST_SPACE, BREAK) = range(9)
# What the automaton is in the middle of.
(NOTHING, LETTERS, NUMBERS, SIGNS, AFTER_BLANK, SPACES, ONE_LEFT, TWO_LEFT) = range(8)
BLOCK = 128


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character starts a pre-token, by [symbol, state]."""
    fresh = {A_LETTER: LETTERS, A_NUMBER: NUMBERS, A_SIGN: SIGNS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
             MID_SPACE: SPACES, LAST_BLANK: AFTER_BLANK, LAST_SPACE: NOTHING, BREAK: NOTHING}
    state = np.array([[fresh[s]] * 8 for s in range(9)], dtype=np.uint8)
    starts = np.ones((9, 8), dtype=bool)
    goes_on = [(A_LETTER, LETTERS, LETTERS), (A_NUMBER, NUMBERS, NUMBERS), (MID_SPACE, SPACES, SPACES),
               (A_LETTER, AFTER_BLANK, LETTERS), (A_NUMBER, AFTER_BLANK, NUMBERS),
               (A_LETTER, TWO_LEFT, ONE_LEFT), (A_LETTER, ONE_LEFT, NOTHING)]
    goes_on += [(s, before, SIGNS) for s in (A_SIGN, SHORT, LONG) for before in (SIGNS, AFTER_BLANK)]
    for symbol, before, after in goes_on:
        state[symbol, before] = after
        starts[symbol, before] = False
    return state, starts


NEXT, STARTS = _tables()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, or other sign.

    The tokenizer library's own Unicode tables decide, since Python's may be of
    another year: a byte vocabulary returns just the characters that a class holds.
    """
    single_bytes = {bytes([i]): i for i in range(256)}
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for number, members in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        reader = tiktoken.Encoding("class", pat_str=members, mergeable_ranks=single_bytes, special_tokens={})
        held = bytes(reader.encode_ordinary(everything)).decode()
        classes[np.frombuffer(held.encode("utf-32-le"), np.uint32)] = number
    return classes


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    classes = character_classes()[points]
    symbols = classes.copy()
    space = classes == SPACE
    more = np.append(space[1:], True)
    symbols[space] = np.where(more, MID_SPACE, np.where(points == 0x20, LAST_BLANK, LAST_SPACE))[space]
    quotes = np.flatnonzero(points == ord("'"))
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    long = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(long)]] = LONG
    symbols[breaks] = BREAK
    return symbols


def pretoken_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions where a pre-token starts; ``breaks`` are the positions of line breaks put between texts."""
    n = len(points)
    blocks = -(-n // BLOCK)
    symbols = np.full(blocks * BLOCK, BREAK, np.uint8)
    symbols[:n] = _symbols(points, breaks)
    steps = np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T).astype(np.intp) * 8
    next_state, starts = NEXT.ravel(), STARTS.ravel()

    through = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, axis=1)
    for step in steps:
        through = next_state.take(step + through)
    reach = 1
    while reach < blocks:  # after each round a column composes twice as many blocks
        composed = np.take_along_axis(through[:, reach:], through[:, :-reach].astype(np.intp), axis=0)
        through[:, reach:] = composed
        reach *= 2

    state = np.concatenate([[NOTHING], through[NOTHING, :-1]]).astype(np.uint8)
    found = np.empty((BLOCK, blocks), dtype=bool)
    for i, step in enumerate(steps):
        at = step + state
        found[i] = starts.take(at)
        state = next_state.take(at)
    return np.flatnonzero(found.T.ravel()[:n])


def split_texts(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """All pre-tokens of the texts in order, in UTF-8, and how many each text has."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = pretoken_starts(points, breaks)
    joined_bytes = joined.encode("utf-8", "replace")
    first_bytes = np.flatnonzero(np.frombuffer(joined_bytes, np.uint8) & 0xC0 != 0x80)
    bounds = [*first_bytes[starts].tolist(), len(joined_bytes)]
    pieces = [joined_bytes[a:b] for a, b in zip(bounds, bounds[1:])]
    ends = np.searchsorted(starts, breaks)
    keep = np.ones(len(pieces), dtype=bool)
    keep[ends] = False
    return list(compress(pieces, keep.tolist())), np.diff(np.concatenate([[-1], ends])) - 1
