"""Repair conversations: the cheapest edits that leave a system turn at most, then user and assistant in turn.

A conversation is a string of symbols, one per turn (its role and its fault).
Each symbol moves four states by a matrix of least costs; a run of equal symbols
moves them by powers of that matrix, put together from cached squares.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from fleetflow.llm.batches import arrow_type

START, SYSTEM, USER, ASSISTANT = range(4)  # what was kept last
STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the turn due after each state, but for a system turn at the start
NEVER = 1 << 40
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
SOUND, CUT, UNUSABLE = range(3)
KINDS = {None: SOUND, "truncated": CUT, "blank": UNUSABLE, "duplicate": UNUSABLE}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}

Matrix = tuple[tuple[int, ...], ...]


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, in ASCII order of the edits."""
    role, fault = divmod(symbol, 3)
    moves = [("D", DELETE, state)]
    if fault != UNUSABLE:
        more = TRUNCATED if fault == CUT else 0
        if role == NEXT[state] or (role, state) == (SYSTEM, START):
            moves.append(("K", more, role))
        moves.append(("R", REROLE + more, NEXT[state]))
    return moves


def _product(left: Matrix, right: Matrix) -> Matrix:
    return tuple(tuple(min(row[k] + right[k][j] for k in STATES) for j in STATES) for row in left)


@lru_cache(maxsize=None)
def _inserts() -> Matrix:
    """Least cost from state to state by inserted turns alone."""
    one = tuple(tuple(0 if i == j else INSERT if NEXT[i] == j else NEVER for j in STATES) for i in STATES)
    return _product(_product(one, one), one)


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int) -> Matrix:
    """Least costs of 2 ** exponent equal turns, with inserts before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    turn = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, after in _moves(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
    return _product(_inserts(), tuple(map(tuple, turn)))


@lru_cache(maxsize=100_000)
def _before(symbol: int, length: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs still to come before a run, given those after it, as (least cost, what each state costs above it)."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(row[j] + after[j] for j in STATES) for row in _power(symbol, exponent))
    least = min(after)
    return least, tuple(cost - least for cost in after)


@lru_cache(maxsize=10_000)
def _edits(symbol: int, length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits for a run of equal turns, and the state they lead to."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        first, state = _edits(symbol, half, state, _before(symbol, length - half, after)[1])
        rest, state = _edits(symbol, length - half, state, after)
        return first + rest, state
    least, before = _before(symbol, 1, after)
    text, done = "", False
    while not done:
        moves = [(edit, cost + after[to], to, True) for edit, cost, to in _moves(symbol, state)]
        moves.append(("I", INSERT + before[NEXT[state]] + least, NEXT[state], False))
        edit, _, state, done = min(m for m in moves if m[1] == before[state] + least)
        text += edit
    return text, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Least cost and its edits (Delete, Insert, Keep, Rerole), of equally cheap ones those first in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    end = tuple(min(_inserts()[s][START], _inserts()[s][ASSISTANT]) for s in STATES)
    behind, total = [end], 0
    for symbol, length in reversed(runs):
        least, costs = _before(symbol, length, behind[-1])
        behind.append(costs)
        total += least
    total += behind[-1][START]
    state, audit = START, []
    for (symbol, length), after in zip(runs, behind[-2::-1]):
        edits, state = _edits(symbol, length, state, after)
        audit.append(edits)
    return total, "".join(audit) + "I" * (end[state] // INSERT)


def _read(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with a digest that tells role and text apart from others."""
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), plain(role).alias("role"), plain(text).alias("text"))
    return rows.withColumn("digest", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names)


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in one partition each, rows in order, nulls first."""
    return rows.repartition("conv").sortWithinPartitions("conv", *order)


def plan_repairs(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Turns are taken by number, null numbers first, equal numbers by a digest of
    role and text.  A turn is blank (white space only), else duplicate (role and text seen
    earlier), else truncated (no ``.``, ``!`` or ``?`` at its end).  Kept turns must read: a system turn or
    none, then user and assistant in turn, an assistant last; or nothing at all.  ``audit`` has a letter per edit: Delete
    (cost 2, always for blank and duplicate turns), Insert an empty turn (5), Keep (0) and Rerole
    (1), the last two 5 dearer for truncated turns.  ``gaps`` counts missing turn numbers,
    ``illegal`` the neighbours that break the order before the repair.

    A null role or text reads as one blank; null conversation ids form one conversation;
    repeated rows are duplicates; other columns are left out; no turns give no rows.  Texts stay out of the
    sort, and a conversation takes one byte a turn in its task.
    """
    rows = _read(turns, conversation, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    marked = rows.select("conv", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(again, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    marked = marked.select("conv", "turn", "initial", fault.alias("fault"), "digest")

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, same in groupby(_rows(batches), itemgetter(0)):
            faults, symbols, illegal, numbers = Counter(), bytearray(), 0, 0
            low = high = before = None
            for _, number, initial, fault, _ in same:
                if number is not None and number != high:
                    low, high, numbers = number if low is None else low, number, numbers + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                symbols.append(3 * ROLES.get(initial, START) + KINDS[fault])
            gaps = high - low + 1 - numbers if numbers else 0
            yield key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(bytes(symbols))

    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [arrow_type(rows, "conv"), *[pa.int64()] * 6, pa.string()]
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", audit string"
    return _in_order(marked, "turn", "digest").mapInArrow(lambda batches: _batches(plan(batches), names, types), schema).withColumnRenamed("conv", conversation)


def _repaired(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits leave."""
    state, turns = START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = ROLES[role[0]] if edit == "K" else NEXT[state]
        yield role if edit == "K" else NAMES[state], text


def _with_audits(turns: DataFrame, repairs: DataFrame, conversation: str, *columns: str) -> DataFrame:
    """Each conversation's edits, followed by its turns in order."""
    rows = _read(turns, conversation, *columns).withColumn("is_turn", F.lit(True))
    audits = repairs.select(F.col(conversation).alias("conv"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = rows.unionByName(audits, allowMissingColumns=True)
    return _in_order(both, "is_turn", "turn", "digest").select("conv", "role", "text")


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    for key, same in groupby(_rows(batches), itemgetter(0)):
        yield key, _repaired(next(same)[2], (row[1:] for row in same))


def repaired_turns(
    turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The conversations after the edits of ``plan_repairs``: id, ``place`` (from 0), ``role``, ``text``."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ((key, place, *row) for key, rows in _replay(batches) for place, row in enumerate(rows))
        return _batches(kept, ["conv", "place", "role", "text"], types)

    rows = _with_audits(turns, repairs, conversation, turn, role, text)
    types = [arrow_type(rows, "conv"), pa.int64(), pa.string(), pa.string()]
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, place bigint, role string, text string"
    return rows.mapInArrow(write, schema).withColumnRenamed("conv", conversation)


def repaired_digests(
    turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``repaired_sha256`` of every repaired conversation, written as one ``role:text`` a turn, joined by line feeds."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in _replay(batches):
            total = hashlib.sha256()
            for place, row in enumerate(rows):
                total.update(("\n" * (place > 0) + ":".join(row)).encode())
            yield key, total.hexdigest()

    rows = _with_audits(turns, repairs, conversation, turn, role, text)
    names, types = ["conv", "repaired_sha256"], [arrow_type(rows, "conv"), pa.string()]
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, repaired_sha256 string"
    return rows.mapInArrow(lambda batches: _batches(digest(batches), names, types), schema).withColumnRenamed("conv", conversation)
