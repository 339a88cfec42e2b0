"""Vector codes against plain loops, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from random import Random

import pytest

from fleetflow.llm import vector_codes
from fleetflow.llm.vector_codes import codebooks_digest, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plainly(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    kept = sorted((r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[i : i + size]) for i in range(0, len(v), size)]
    books = [list(column) for column in zip(*(cut(v) for _, v, _ in kept[:entries]))]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for number, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[near(cut(v)[number], book)[1]].append(cut(v)[number])
            for entry, group in members.items():
                book[entry] = tuple(sum(c) // len(group) for c in zip(*group))
    found, totals = {}, defaultdict(int)
    for key, v, label in kept:
        best = [near(part, book) for part, book in zip(cut(v), books)]
        found[key] = ("".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), label)
        totals[label] += found[key][1]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {k: (c, e, totals[g]) for k, (c, e, g) in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("leaves", [3, 4096])
def test_codes_equal_plain_loops(spark, monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    pick = Random(2)
    vector = lambda: [pick.choice([-0.5, -0.003, 0.0, 0.25, pick.uniform(-1, 1)]) for _ in range(12)]
    rows = [(i, vector(), pick.choice([None, 1, 2]), "clash", 0) for i in range(150)]
    rows += [(i + 200, rows[7][1], 1, None, None) for i in range(30)]  # copies
    rows += [(-1, None, 1, "", 0), (-2, [0.0] * 11 + [None], 1, "", 0), (-3, [math.nan] * 12, 1, "", 0), (-4, [math.inf] * 12, 2, "", 0), (-5, [], 1, "", 0)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=4, entries=9)
    wanted, digest = plainly(rows, 4, 9, 2)
    assert {r.vec_id: (r.code, r.error, r.group_error) for r in coded.collect()} == wanted
    assert codebooks_digest(books) == digest


def test_few_odd_and_no_vectors(spark):
    rows = [(None, [1.0] * 4, None, "", 0), (5, [0.5] * 4, None, "", 0), (5, [0.5] * 4, 1, "", 0), (9, [0.5] * 8, 1, "", 0)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.shape == (2, 3, 2) and sorted(r.code for r in coded.collect()) == ["0000", "0000", "0202"]
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and codebooks_digest(books) == hashlib.sha256(b"").hexdigest()
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame(rows[:3], SCHEMA), parts=3)
