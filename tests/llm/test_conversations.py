"""Conversation repair against a search through all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import re
from heapq import heappop, heappush
from random import Random

import pytest

from fleetflow.llm.conversations import cheapest_edits, plan_repairs, repaired_digests, repaired_turns

SPACE = re.compile(r"[\x20\x09-\x0D]")


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """First finished repair by cost, then edits; turns are (role initial, fault)."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(roles)
        if not re.fullmatch("s?(ua)*u?", roles) or len(edits) > len(turns) + 4:
            continue
        for role in "ua":
            heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                heappush(heap, (cost, edits + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heappush(heap, (cost + 1, edits + "R", at + 1, roles + role))


def by_hand(turns: list[tuple]) -> dict:
    """What the operator returns for one conversation's turns, already in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        body = SPACE.sub("", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    cost, edits, roles = search(list(zip(initials, faults)))
    numbers = [t for t, _, _ in turns if t is not None]
    rest, out = list(turns), []
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else rest.pop(0)
        if edit != "D":
            name = {"u": "user", "a": "assistant"}.get(roles[len(out)])
            out.append(f"{role if edit == 'K' else name}:{text}")
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "repaired": out,
    }


def test_repairs_equal_a_search_through_all_edits(spark):
    pick = Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t", "", "end. \n", "x"]
    chats = {
        key: [(None if pick.random() < 0.1 and not at else 2 * at + pick.randrange(2), pick.choice(["user", "assistant", "system", "tool", "", "user", "assistant"]),
               pick.choice(texts) + (str(at) + "." if pick.random() < 0.6 else "")) for at in range(pick.randrange(1, 7))]
        for key in range(60)
    }
    chats[None] = [(1, "user", "Hi."), (2, "assistant", "Hello."), (9, "user", "Bye")]
    rows = [(key, *turn, 0, "clash") for key, turns in chats.items() for turn in turns]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int, audit string").repartition(3)
    repairs = plan_repairs(frame).cache()
    found = {r.conv_id: r.asDict() for r in repairs.collect()}
    lines = {key: [] for key in chats}
    for row in sorted(repaired_turns(frame, repairs).collect(), key=lambda r: r.place):
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(frame, repairs).collect()}
    assert set(found) == set(digests) == set(chats)
    for key, turns in chats.items():
        wanted = by_hand(turns)
        assert lines[key] == wanted["repaired"]
        assert digests[key] == hashlib.sha256("\n".join(wanted.pop("repaired")).encode()).hexdigest()
        assert {c: found[key][c] for c in wanted} == wanted


def test_nulls_copies_and_no_turns(spark):
    schema = "conv_id string, turn long, role string, text string"
    rows = [("a", 1, None, "Hi."), ("a", None, "user", None), ("a", 2, "assistant", "Yes."), ("a", 2, "assistant", "Yes.")]
    (row,) = plan_repairs(spark.createDataFrame(rows, schema)).collect()
    assert (row.gaps, row.blank, row.duplicate, row.illegal, row.cost, row.audit) == (0, 1, 1, 3, 5, "DRKD")
    assert plan_repairs(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 1000, 4097])
def test_long_runs_cost_what_single_turns_cost(length):
    cost, edits = cheapest_edits(bytes([6] * length))  # sound turns of the user
    assert edits.count("R") == cost - 2 * edits.count("D") and len(edits) == length
    assert cost == length // 2 + 2 * (length % 2)
