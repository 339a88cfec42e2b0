"""Conforming staged trips and upserting them into the trip table."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from fleetflow.operators import staging
from fleetflow.plans.load import run_load
from fleetflow.plans.stage import run_stage
from tests.rows import golden, raw_rows, trip

CLOCK = dt.datetime(2024, 4, 30, 7, 0, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 5, 1, 7, 0, tzinfo=dt.timezone.utc)


def staged_golden(spark, root=None):
    if root is None:
        return staging.stage_raw(golden(spark), max_days=None)
    return run_stage(golden(spark), root + "/staging", max_days=None).staged


def test_upsert_overwrites_with_nulls_and_inserts(spark, tmp_root):
    path = tmp_root + "/trips"
    first = run_load(staged_golden(spark, tmp_root), path, CLOCK, tmp_root + "/w1")
    assert first.table.count() == 4
    assert first.audit.first().asDict() == {"partitions": 2, "attempted": 4, "inserted": 4, "updated": 0}
    # A later delivery of row 2 without its tip (and a changed company) replaces the stored row.
    again = raw_rows(spark, [
        trip("2024-01-06", "part-00009.jsonl.gz", 1, "2024-01-06T10:00:00.000", "2024-01-06T10:30:00.000", "B",
             "76", "8", "10", "30", None, "1800", "Cash", company="Other Co"),
        trip("2024-01-09", "part-00009.jsonl.gz", 2, "2024-01-09T09:00:00", None, "C", "3", "4", "1", "5", "1", "60", "Cash"),
    ])
    second = run_load(run_stage(again, tmp_root + "/staging2", None).staged, path, LATER, tmp_root + "/w2")
    table = {r.trip_id: r for r in second.table.collect()}
    assert len(table) == 5
    replaced = table["tpart-00009.jsonl.gz-1"]
    assert replaced.company == "Other Co" and replaced.tips is None
    assert replaced.loaded_at.astimezone(dt.timezone.utc) == LATER
    kept = table["tpart-00001.jsonl.gz-1"]
    assert kept.loaded_at.astimezone(dt.timezone.utc) == CLOCK
    assert second.audit.first().asDict() == {"partitions": 2, "attempted": 2, "inserted": 1, "updated": 1}
