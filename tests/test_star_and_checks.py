"""The star schema and the quality gate on made-up trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetflow.operators import checks
from fleetflow.plans.quality_gate import QualityError, run_quality_gate
from fleetflow.plans.star_schema import build_star_schema, labelled_facts
from fleetflow.schemas import TRIP_TABLE_SCHEMA

START = dt.datetime(2024, 1, 6, 10, 15)  # a Saturday
GOOD = {"business_key": "0a" * 32, "trip_start_timestamp": START, "trip_date": START.date(), "trip_hour": 10, "weekday": 5, "is_weekend": True,
        "loaded_at": START}


def trips(spark, *changes):
    rows = [GOOD | change for change in changes]
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_TABLE_SCHEMA.fieldNames()) for r in rows], TRIP_TABLE_SCHEMA)


def test_each_check_finds_its_fault(spark, tmp_root):
    faults = [
        ({"business_key": "0A" * 32}, ["key_format"]), ({"business_key": "0a" * 32 + "\n"}, ["key_format"]),
        ({"trip_start_timestamp": None}, ["start_missing"]), ({"is_weekend": None}, ["calendar"]), ({"trip_hour": 11}, ["calendar"]),
        ({"trip_end_timestamp": START - dt.timedelta(seconds=1), "tips": -0.01}, ["end_before_start", "negative"]),
        ({"company": "x" * 129}, ["text_length"]), ({"company": "x" * 128, "taxi_id": "y" * 64, "fare": 0.0}, []), ({}, []),
        ({"trip_start_timestamp": None, "trip_date": None}, ["start_missing"]),
    ]
    table = trips(spark, *[change for change, _ in faults])
    wanted = sorted(name for _, names in faults for name in names)
    failed = run_quality_gate(table, tmp_root + "/failures")
    assert failed == {name: wanted.count(name) for name in checks.failed_checks()}
    assert sorted(r.check_name for r in spark.read.parquet(tmp_root + "/failures").collect()) == wanted
    report = {(r.trip_date, r.check_name): (r.rows_checked, r.rows_failed) for r in checks.failures_by_day(table).collect()}
    assert len(report) == 12 and report[None, "start_missing"] == (1, 1) and report[START.date(), "calendar"] == (9, 2)


def test_a_blocking_failure_is_stored_and_stops_the_run(spark, tmp_root):
    table = trips(spark, {}, {"fare": -1.0})
    run_quality_gate(table, tmp_root + "/first", ["calendar"])
    with pytest.raises(QualityError, match="negative"):
        run_quality_gate(table, tmp_root + "/second", ["negative"])
    assert spark.read.parquet(tmp_root + "/second").count() == 1
    with pytest.raises(ValueError, match="no such"):
        run_quality_gate(table, tmp_root + "/third", ["negativ"])
    assert not os.path.exists(tmp_root + "/third")


def test_keys_follow_labels_and_stay_the_same(spark, tmp_root):
    rows = [{"business_key": str(i), "taxi_id": taxi, "pickup_community_area": up, "dropoff_community_area": down, "tips": float(i)}
            for i, (taxi, up, down) in enumerate([("A", "8", "8.0"), ("a", "8.0", None), (" A", "", "8"), (None, "unknown", "7"), ("", None, None)])]
    star = build_star_schema(trips(spark, *rows), tmp_root + "/star", tmp_root + "/w1")
    first = {r.business_key: r for r in labelled_facts(star).collect()}
    assert len(first) == star.facts.count() == 5 and star.dimensions["date"].count() == 1
    pairs = {(r.taxi_key, r.taxi_id) for r in first.values()}
    assert len(pairs) == len({k for k, _ in pairs}) == len({n for _, n in pairs}) == 4
    areas = {p for r in first.values() for p in ((r.pickup_area_key, r.pickup_community_area), (r.dropoff_area_key, r.dropoff_community_area))}
    assert sorted(n for _, n in areas) == ["7", "8", "8.0", "unknown"] and len({k for k, _ in areas}) == 4
    # Another build on the same dictionaries: old labels keep their keys, new ones get keys of their own.
    again = build_star_schema(trips(spark, *rows, {"business_key": "new", "taxi_id": "0"}), tmp_root + "/star", tmp_root + "/w2")
    second = {r.business_key: r for r in labelled_facts(again).collect()}
    new = second.pop("new")
    assert second == first and new.taxi_key not in {k for k, _ in pairs}
    fresh = build_star_schema(trips(spark, *rows), tmp_root + "/other", tmp_root + "/w3")
    assert {r.business_key: r for r in labelled_facts(fresh).collect()} == first
