"""Latest versions by trip id, days missing from the trip table, and choices of key fields."""

from __future__ import annotations

import datetime as dt

from fleetflow.operators import quality, staging
from fleetflow.schemas import KEY_FIELDS
from tests.rows import golden, raw_rows, trip

CLOCK = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def line(day, part, number, trip_id, fare="5", taxi="A"):
    """One made-up line; only the given fields differ between lines."""
    return trip(day, part, number, "2024-01-06T10:00:00", None, taxi, "1", "2", "3", fare, "1", "300", "Cash", trip_id=trip_id)


def test_gaps_need_a_backfill_only_outside_recent_days(spark):
    staged = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d2", "c"), ("d3", "a")], "dt string, business_key string")
    trips = spark.createDataFrame([("a",), ("a",), ("A",)], "business_key string")
    got = {tuple(r) for r in quality.load_gaps(staged, trips, ["d2"]).collect()}
    assert got == {("d1", 2, 1, 1, True), ("d2", 1, 0, 1, False), ("d3", 1, 1, 0, False)}


def test_key_choices_merge_and_split(spark):
    lines = raw_rows(spark, [
        line("2024-01-06", "p", 1, "x", fare="5"), line("2024-01-06", "p", 2, "x", fare="6"),
        line("2024-01-06", "p", 3, "y", fare="5"), line("2024-01-06", "p", 4, "z", taxi="B"), line("2024-01-07", "p", 5, "x"),
    ])
    choices = {"all": KEY_FIELDS, "no_fare": [f for f in KEY_FIELDS if f != "fare"], "trip_id": ["trip_id"]}
    got = {tuple(r) for r in quality.key_audit(quality.key_choices(lines, choices)).collect()}
    assert got == {
        ("2024-01-06", "all", 4, 3, 1, 1), ("2024-01-06", "no_fare", 4, 2, 1, 0), ("2024-01-06", "trip_id", 4, 3, 0, 0),
        ("2024-01-07", "all", 1, 1, 0, 0), ("2024-01-07", "no_fare", 1, 1, 0, 0), ("2024-01-07", "trip_id", 1, 1, 0, 0),
    }
    keyed = staging.add_keys(golden(spark), {"business_key": KEY_FIELDS})
    assert keyed.select("business_key").distinct().count() == 4
