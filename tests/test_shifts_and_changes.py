"""Taxi shifts, and the log of what a load changed, on small made-up trips."""

from __future__ import annotations

import datetime as dt
from random import Random
from fleetflow.operators.marts import taxi_shifts
from fleetflow.schemas import TRIP_COLUMNS, TRIP_TABLE_SCHEMA

NOON = dt.datetime(2024, 3, 1, 12)
CLOCK = dt.datetime(2024, 3, 3, 7, tzinfo=dt.timezone.utc)


def trips(spark, rows: list[dict]):
    """Trip-table rows from dicts; absent fields are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows], TRIP_TABLE_SCHEMA)


def ride(key, start, minutes=0, taxi="A", **more):
    end = None if minutes is None or start is None else start + dt.timedelta(minutes=minutes)
    day = start.date() if start else None
    return {"business_key": key, "trip_start_timestamp": start, "trip_end_timestamp": end, "trip_date": day, "taxi_id": taxi, "loaded_at": CLOCK, **more}


def linked_shifts(rows: list[dict], idle: dt.timedelta) -> set[tuple]:
    """Shifts found by comparing all pairs of a taxi's trips."""
    spans = [(r["taxi_id"], r["trip_start_timestamp"], max(r["trip_start_timestamp"], r["trip_end_timestamp"] or dt.datetime.min)) for r in rows
             if r["taxi_id"] and r["trip_start_timestamp"]]
    shift = list(range(len(spans)))
    for i, (taxi, start, end) in enumerate(spans):
        for j, (other, begun, ended) in enumerate(spans[:i]):
            if taxi == other and start <= ended + idle and begun <= end + idle and shift[i] != shift[j]:
                shift = [shift[i] if s == shift[j] else s for s in shift]
    members = [[s for s, k in zip(spans, shift) if k == n] for n in set(shift)]
    return {(m[0][0], min(s[1] for s in m), max(s[2] for s in m), len(m)) for m in members}


def test_shifts_equal_links_between_all_pairs(spark):
    random = Random(5)
    rows = [
        ride(str(n), NOON + dt.timedelta(minutes=random.randrange(14_000), microseconds=random.randrange(3)), random.choice([None, -30, 0, 20, 600]),
             random.choice(["A", "A", "A", "b", " A", "", None]))
        for n in range(150)
    ]
    rows += [ride("x", None), rows[0]]
    for idle in (1, 4, 7):
        got = taxi_shifts(trips(spark, rows).repartition(5), idle).collect()
        assert {(r.taxi_id, r.shift_start, r.shift_end, r.trips) for r in got} == linked_shifts(rows, dt.timedelta(hours=idle))
        assert len(got) == len({(r.taxi_id, r.shift_start) for r in got})


def test_shifts_end_just_after_the_idle_time_and_sum_their_trips(spark):
    late = NOON + dt.timedelta(hours=4, minutes=30)
    rows = [ride("1", NOON, 30, fare=10.0, tips=None, trip_seconds=1800.0), ride("2", late, 60, fare=None, tips=2.0, trip_seconds=3600.0)]
    (one,) = taxi_shifts(trips(spark, rows)).collect()
    assert (one.trips, one.total_revenue, one.shift_hours, one.driving_hours, one.revenue_per_shift_hour) == (2, 12.0, 5.5, 1.5, 12 / 5.5)
    rows[1] = ride("2", late + dt.timedelta(microseconds=1))
    first, second = sorted(taxi_shifts(trips(spark, rows)).collect(), key=lambda r: r.shift_start)
    assert (first.shift_hours, second.shift_hours, second.revenue_per_shift_hour) == (0.5, 0.0, None)
    assert taxi_shifts(trips(spark, [])).collect() == []
