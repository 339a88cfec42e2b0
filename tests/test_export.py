"""Marts rebuilt, written and exported as CSV folders, then read back."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from fleetflow.plans.marts import build_marts, export_marts, exported_rows
from fleetflow.schemas import MART_NAMES

D6 = dt.date(2024, 1, 6)


def trips(spark):
    # Made-up payment labels with a comma, quotes, outer spaces and a NULL.
    rows = [(D6, 10, 5.0, 1.0, 600.0, "T1", "8", 'Card, "Gold"'), (D6, 11, 2.0, None, 60.0, "T2", None, "  Cash "),
            (D6, 11, 1.0, 0.0, None, None, "8", None), (None, None, 9.0, 9.0, 9.0, "T3", "9", "Cash")]
    schema = ("trip_date date, trip_hour int, fare double, tips double, trip_seconds double, taxi_id string, "
              "pickup_community_area string, payment_type string")
    return spark.createDataFrame(rows, schema)


def test_build_and_export_round_trip(spark, tmp_root):
    result = build_marts(trips(spark), tmp_root + "/marts")
    assert list(result.row_counts) == list(MART_NAMES)
    assert result.row_counts["daily_kpis"] == 1 and result.row_counts["payment_mix_daily"] == 3
    exported = export_marts(result, tmp_root + "/exports")
    assert exported == result.row_counts
    assert exported_rows(spark, tmp_root + "/exports") == result.row_counts

    lines = []
    for path in sorted(glob.glob(tmp_root + "/exports/payment_mix_daily/*.csv")):
        with open(path, newline="") as handle:
            lines += list(csv.reader(handle))
    header = [r for r in lines if r[0] == "trip_date"]
    body = sorted(r for r in lines if r[0] != "trip_date")
    assert header and header[0] == ["trip_date", "payment_type", "total_trips", "total_revenue"]
    assert body == [["2024-01-06", "  Cash ", "1", "2.0"], ["2024-01-06", 'Card, "Gold"', "1", "6.0"],
                    ["2024-01-06", "unknown", "1", "1.0"]]


def test_null_is_an_empty_field(spark, tmp_root):
    schema = ("trip_date date, trip_hour int, fare double, tips double, trip_seconds double, taxi_id string, "
              "pickup_community_area string, payment_type string")
    # A made-up free trip: no seconds and no revenue, so the ratios are NULL.
    free = spark.createDataFrame([(D6, 12, 0.0, 0.0, 0.0, "T4", "7", "Cash")], schema)
    export_marts(build_marts(free, tmp_root + "/marts"), tmp_root + "/exports")
    rows = []
    for path in glob.glob(tmp_root + "/exports/hourly_kpis/*.csv"):
        with open(path, newline="") as handle:
            rows += [r for r in csv.reader(handle) if r[0] != "trip_date"]
    assert len(rows) == 1
    # revenue_per_active_hour and tips_ratio are NULL, written as empty fields.
    assert rows[0][6] == "" and rows[0][9] == ""
    assert rows[0][:3] == ["2024-01-06", "12", "1"]
