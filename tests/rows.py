"""Building small made-up feed rows for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow.schemas import RAW_SCHEMA


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw lines from dicts; absent fields are NULL."""
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def trip(dt, part, line, start, end, taxi, pickup, dropoff, miles, fare, tips, seconds, payment, **extra):
    """One raw line, written like the feed writes it (all text)."""
    row = {
        "dt": dt,
        "part_file": part,
        "line_no": line,
        "trip_id": extra.get("trip_id", f"t{part}-{line}"),
        "trip_start_timestamp": start,
        "trip_end_timestamp": end,
        "taxi_id": taxi,
        "pickup_community_area": pickup,
        "dropoff_community_area": dropoff,
        "trip_miles": miles,
        "fare": fare,
        "tips": tips,
        "trip_seconds": seconds,
        "payment_type": payment,
        "company": extra.get("company", "Made-up Cab Co"),
        "trip_total": extra.get("trip_total"),
        "extras": extra.get("extras"),
        "tolls": extra.get("tolls"),
    }
    return row


def golden(spark: SparkSession) -> DataFrame:
    """Five made-up raw trips: row 4 repeats row 1 in a later file with another tip."""
    p1, p2, p3 = "part-00001.jsonl.gz", "part-00002.jsonl.gz", "part-00003.jsonl.gz"
    return raw_rows(
        spark,
        [
            trip("2024-01-06", p1, 1, "2024-01-06T23:45:00.000", "2024-01-07T00:00:00.000", "A", "8", "32", "2.50", "10.00", "2.00", "900", "Credit Card"),
            trip("2024-01-06", p1, 2, "2024-01-06T10:00:00.000", "2024-01-06T10:30:00.000", "B", "76", "8", "10", "30", None, "1800", "Cash"),
            trip("2024-01-06", p1, 3, "2024-01-06T10:15:00.000", "2024-01-06T10:15:00.000", None, None, None, "0", "abc", "1", "0", ""),
            trip("2024-01-06", p2, 1, "2024-01-06T23:45:00.000", "2024-01-07T00:00:00.000", " a ", "8", "32", "2.5", "10", "5.00", "900", "Credit Card"),
            trip("2024-01-08", p3, 1, "2024-01-08T00:00:00.000", "2024-01-08T00:00:00.000", "A", "8", "8", "0", "0", "0", "0", "No Charge"),
        ],
    )
