"""Streams over raw files arriving in waves equal the batch jobs over all files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetflow.operators import marts, staging
from fleetflow.schemas import FEED_FIELDS
from fleetflow.streaming import daily_kpis
from tests.rows import golden, raw_rows, trip

CLOCK = dt.datetime(2024, 4, 30, 7, tzinfo=dt.timezone.utc)


def made_up_feed(spark):
    """The golden rows plus a later file re-delivering a trip with a changed tip, and a junk directory."""
    extra = raw_rows(spark, [
        trip("2024-01-06", "part-00004.jsonl.gz", 1, "2024-01-06T10:00:00.000", "2024-01-06T10:30:00.000", "B",
             "76", "8", "10", "30", "9.99", "1800", "Cash"),
        trip("2024-01-09", "part-00004.jsonl.gz", 2, "2024-01-09T08:00:00", None, "D", "5", "6", "3", "12", "1", "300", "Cash"),
        trip("junk", "part-00004.jsonl.gz", 3, "2024-01-09T08:00:00", None, "E", "5", "6", "3", "12", "1", "300", "Cash"),
    ])
    return golden(spark).unionByName(extra)


def land(feed, landing, files):
    (feed.where(F.col("part_file").isin(files)).select("dt", "part_file", "line_no", *FEED_FIELDS)
     .write.mode("append").partitionBy("dt").json(landing))


def test_kpis_tell_tiny_distances_apart_and_recover_from_a_stop(spark, tmp_root):
    start = ("2024-01-06T10:00:00", None, "A", "5", "6")
    feed = raw_rows(spark, [trip("2024-01-06", "part-00001.jsonl.gz", i, *start, miles, "12", "1", "300", "Cash")
                            for i, miles in enumerate(("0.0004", "0.0007"))])
    copies, kpis = tmp_root + "/firsts", tmp_root + "/kpis"
    daily_kpis.kpi_handler(copies, tmp_root + "/lost")(feed, 0)  # a run that stopped before it wrote these KPIs
    daily_kpis.kpi_handler(copies, kpis)(feed, 0)
    assert [r.total_trips for r in daily_kpis.read_kpis(spark, kpis).collect()] == [2]


def test_kpis_read_a_batch_twice_at_most(spark, tmp_root):
    rows = raw_rows(spark, [trip("2024-01-06", "part-00001.jsonl.gz", i, "2024-01-06T10:00:00", None, "A", "5", "6", str(i), "12", "1", "300", "Cash")
                            for i in range(5)])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    handle = daily_kpis.kpi_handler(tmp_root + "/firsts", tmp_root + "/kpis")
    handle(rows, 0)
    handle(spark.createDataFrame(rows.rdd.map(counted), rows.schema), 1)
    assert read.value <= 2 * 5  # once for its days, once for its trips
    assert [r.total_trips for r in daily_kpis.read_kpis(spark, tmp_root + "/kpis").collect()] == [5]
