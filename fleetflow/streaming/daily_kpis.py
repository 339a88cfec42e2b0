"""Daily fleet KPIs maintained from the raw stream.

Each batch adds the first copies it brings (per day and key, typed as in
staging) to a first-copy table, then recomputes the KPIs of the batch's trip
dates from that table, so a batch replayed after a stop brings them up to date, and replaces just those dates in the KPI
table.  Later copies never change a day; a day is final when the stream ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import marts
from fleetflow.operators.partitioning import spread
from fleetflow.operators.staging import add_calendar, type_trips, valid_days
from fleetflow.sources.dated_table import path_exists
from fleetflow.streaming.stage_dedupe import batch_days, new_first_copies

KPI_INPUT_COLUMNS = ("dt", "business_key", "part_file", "line_no", "trip_date", "fare", "tips", "trip_seconds")


def kpi_handler(copies_root: str, kpi_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler updating the first-copy table and the touched KPI days."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = valid_days(batch)
        days = batch_days(lines)
        new = new_first_copies(add_calendar(type_trips(spread(lines))), copies_root, days, KPI_INPUT_COLUMNS)
        new.write.mode("append").partitionBy("dt").parquet(copies_root)
        if not path_exists(spark, copies_root):
            return
        # Each line has a first copy in the table by now, with the same start, so the lines are not parsed again.
        copies = spark.read.parquet(copies_root)
        dated = copies.where(F.col("dt").isin(days) & F.col("trip_date").isNotNull())
        dates = [r["trip_date"] for r in dated.select("trip_date").distinct().collect()]
        if not dates:
            return
        copies = copies.where(F.col("trip_date").isin(dates))
        (
            marts.daily_kpis(copies)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trip_date")
            .parquet(kpi_root)
        )

    return handle


def read_kpis(spark: SparkSession, kpi_root: str) -> DataFrame:
    """The maintained daily KPIs, in the column order of the daily mart."""
    df = spark.read.parquet(kpi_root)
    cols = ["trip_date", "total_trips", "total_revenue", "total_trip_seconds", "total_trip_hours",
            "revenue_per_active_hour", "avg_revenue_per_trip", "avg_trip_minutes", "tips_ratio"]
    return df.select(*cols)
