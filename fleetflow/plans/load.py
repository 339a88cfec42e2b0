"""The load run: conform staged trips and upsert them into the trip table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetflow.operators import load
from fleetflow.sources import trip_table


@dataclass
class LoadResult:
    table: DataFrame  # the whole trip table after the upsert
    audit: DataFrame  # one row: partitions, attempted, inserted, updated
    dates: list[_dt.date | None]  # the trip dates that the load replaced


def run_load(
    staged: DataFrame,
    table_path: str,
    loaded_at: _dt.datetime,
    work_dir: str,
    initial: DataFrame | None = None,
    change_log: str | None = None,
) -> LoadResult:
    """Upsert staged rows into the trip table at ``table_path``.

    Creates the table when absent (from ``initial`` if given), brings the
    batch to the table schema, rewrites only the affected trip dates, and
    reports counts.  ``work_dir`` is a fresh folder for this run's
    intermediate tables.  ``change_log``, if given, gets a row for every trip written.
    """
    spark = staged.sparkSession
    trip_table.create_trip_table(spark, table_path, initial)
    # The conformed batch is written once; the date list, the rewrite and the
    # audit all read it back instead of recomputing staging.
    load.conform(staged, keep=("dt",)).write.mode("overwrite").parquet(work_dir + "/batch")
    batch = spark.read.parquet(work_dir + "/batch")
    done = trip_table.upsert(spark, table_path, batch, loaded_at, work_dir + "/new-rows", change_log=change_log)
    return LoadResult(table=done.table, audit=load.load_audit(batch, 0, done.growth), dates=done.dates)
