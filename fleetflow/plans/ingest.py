"""The ingest run: fetch pages from the cursor, append them to the raw layer, save the cursor.

The cursor is saved only after the raw write has committed, so a run that
stops in between is simply repeated: the rerun fetches the same rows again
into later files, and staging keeps the first copy.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetflow import settings
from fleetflow.operators import incremental
from fleetflow.schemas import FEED_FIELDS, STATE_SCHEMA
from fleetflow.session import run_dir
from fleetflow.sources import api_pages, raw_layer
from fleetflow.sources.layers import write_table
from fleetflow.sources.dated_table import path_exists


@dataclass
class IngestResult:
    bound: _dt.datetime  # inclusive lower bound of the starts fetched
    lines: DataFrame  # the lines this run appended (dt and the feed fields)
    state: DataFrame  # the cursor record of this run (saved or not)


def state_record(spark: SparkSession, values: tuple) -> DataFrame:
    """A one-row cursor record (last_watermark, last_run_utc, rows_downloaded)."""
    return spark.createDataFrame([values], STATE_SCHEMA)


def saved_states(spark: SparkSession, state_root: str) -> DataFrame:
    """The cursor records that runs have saved at ``state_root`` (empty if none)."""
    if not path_exists(spark, state_root):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(state_root)


def run_ingest(
    responses: DataFrame,
    state_log: DataFrame | None,
    raw_root: str,
    state_root: str,
    clock: _dt.datetime,
    earlier_raw: DataFrame | None = None,
    save_state: bool = True,
    lookback_hours: float = settings.LOOKBACK_HOURS,
    first_run_days: float = settings.FIRST_RUN_DAYS,
    before: _dt.datetime | None = None,
) -> IngestResult:
    """Fetch the pages' rows from the cursor and append them to the raw layer.

    ``responses`` are the API responses of the pull (see ``sources.api_pages``
    or the live ``api_paged_scan``); ``state_log`` cursor records kept elsewhere.  The
    run resumes from the latest of these and the records that earlier runs saved at
    ``state_root``; with none, it is a first run.  Trips that start at ``before`` or
    later are left to a later run; ``earlier_raw`` raw lines kept elsewhere whose file
    names the new files must follow.  Objects are kept whole.  The new files (one per page and
    day) are entered in the layer's manifest before they are written, so a rerun after a stop
    anywhere writes later files; the row count and newest start are observed while writing.
    """
    spark = responses.sparkSession
    if lost := api_pages.lost_pages(responses):
        raise ValueError(f"no attempt delivered the pages at offsets {lost}; the cursor stays")
    saved = saved_states(spark, state_root)
    state = incremental.current_state(saved if state_log is None else saved.unionByName(state_log.select(saved.columns)))
    bound = incremental.start_bound(state, clock, lookback_hours, first_run_days)
    rows = incremental.fetched_rows(api_pages.page_rows(api_pages.delivered_pages(responses)), bound)
    if before is not None:
        rows = rows.where(F.col("start_utc") < F.lit(before))
    # Parse the page bodies once: naming the files and writing the lines both read this
    # copy, and a missing start fails the run here, before the raw layer is touched.
    work = run_dir(spark, "ingest-work")
    rows = write_table(rows.select("page_offset", "page_pos", "object", "start_utc", "dt"), f"{work}/rows")

    first = raw_layer.next_number(spark, raw_root, earlier_raw)
    files = raw_layer.reserve_files(rows, raw_root, first, f"{work}/files")
    metrics: dict = {}
    if files is not None:
        seen = Observation("ingest")
        lines = raw_layer.assign_arrival(rows, files)
        observed = lines.observe(seen, F.max("start_utc").alias("max_start"), F.count(F.lit(1)).alias("rows"))
        raw_layer.append_lines(observed, raw_root)
        metrics = seen.get

    values = incremental.next_state_values(metrics.get("max_start"), metrics.get("rows", 0), state, bound, clock)
    record = state_record(spark, values)
    if save_state:
        record.write.mode("append").parquet(state_root)
    appended = raw_layer.read_files(spark, raw_root, files)
    return IngestResult(bound=bound, lines=appended.select("dt", *[c for c in FEED_FIELDS]), state=record)
