"""The ingest cursor: where a run starts reading, and what it saves when done.

The cursor is a batch watermark, not a streaming one: a run with a saved
cursor re-reads ``LOOKBACK_HOURS`` before the newest start it saw last time
(late rows inside that window are picked up again and removed later by the
first-copy rule of staging), and a first run reads ``FIRST_RUN_DAYS`` back
from the run clock.  The bound is inclusive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetflow import settings
from fleetflow.functions.parsing import iso_timestamp


def current_state(state_log: DataFrame) -> Row | None:
    """The saved cursor: the record with the latest ``last_run_utc`` (None if none).

    The log holds one small record per run, so one row reaches the driver.
    """
    rows = (
        state_log.orderBy(F.col("last_run_utc").desc_nulls_last())
        .select("last_watermark", "last_run_utc", "rows_downloaded")
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def _utc(value: _dt.datetime | None) -> _dt.datetime | None:
    if value is None:
        return None
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def start_bound(
    state: Row | None,
    clock: _dt.datetime,
    lookback_hours: float = settings.LOOKBACK_HOURS,
    first_run_days: float = settings.FIRST_RUN_DAYS,
) -> _dt.datetime:
    """Lower bound (inclusive, whole seconds, UTC) of the starts a run fetches."""
    watermark = _utc(state["last_watermark"]) if state is not None else None
    if watermark is not None:
        bound = watermark - _dt.timedelta(hours=lookback_hours)
    else:
        bound = _utc(clock) - _dt.timedelta(days=first_run_days)
    return bound.replace(microsecond=0)


def fetched_rows(rows: DataFrame, bound: _dt.datetime) -> DataFrame:
    """Feed rows at or after ``bound``, with ``start_utc`` and their day ``dt``.

    A missing or unparseable start fails the run: such a row cannot be placed
    under a day.
    """
    parsed = iso_timestamp("trip_start_timestamp")
    start = F.when(parsed.isNull(), F.raise_error(F.concat(
        F.lit("missing or unparseable trip_start_timestamp: "), F.coalesce(F.col("trip_start_timestamp"), F.lit("NULL"))
    ))).otherwise(parsed)
    with_start = rows.withColumn("start_utc", start)
    return with_start.where(F.col("start_utc") >= F.lit(bound)).withColumn(
        "dt", F.date_format("start_utc", "yyyy-MM-dd")
    )


def next_state_values(
    max_start: _dt.datetime | None,
    rows: int,
    state: Row | None,
    bound: _dt.datetime,
    clock: _dt.datetime,
) -> tuple[_dt.datetime, _dt.datetime, int]:
    """The record a run saves: (last_watermark, last_run_utc, rows_downloaded).

    The watermark is the newest start fetched, cut to seconds; with nothing
    fetched, the previous watermark; with no previous one, the bound.
    """
    if max_start is not None:
        watermark = _utc(max_start).replace(microsecond=0)
    elif state is not None and state["last_watermark"] is not None:
        watermark = _utc(state["last_watermark"])
    else:
        watermark = bound
    return watermark, _utc(clock), int(rows)
