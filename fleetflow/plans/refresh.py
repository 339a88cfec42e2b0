"""The whole refresh: ingest, stage, load, bring marts up to date, check, export.

Steps run in order and the first failure stops the run (an exception
propagates; later steps never start).  Each step publishes before the next
reads it, and the ingest cursor is saved only after the raw write, so a
rerun after any failure repeats work without changing the result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetflow import settings
from fleetflow.operators.staging import latest_day_names
from fleetflow.plans.ingest import IngestResult, run_ingest
from fleetflow.plans.load import LoadResult, run_load
from fleetflow.plans.marts import MartsResult, export_marts, refresh_marts
from fleetflow.plans.quality_gate import run_quality_gate
from fleetflow.plans.stage import StageResult, run_stage
from fleetflow.schemas import RAW_SCHEMA
from fleetflow.sources.raw_layer import list_days, other_members, read_raw_layer


@dataclass
class Layout:
    """Where a refresh keeps its layers (all under one shared root by default)."""

    raw: str
    state: str
    staging: str
    trips: str
    work: str
    marts: str
    exports: str
    failures: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        return cls(
            raw=f"{root}/raw",
            state=f"{root}/state",
            staging=f"{root}/staging",
            trips=f"{root}/trips",
            work=f"{root}/work",
            marts=f"{root}/marts",
            exports=f"{root}/exports",
            failures=f"{root}/failures",
        )


@dataclass
class RefreshResult:
    ingest: IngestResult
    stage: StageResult
    load: LoadResult
    marts: MartsResult
    exported: dict[str, int]


def raw_lines(layout: Layout, earlier_raw: DataFrame | None, spark, others: dict[str, str] | None = None) -> DataFrame:
    """All raw lines: those kept elsewhere (``earlier_raw``) plus the layer at ``layout.raw``, with its ``others`` members."""
    layer = read_raw_layer(spark, layout.raw, others)
    if earlier_raw is None:
        return layer
    return layer.unionByName(earlier_raw.select(*RAW_SCHEMA.fieldNames()), allowMissingColumns=True)


def candidate_days(layout: Layout, earlier_raw: DataFrame | None, spark) -> list[str]:
    """Day names of the raw layer's directories plus those of ``earlier_raw`` (one string per day)."""
    days = set(list_days(spark, layout.raw))
    if earlier_raw is not None:
        days |= {r["dt"] for r in earlier_raw.select("dt").distinct().collect() if r["dt"] is not None}
    return sorted(days)


def run_refresh(
    responses: DataFrame,
    state_log: DataFrame | None,
    layout: Layout,
    clock: _dt.datetime,
    earlier_raw: DataFrame | None = None,
    initial_trips: DataFrame | None = None,
    max_days: int | None = settings.DAYS_TO_STAGE,
    blocking_checks: Collection[str] = (),
) -> RefreshResult:
    """Run ingest, stage (latest ``max_days`` days), load, marts, quality checks and export in order.

    Members that the source has begun to send become columns of the staged days.  Trips
    that fail a quality check are listed in the layout's ``failures``; those of ``blocking_checks`` stop the run before the export.
    """
    spark = responses.sparkSession
    ingest = run_ingest(responses, state_log, layout.raw, layout.state, clock, earlier_raw)
    days = candidate_days(layout, earlier_raw, spark)
    others = other_members(spark, layout.raw, latest_day_names(None, max_days, days) if max_days is not None else None)
    stage = run_stage(
        raw_lines(layout, earlier_raw, spark, others),
        layout.staging,
        max_days,
        candidate_days=days,
        extra_columns=list(others.values()),
    )
    load = run_load(stage.staged, layout.trips, clock, layout.work, initial_trips)
    marts = refresh_marts(spark, layout.trips, layout.marts)
    run_quality_gate(load.table, layout.failures, blocking_checks)
    exported = export_marts(marts, layout.exports)
    return RefreshResult(ingest=ingest, stage=stage, load=load, marts=marts, exported=exported)
