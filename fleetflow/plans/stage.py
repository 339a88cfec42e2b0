"""The staging run: pick days, stage them, publish them, report counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow import settings
from fleetflow.operators import staging
from fleetflow.session import run_dir
from fleetflow.sources.layers import write_staging


@dataclass
class StageResult:
    staged: DataFrame  # the staged rows as written
    audit: DataFrame  # per-day counts plus a total row


def stage_audit(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Files, rows in, rows out and duplicates removed per staged day, plus a total (dt NULL).

    ``lines`` are the raw lines of the staged days, ``staged`` their staged
    rows.  Both sides aggregate to one row per day before they are joined.
    """
    raw_side = lines.groupBy("dt").agg(
        F.count_distinct("part_file").alias("files"), F.count(F.lit(1)).alias("rows_in")
    )
    out_side = staged.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_out"))
    per_day = raw_side.join(out_side, "dt", "left").select(
        "dt",
        F.col("files").cast("bigint"),
        F.col("rows_in").cast("bigint"),
        F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out"),
    ).withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
    total = per_day.agg(
        F.lit(None).cast("string").alias("dt"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("files", "rows_in", "rows_out", "duplicates_removed")],
    )
    return per_day.unionByName(total)


def run_stage(
    raw: DataFrame,
    staging_root: str,
    max_days: int | None = settings.DAYS_TO_STAGE,
    quantile: float = settings.OUTLIER_QUANTILE,
    candidate_days: list[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> StageResult:
    """Stage the latest ``max_days`` valid days of ``raw`` (all when None) into ``staging_root``.

    Only the staged days are replaced; other days in the staging layer stay.
    Intermediate rows go to a fresh folder under the session's shared folder.
    ``candidate_days`` (the raw layer's day directories) spare reading raw
    data to choose the days; ``extra_columns`` of ``raw`` are staged as received.
    """
    lines = staging.select_days(raw, max_days, candidate_days)
    work = run_dir(raw.sparkSession, "stage-work")
    staged = write_staging(staging.stage_lines(lines, quantile, work_dir=work, extra_columns=extra_columns), staging_root, dealt=True)
    days = lines.select("dt").distinct()
    written = staged.join(F.broadcast(days), "dt", "left_semi")
    return StageResult(staged=written, audit=stage_audit(lines, written))
