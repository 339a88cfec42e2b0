"""The quality step of a run: store failing trips and stop before the export if a blocking check fails."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetflow.operators import checks


class QualityError(ValueError):
    """Trips fail a check that blocks the run."""


def run_quality_gate(trips: DataFrame, failures_path: str, blocking: Collection[str] = ()) -> dict[str, int]:
    """Write every failing key with its check to ``failures_path``; returns the failures per check.

    They are counted while they are written, in the same pass over the trips.  Failures of a
    ``blocking`` check raise an error once they are stored.
    """
    names = list(checks.failed_checks())
    if unknown := set(blocking) - set(names):
        raise ValueError(f"no such checks: {sorted(unknown)}")
    seen = Observation("failures")
    counts = [F.count_if(F.col("check_name") == name).alias(name) for name in names]
    checks.failures(trips).observe(seen, *counts).write.mode("overwrite").parquet(failures_path)
    failed = {name: seen.get.get(name, 0) for name in names}
    if stopped := {name: failed[name] for name in names if name in blocking and failed[name]}:
        raise QualityError(f"trips fail blocking checks: {stopped}; see {failures_path}")
    return failed
