"""Staging: first copy per day, calendar columns, daily outlier flags, day selection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetflow.operators import staging
from fleetflow.plans.stage import run_stage
from fleetflow.schemas import STAGED_COLUMNS
from tests.rows import golden, raw_rows, trip


def test_golden_staging(spark):
    staged = staging.stage_raw(golden(spark), max_days=None)
    assert staged.columns == list(STAGED_COLUMNS)
    rows = {(r.dt, r.trip_id): r for r in staged.collect()}
    assert len(rows) == 4  # the repeat of row 1 is dropped
    first = rows[("2024-01-06", "tpart-00001.jsonl.gz-1")]
    assert first.tips == 2.0  # the first copy keeps its tip
    assert first.weekday == 5 and first.is_weekend and first.trip_hour == 23
    monday = rows[("2024-01-08", "tpart-00003.jsonl.gz-1")]
    assert monday.weekday == 0 and not monday.is_weekend
    flagged = {k[1] for k, r in rows.items() if r.outlier_fare or r.outlier_trip_miles or r.outlier_trip_seconds}
    assert flagged == {"tpart-00001.jsonl.gz-2"}
    row2 = rows[("2024-01-06", "tpart-00001.jsonl.gz-2")]
    assert row2.outlier_fare and row2.outlier_trip_miles and row2.outlier_trip_seconds


def test_golden_thresholds(spark):
    kept = staging.keep_first(staging.type_trips(golden(spark)), ["dt", "business_key"], ["part_file", "line_no"])
    th = {r.dt: r for r in staging.outlier_thresholds(kept).collect()}
    assert th["2024-01-06"].t_trip_miles == pytest.approx(9.985)
    assert th["2024-01-06"].t_fare == pytest.approx(29.98)
    assert th["2024-01-06"].t_trip_seconds == pytest.approx(1798.2)


@pytest.mark.parametrize(
    "values, flagged",
    [(["1", "2", "3", "100", None], 1), (["5", "5", "5"], 0), ([None, None], 0), (["7"], 0)],
)
def test_outlier_flag_edges(spark, values, flagged):
    rows = [
        trip("2024-01-06", "part-1", i + 1, f"2024-01-06T10:{i:02d}:00", None, f"T{i}", "1", "1", v, v, "0", v, "Cash")
        for i, v in enumerate(values)
    ]
    staged = staging.stage_raw(raw_rows(spark, rows), max_days=None)
    assert staged.where(F.col("outlier_fare")).count() == flagged
    assert staged.where(F.col("outlier_trip_miles")).count() == flagged


def test_latest_days_skip_junk_and_gaps(spark):
    days = ["2024-01-01", "2024-01-03", "2024-01-04", "2024-01-07", "2024-01-08", "2024-01-10",
            "2024-01-12", "2024-01-13", "2024-01-20", "junk", "2024-02-30"]
    rows = [trip(d, "part-1", i, "2024-01-01T00:00:00", None, "A", "1", "1", "1", "1", "0", "1", "Cash")
            for i, d in enumerate(days)]
    latest = staging.latest_days(raw_rows(spark, rows)).orderBy("recency_rank").collect()
    assert [r.dt for r in latest] == ["2024-01-20", "2024-01-13", "2024-01-12", "2024-01-10", "2024-01-08",
                                      "2024-01-07", "2024-01-04"]
    assert [r.recency_rank for r in latest] == list(range(1, 8))


def test_staging_survives_repartition(spark):
    raw = golden(spark)
    a = sorted(staging.stage_raw(raw, None).collect())
    b = sorted(staging.stage_raw(raw.repartition(5), None).collect())
    assert a == b


def test_run_stage_replaces_only_staged_days_and_audits(spark, tmp_root):
    raw = golden(spark)
    root = tmp_root + "/staging"
    first = run_stage(raw, root, max_days=None)
    assert first.staged.count() == 4
    audit = {r.dt: r for r in first.audit.collect()}
    again = run_stage(raw.where(F.col("dt") == "2024-01-08"), root, max_days=None)
    assert again.staged.count() == 1
    assert spark.read.parquet(root).count() == 4  # 2024-01-06 was left in place
    assert (audit["2024-01-06"].files, audit["2024-01-06"].rows_in, audit["2024-01-06"].rows_out) == (2, 4, 3)
    assert audit["2024-01-06"].duplicates_removed == 1
    assert audit[None].rows_in == 5 and audit[None].rows_out == 4


def test_staging_plan_has_no_python_and_prunes_days(spark, data_dir):
    from fleetflow.sources.tables import read_raw_table

    raw = read_raw_table(spark, data_dir + "/sf0.001")
    plan = staging.stage_raw(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    # The seven chosen days reach the scan as a pushed filter.
    days = staging.latest_day_names(raw)
    assert f"PushedFilters: [In(dt, [{','.join(days)}])" in plan


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.999, 1.0])
def test_quantiles_equal_percentile(spark, quantile):
    # Made-up measures: repeated values, NULLs, a day with one value, a day with none and a day of ties.
    rows = []
    for i in range(600):
        day = "2024-01-0" + str(1 + i % 3)
        v = None if i % 11 == 0 else str(round((i * 7919) % 1000 / 10.0, 1))
        rows.append(trip(day, "part-1", i, f"{day}T10:00:00", None, f"T{i}", "1", "1", v, v, "0", v, "Cash"))
    rows.append(trip("2024-01-05", "part-1", 900, "2024-01-05T10:00:00", None, "X", "1", "1", "4", "4", "0", "4", "Cash"))
    rows.append(trip("2024-01-06", "part-1", 901, "2024-01-06T10:00:00", None, "Y", "1", "1", None, None, "0", None, "Cash"))
    rows += [trip("2024-01-07", "part-1", i, "2024-01-07T10:00:00", None, f"T{i}", "1", "1", "2", "2", "0", "2", "Cash") for i in range(300)]
    kept = staging.type_trips(raw_rows(spark, rows))
    measures = ("trip_miles", "fare", "trip_seconds")
    got = {r.dt: r for r in staging.outlier_thresholds(kept, quantile=quantile).collect()}
    aggs = [a for m in measures for a in (F.count(m).alias(f"n_{m}"), F.percentile(m, quantile).alias(f"t_{m}"))]
    want = {r.dt: r for r in kept.groupBy("dt").agg(*aggs).collect()}
    assert got.keys() == want.keys()
    for day in want:
        for m in ("trip_miles", "fare", "trip_seconds"):
            assert got[day][f"n_{m}"] == want[day][f"n_{m}"]
            assert got[day][f"t_{m}"] == pytest.approx(want[day][f"t_{m}"])


def test_lines_are_dealt_out_before_they_are_sorted(spark):
    plan = staging.first_copies(golden(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
    assert plan.count("Exchange hashpartitioning") == 1 and "pickup_centroid_location" not in plan[: plan.index("Exchange hashpartitioning")]
