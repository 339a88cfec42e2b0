"""Jobs whose result is open in places, checked against brute force on the test tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from fleetflow.operators import staging
from fleetflow.plans import jobs, reference_sql
from fleetflow.sources.tables import read_table
from tests import compare


def test_approx_thresholds_within_rank_error(spark, data_dir):
    folder = data_dir + "/sf0.01"
    approx = {(r.dt, r.measure): r for r in jobs.approx_outlier_flags(spark, folder).collect()}
    exact = {(r.dt, r.measure): r for r in jobs.outlier_thresholds_daily(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    staged = jobs.stage_backfill_all_days(spark, folder)
    values = defaultdict(list)
    for r in staged.select("dt", "trip_miles", "fare", "trip_seconds").collect():
        for m in ("trip_miles", "fare", "trip_seconds"):
            if r[m] is not None:
                values[(r.dt, m)].append(r[m])
    for key, a in approx.items():
        vs = sorted(values[key])
        n = len(vs)
        assert a.values_count == exact[key].values_count == n
        if n == 0:
            continue
        target = 0.999 * (n - 1)
        below = sum(v < a.threshold for v in vs)
        at_most = sum(v <= a.threshold for v in vs)
        assert below - 1 <= target + 0.001 * n and at_most - 1 >= target - 0.001 * n - 1
        assert abs(a.flagged - exact[key].flagged) <= 0.001 * n + 1


def test_active_taxis_within_five_percent(spark, data_dir):
    folder = data_dir + "/sf0.01"
    got = {r.trip_date: r for r in jobs.approx_active_taxis_daily(spark, folder).collect()}
    con = compare.duck(folder)
    want = {r[0]: r for r in con.execute(reference_sql.EXACT_ACTIVE_TAXIS_DAILY).fetchall()}
    assert got.keys() == want.keys()
    for day, r in got.items():
        assert r.trips == want[day][2]
        assert abs(r.active_taxis - want[day][1]) <= 0.05 * want[day][1]


def test_leaderboard_revenue_per_rank(spark, data_dir):
    folder = data_dir + "/sf0.01"
    board = jobs.top_taxis_daily(spark, folder).collect()
    con = compare.duck(folder)
    by_day = defaultdict(list)
    for d, rev in con.execute(f"SELECT trip_date, total_revenue FROM ({reference_sql.TAXI_DAILY_KPIS})").fetchall():
        by_day[d].append(rev)
    expected = {(d, i + 1): v for d, revs in by_day.items() for i, v in enumerate(sorted(revs, reverse=True)[:10])}
    got = {(r.trip_date, r["rank"]): r.total_revenue for r in board}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in got)


def test_api_scan_replays_the_delivered_pages(spark, data_dir):
    folder = data_dir + "/sf0.01"
    got = sorted((r.page_offset, r.page_pos, r.trip_id) for r in jobs.api_paged_scan(spark, folder).collect())
    pages = read_table(spark, folder, "api_pages").collect()
    last_ok = {}
    for r in sorted(pages, key=lambda r: r.attempt):
        if r.http_status == 200:
            last_ok[r.page_offset] = r.body
    want = sorted((off, i, obj.get("trip_id")) for off, body in last_ok.items() for i, obj in enumerate(json.loads(body)))
    assert got == want
