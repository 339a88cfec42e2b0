"""KPI marts over a small made-up trip table."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetflow.operators import marts, staging

D6, D8 = dt.date(2024, 1, 6), dt.date(2024, 1, 8)


def _trip_rows(spark, rows):
    schema = "trip_date date, trip_hour int, fare double, tips double, trip_seconds double, taxi_id string, " \
             "pickup_community_area string, payment_type string"
    return spark.createDataFrame(rows, schema)


def test_top_shares(spark):
    taxis = [(D6, 1, 1.0, 0.0, 60.0, f"T{i}", "1", "Cash") for i in range(12)]
    zones = [(D8, 1, v, 0.0, 60.0, "T", z, "Cash") for z, v in (("1", 5.0), ("2", 4.0), ("3", 3.0), ("4", -2.0))]
    trips = _trip_rows(spark, taxis + zones)
    ex = {r.trip_date: r for r in marts.executive_kpis(
        marts.daily_kpis(trips), marts.taxi_daily_kpis(trips), marts.zone_daily_kpis(trips)).collect()}
    assert ex[D6].revenue_share_top_10_taxis == pytest.approx(10 / 12)
    assert ex[D8].revenue_share_top_3_zones == pytest.approx(12 / 10)


def test_negative_seconds_divide_only_in_executive(spark):
    trips = _trip_rows(spark, [(D6, 1, 10.0, 0.0, -3600.0, "T", "1", "Cash")])
    daily = marts.daily_kpis(trips)
    assert daily.first().revenue_per_active_hour is None
    ex = marts.executive_kpis(daily, marts.taxi_daily_kpis(trips), marts.zone_daily_kpis(trips)).first()
    assert ex.revenue_per_active_hour == pytest.approx(-10.0)


def test_leaderboard_ranks_and_plan(spark):
    taxis = [(D6, 1, float(i), 0.0, 60.0, f"T{i}", "1", "Cash") for i in range(15)]
    board = marts.top_taxis_daily(marts.taxi_daily_kpis(_trip_rows(spark, taxis)))
    got = [(r["rank"], r.total_revenue) for r in board.orderBy("rank").collect()]
    assert got == [(i + 1, float(14 - i)) for i in range(10)]
    assert "WindowGroupLimit" in board._jdf.queryExecution().executedPlan().toString()


def test_active_taxis_estimate(spark):
    rows = [(D6, 1, 1.0, 0.0, 60.0, f"T{i % 300}", "1", "Cash") for i in range(3000)] + \
           [(D6, 1, 1.0, 0.0, 60.0, None, "1", "Cash"), (D6, 1, 1.0, 0.0, 60.0, "", "1", "Cash")]
    r = marts.active_taxis_daily(_trip_rows(spark, rows)).first()
    assert r.trips == 3002 and abs(r.active_taxis - 300) <= 15


def test_mart_scans_read_only_needed_columns(spark, data_dir):
    import re

    from fleetflow.sources.tables import read_table

    trips = read_table(spark, data_dir + "/sf0.001", "loaded_trips")
    for mart, wanted in [(marts.taxi_daily_kpis, {"trip_date", "fare", "tips", "trip_seconds", "taxi_id"}),
                         (marts.daily_kpis, {"trip_date", "fare", "tips", "trip_seconds"})]:
        plan = mart(trips)._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
        assert schemas, plan
        for schema in schemas:
            assert {field.split(":")[0] for field in schema.split(",")} == wanted
        assert "PythonEval" not in plan and "ArrowEvalPython" not in plan


def test_case_insensitive_payment_grouping_is_opt_in(spark):
    rows = [(D6, 1, 1.0, 0.0, 60.0, "T", "1", p) for p in ("Cash", "CASH", "Cash", "Mobile")]
    exact = {r.payment_type: r.total_trips for r in marts.payment_mix_daily(_trip_rows(spark, rows)).collect()}
    assert exact == {"Cash": 2, "CASH": 1, "Mobile": 1}
    folded = {r.payment_type: r.total_trips
              for r in marts.payment_mix_daily(_trip_rows(spark, rows), collation="UNICODE_CI_AI").collect()}
    assert folded == {"CASH": 3, "Mobile": 1}


def test_a_stray_huge_fare_stops_no_mart(spark):
    day = dt.date(2024, 1, 6)
    trips = spark.createDataFrame([(day, 1e21, 0.0, 60.0), (day, 5.0, 1.0, 60.0)], "trip_date date, fare double, tips double, trip_seconds double")
    row = marts.daily_kpis(trips).first()
    assert row.total_trips == 2 and row.total_revenue == 1e21 and row.total_trip_seconds == 120
