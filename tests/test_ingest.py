"""The ingest cursor, page selection and the raw layer."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetflow.operators import incremental
from fleetflow.functions.json_text import array_elements, object_members
from fleetflow.plans.ingest import run_ingest
from fleetflow.plans.stage import run_stage
from fleetflow.sources import api_pages, raw_layer
from fleetflow.sources.raw_layer import other_members, part_file_name, read_raw_layer

UTC = dt.timezone.utc
CLOCK = dt.datetime(2024, 1, 31, tzinfo=UTC)


def responses(spark, pages):
    schema = ("response_id bigint, requested_at timestamp, start_bound string, page_offset bigint, "
              "attempt int, http_status int, body string")
    rows = []
    for i, (offset, attempt, status, body) in enumerate(pages):
        rows.append((i, dt.datetime(2024, 1, 31, 0, 0, i, tzinfo=UTC), "2024-01-20T06:00:00", offset, attempt, status, body))
    return spark.createDataFrame(rows, schema)


def page(*starts):
    return json.dumps([{"trip_id": f"t{s}", "trip_start_timestamp": s, "fare": "1.00",
                        "pickup_centroid_location": {"type": "Point", "coordinates": [1.5, -2.0]}} for s in starts])


def test_bounds():
    state = {"last_watermark": dt.datetime(2024, 1, 20, 12, tzinfo=UTC)}
    assert incremental.start_bound(state, CLOCK) == dt.datetime(2024, 1, 20, 6, tzinfo=UTC)
    assert incremental.start_bound(None, CLOCK) == CLOCK - dt.timedelta(days=60)


def test_bound_is_inclusive(spark):
    rows = spark.createDataFrame([("2024-01-20T06:00:00",), ("2024-01-20T05:59:59",)], "trip_start_timestamp string")
    kept = incremental.fetched_rows(rows, dt.datetime(2024, 1, 20, 6, tzinfo=UTC)).collect()
    assert [r.trip_start_timestamp for r in kept] == ["2024-01-20T06:00:00"]


def test_next_state():
    bound = dt.datetime(2024, 1, 20, 6, tzinfo=UTC)
    prev = {"last_watermark": dt.datetime(2024, 1, 20, 12, tzinfo=UTC)}
    assert incremental.next_state_values(None, 0, prev, bound, CLOCK)[0] == prev["last_watermark"]
    assert incremental.next_state_values(None, 0, None, bound, CLOCK)[0] == bound
    wm = dt.datetime(2024, 1, 21, 1, 2, 3, 456000, tzinfo=UTC)
    assert incremental.next_state_values(wm, 5, prev, bound, CLOCK) == (wm.replace(microsecond=0), CLOCK, 5)


def test_last_successful_attempt_is_the_page(spark):
    resp = responses(spark, [
        (0, 1, 429, '{"code": "too_many_requests"}'), (0, 2, 503, "<html>busy</html>"),
        (0, 3, 200, page("2024-01-21T10:00:00.000")), (0, 4, 200, page("2024-01-21T10:00:00.000", "2024-01-22T00:00:00Z")),
        (5000, 1, 500, "<html>err</html>"),
    ])
    audit = {r.page_offset: r for r in api_pages.page_audit(resp).collect()}
    assert (audit[0].attempts, audit[0].failures, audit[0].rate_limited, audit[0].successes, audit[0].rows_delivered) == (4, 2, 1, 2, 2)
    assert (audit[5000].successes, audit[5000].rows_delivered) == (0, 0)
    rows = api_pages.page_rows(api_pages.delivered_pages(resp)).collect()
    assert [r.trip_start_timestamp for r in rows] == ["2024-01-21T10:00:00.000", "2024-01-22T00:00:00Z"]
    assert rows[0].pickup_centroid_location == '{"type":"Point","coordinates":[1.5,-2.0]}'
    assert rows[0].tips is None


def test_ingest_appends_and_saves_cursor_after(spark, tmp_root):
    resp = responses(spark, [(0, 1, 200, page("2024-01-21T10:00:00.000", "2024-01-19T00:00:00", "2024-01-22T00:30:00-06:00"))])
    state = spark.createDataFrame([(dt.datetime(2024, 1, 20, 12, tzinfo=UTC), dt.datetime(2024, 1, 21, tzinfo=UTC), 3)],
                                  "last_watermark timestamp, last_run_utc timestamp, rows_downloaded bigint")
    out = run_ingest(resp, state, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    lines = sorted(out.lines.collect(), key=lambda r: r.trip_start_timestamp)
    assert [(r.dt, r.trip_start_timestamp) for r in lines] == [("2024-01-21", "2024-01-21T10:00:00.000"),
                                                             ("2024-01-22", "2024-01-22T00:30:00-06:00")]
    raw = read_raw_layer(spark, tmp_root + "/raw").orderBy("part_file", "line_no").collect()
    assert [(r.part_file, r.line_no) for r in raw] == [("part-00001.jsonl.gz", 1), ("part-00002.jsonl.gz", 1)]
    saved = spark.read.parquet(tmp_root + "/state").first()
    assert saved.last_watermark.astimezone(UTC) == dt.datetime(2024, 1, 22, 6, 30, tzinfo=UTC)
    assert saved.rows_downloaded == 2
    # A second run from the same cursor writes later files.
    run_ingest(resp, state, tmp_root + "/raw", tmp_root + "/state2", CLOCK)
    names = sorted({r.part_file for r in read_raw_layer(spark, tmp_root + "/raw").collect()})
    assert names == [f"part-0000{i}.jsonl.gz" for i in range(1, 5)]


def test_missing_start_fails_the_run(spark, tmp_root):
    body = json.dumps([{"trip_id": "x"}])
    resp = responses(spark, [(0, 1, 200, body)])
    with pytest.raises(Exception, match="trip_start_timestamp"):
        run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    # Neither the raw layer nor the cursor was written.
    assert not os.path.exists(tmp_root + "/state") and not os.path.exists(tmp_root + "/raw")


def test_day_listing_matches_the_written_layer(spark, tmp_root):
    from fleetflow.operators import staging
    from fleetflow.sources.raw_layer import list_days

    resp = responses(spark, [(0, 1, 200, page("2024-01-21T10:00:00.000", "2024-01-22T00:30:00-06:00"))])
    run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    days = list_days(spark, tmp_root + "/raw")
    assert days == ["2024-01-21", "2024-01-22"]
    raw = read_raw_layer(spark, tmp_root + "/raw")
    assert staging.latest_day_names(raw, 7, days + ["junk", "2024-02-30"]) == staging.latest_day_names(raw, 7)
    assert list_days(spark, tmp_root + "/missing") == []


def test_lost_or_broken_pages_stop_the_run(spark, tmp_root):
    whole = page("2024-01-30T10:00:00.000")
    for body, status in ((whole[:-9], 200), ("null", 200), (whole[1:-1], 200), (whole + "<html>cut", 200), ("<html>busy</html>", 503)):
        pull = responses(spark, [(0, 1, 200, whole), (5000, 1, status, body)])
        with pytest.raises(Exception, match="page|JSON|json"):
            run_ingest(pull, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    assert not os.path.exists(tmp_root + "/raw") and not os.path.exists(tmp_root + "/state")


def test_runs_resume_from_the_cursor_they_saved(spark, tmp_root):
    pull = responses(spark, [(0, 1, 200, page("2024-01-28T23:00:00", "2024-01-29T06:00:00", "2024-01-30T01:00:00", "2024-01-30T12:00:00"))])
    runs = [run_ingest(pull, None, tmp_root + "/raw", tmp_root + "/state", CLOCK - dt.timedelta(days=n),
                       before=CLOCK - dt.timedelta(days=n)) for n in (2, 1, 0)]
    assert [r.bound for r in runs] == [CLOCK - dt.timedelta(days=62), dt.datetime(2024, 1, 28, 17, tzinfo=UTC),
                                       dt.datetime(2024, 1, 29, tzinfo=UTC)]
    assert [r.state.first().rows_downloaded for r in runs] == [1, 2, 3]
    assert spark.read.parquet(tmp_root + "/state").count() == 3


def test_file_names_sort_by_number(spark):
    numbers = [1, 99_999, 100_000, 100_001, 12_345_678]
    names = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "n long").select(part_file_name(F.col("n"))).collect()]
    assert names == sorted(names) and len(set(names)) == 5


def test_json_is_taken_apart_as_received(spark):
    text = r'''[ {"a": "5 \" 1.50", "n": 1.50, "p": {"c": [-2.0e3, 41.880], "t": "1\\" }, "z": null, "b": true}, {} ]'''
    first, second = r'''{"a":"5 \" 1.50","n":1.50,"p":{"c":[-2.0e3,41.880],"t":"1\\"},"z":null,"b":true}''', "{}"
    rows = spark.createDataFrame([(text,)], "t string").select(F.explode(array_elements(F.col("t"))).alias("o"))
    assert [r.o for r in rows.collect()] == [first, second]
    assert [r[0] for r in rows.select(object_members(F.col("o"))).collect()] == [
        {"a": '5 " 1.50', "n": "1.50", "p": r'''{"c":[-2.0e3,41.880],"t":"1\\"}''', "z": None, "b": "true"}, {}]


def test_new_members_reach_the_staged_days(spark, tmp_root):
    trips = [{"trip_id": f"t{i}", "trip_start_timestamp": f"2024-01-{20 + i}T10:00:00"} for i in range(3)]
    trips[1] |= {"surchargeCode": " X ", "Fare": "9", "tripId": "clash", "zone": {"name": "a b", "at": [1.0, 2]}}
    resp = responses(spark, [(0, 1, 200, json.dumps(trips).replace("[1.0, 2]", "[1.10, 2]"))])
    run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    others = other_members(spark, tmp_root + "/raw")
    assert others == {"surchargeCode": "surcharge_code", "zone": "zone"}  # Fare and tripId lead to listed columns
    assert other_members(spark, tmp_root + "/raw", ["2024-01-20", "2024-01-22"]) == {}
    staged = run_stage(read_raw_layer(spark, tmp_root + "/raw", others), tmp_root + "/staging", None, extra_columns=list(others.values())).staged
    assert [(r.trip_id, r.fare, r.surcharge_code, r.zone) for r in staged.orderBy("dt").collect()] == [
        ("t0", None, None, None), ("t1", None, " X ", '{"name":"a b","at":[1.10,2]}'), ("t2", None, None, None)]


def test_a_rerun_after_any_stop_writes_later_files(spark, tmp_root, monkeypatch):
    resp = responses(spark, [(n * 5000, 1, 200, page(f"2024-01-2{n}T10:00:00", "2024-01-29T00:00:00")) for n in range(4)])
    for step in ("append_lines", "assign_arrival"):
        with monkeypatch.context() as stopped:
            stopped.setattr(raw_layer, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    with monkeypatch.context() as stopped:  # after the lines are written, before the cursor is saved
        stopped.setattr(incremental, "next_state_values", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK)
    seen = {r.part_file for r in read_raw_layer(spark, tmp_root + "/raw").collect()}
    assert len(seen) == 8 and not os.path.exists(tmp_root + "/state")
    lines = run_ingest(resp, None, tmp_root + "/raw", tmp_root + "/state", CLOCK).lines
    later = {r.part_file for r in read_raw_layer(spark, tmp_root + "/raw").collect()} - seen
    assert lines.count() == 8 and sorted(later) == [f"part-{n:05}.jsonl.gz" for n in range(25, 33)]
