"""The API source: time slices, paging, retries and payload checks."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetflow.sources import api_source


class Scripted:
    """A made-up transport answering each request with the next scripted (status, body)."""

    def __init__(self, answers):
        self.answers = list(answers)
        self.calls = 0

    def get(self, url, params, headers, offset, attempt):
        self.calls += 1
        return self.answers.pop(0)


def reader(**extra):
    options = {"start": "2024-01-01T00:00:00", "backoff_min": "0", "page_size": "2"} | extra
    return api_source.TripApiReader(options)


def test_slices_are_half_open_and_cover_the_range():
    got = api_source.slice_bounds("2024-01-01T00:00:00", "2024-01-01T12:00:00", 3)
    assert got == [("2024-01-01T00:00:00", "2024-01-01T04:00:00"), ("2024-01-01T04:00:00", "2024-01-01T08:00:00"),
                   ("2024-01-01T08:00:00", "2024-01-01T12:00:00")]
    assert api_source.slice_bounds("2024-01-01T00:00:00", None, 4) == [("2024-01-01T00:00:00", None)]


def test_retries_then_rows():
    t = Scripted([(429, "{}"), (503, "<html/>"), (200, json.dumps([{"trip_id": "a"}]))])
    part = api_source.TimeSlice(0, "2024-01-01T00:00:00", None)
    assert reader().fetch(t, part, 0) == [{"trip_id": "a"}] and t.calls == 3


def test_gives_up_after_seven_attempts():
    t = Scripted([(503, "")] * 7)
    with pytest.raises(api_source.ApiError, match="after 7 attempts"):
        reader().fetch(t, api_source.TimeSlice(0, "2024-01-01T00:00:00", None), 0)


def test_object_payload_fails_without_retry():
    t = Scripted([(200, json.dumps({"error": "x"})), (200, "[]")])
    with pytest.raises(api_source.ApiError, match="not a list"):
        reader().fetch(t, api_source.TimeSlice(0, "2024-01-01T00:00:00", None), 0)
    assert t.calls == 1


def test_client_error_is_not_retried():
    t = Scripted([(404, "missing"), (200, "[]")])
    with pytest.raises(api_source.ApiError, match="status 404"):
        reader().fetch(t, api_source.TimeSlice(0, "2024-01-01T00:00:00", None), 0)
    assert t.calls == 1


def test_query_asks_for_a_unique_order_and_the_slice():
    params = reader()._params(api_source.TimeSlice(0, "2024-01-01T00:00:00", "2024-01-02T00:00:00"), 10)
    assert params["$order"] == "trip_start_timestamp ASC, trip_id ASC"
    assert params["$where"] == ("trip_start_timestamp >= '2024-01-01T00:00:00' AND "
                                "trip_start_timestamp < '2024-01-02T00:00:00'")
    assert params["$offset"] == 10 and params["$limit"] == 2


def test_spark_read_through_recorded_responses(spark, tmp_root):
    # Made-up recorded responses: a rate limit, then two full pages of two rows, then nothing.
    rows = [{"trip_id": f"t{i}", "trip_start_timestamp": f"2024-01-01T0{i}:00:00", "fare": "1.0",
             "pickup_centroid_location": {"type": "Point", "coordinates": [1.0, 2.5]}} for i in range(4)]
    table = pa.table({
        "page_offset": [0, 0, 2], "attempt": [1, 2, 1], "http_status": [429, 200, 200],
        "body": ['{"code": "slow down"}', json.dumps(rows[:2]), json.dumps(rows[2:])],
    })
    path = tmp_root + "/recorded.parquet"
    pq.write_table(table, path)
    api_source.register(spark)
    df = (spark.read.format("trip_api").option("start", "2024-01-01T00:00:00").option("page_size", "2")
          .option("backoff_min", "0").option("transport", f"recorded:{path}").load())
    got = sorted((r.page_offset, r.page_pos, r.trip_id, r.pickup_centroid_location) for r in df.collect())
    assert got == [(0, 0, "t0", '{"type":"Point","coordinates":[1.0,2.5]}'), (0, 1, "t1", '{"type":"Point","coordinates":[1.0,2.5]}'),
                   (2, 0, "t2", '{"type":"Point","coordinates":[1.0,2.5]}'), (2, 1, "t3", '{"type":"Point","coordinates":[1.0,2.5]}')]
