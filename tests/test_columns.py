"""Renaming foreign exports and aligning feeds by name."""

from __future__ import annotations

from fleetflow.functions.naming import snake_case
from fleetflow.operators.staging import stage_by_start_day


def test_names_in_snake_case():
    names = {"TripStartTimestamp": "trip_start_timestamp", "taxiID": "taxi_id", "exportBatchID": "export_batch_id",
             " Trip Total ($) ": "trip_total", "HTTPServer2Go": "http_server2_go", "already_snake": "already_snake", "": ""}
    assert {name: snake_case(name) for name in names} == names
