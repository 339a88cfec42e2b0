"""The trip API as a distributed Spark source (Python Data Source API).

``spark.read.format("trip_api")`` splits the requested start-time range
into half-open slices (the last one open-ended) and reads each slice in its
own task, page by page with limit/offset, ordered by start time and trip id
so that offset paging neither repeats nor skips rows.  Requests that fail
with 429, a 5xx status or a connection error are retried with exponential
backoff; any other error status, or a payload that is not a JSON array,
fails the task.

Options: ``url``, ``start`` (inclusive lower bound, naive UTC text),
``end`` (optional exclusive upper bound), ``slices`` (default 1),
``page_size`` (5000), ``app_token`` (sent as ``X-App-Token``),
``max_attempts`` (7), ``backoff_min`` / ``backoff_max`` seconds (1 / 60),
``timeout`` seconds (60), and ``transport``: ``http`` (default) or
``recorded:<parquet path>`` to replay recorded responses (columns
``page_offset``, ``attempt``, ``http_status``, ``body``) through the same
paging and retry logic.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from fleetflow import settings
from fleetflow.schemas import FEED_FIELDS

SOURCE_NAME = "trip_api"
SCAN_SCHEMA = StructType(
    [StructField("slice_id", IntegerType()), StructField("page_offset", LongType()), StructField("page_pos", IntegerType())]
    + [StructField(name, StringType()) for name in FEED_FIELDS]
)


class ApiError(RuntimeError):
    """A response that must not be retried, or retries that ran out."""


class RetryableStatus(RuntimeError):
    """A 429 or 5xx response."""


class HttpTransport:
    """GET requests with urllib; returns (status, body text)."""

    def __init__(self, timeout: float):
        self.timeout = timeout

    def get(self, url: str, params: dict, headers: dict, offset: int, attempt: int) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(full, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class RecordedTransport:
    """Replays recorded responses: the ``attempt``-th recorded response of a page offset.

    An offset with no recording answers with an empty page, which ends the paging.
    """

    def __init__(self, path: str):
        import pyarrow.parquet as pq

        table = pq.read_table(path, columns=["page_offset", "attempt", "http_status", "body"]).to_pylist()
        self.responses: dict[int, list[tuple[int, str]]] = {}
        for row in sorted(table, key=lambda r: (r["page_offset"], r["attempt"])):
            self.responses.setdefault(row["page_offset"], []).append((row["http_status"], row["body"]))

    def get(self, url: str, params: dict, headers: dict, offset: int, attempt: int) -> tuple[int, str]:
        recorded = self.responses.get(offset)
        if not recorded:
            return 200, "[]"
        return recorded[min(attempt, len(recorded)) - 1]


def make_transport(spec: str, timeout: float):
    if spec == "http":
        return HttpTransport(timeout)
    if spec.startswith("recorded:"):
        return RecordedTransport(spec.split(":", 1)[1])
    raise ValueError(f"unknown transport {spec!r}")


class TimeSlice(InputPartition):
    def __init__(self, slice_id: int, start: str, end: str | None):
        self.slice_id, self.start, self.end = slice_id, start, end


def slice_bounds(start: str, end: str | None, slices: int) -> list[tuple[str, str | None]]:
    """Half-open [a, b) slices of the range; the last one is open-ended when ``end`` is None."""
    fmt = "%Y-%m-%dT%H:%M:%S"
    if slices <= 1 or end is None:
        return [(start, end)]
    lo, hi = _dt.datetime.strptime(start, fmt), _dt.datetime.strptime(end, fmt)
    step = (hi - lo) / slices
    cuts = [lo + step * i for i in range(slices)] + [hi]
    return [(cuts[i].strftime(fmt), cuts[i + 1].strftime(fmt)) for i in range(slices)]


class TripApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options.get("url", "")
        self.start = options["start"]
        self.end = options.get("end")
        self.slices = int(options.get("slices", 1))
        self.page_size = int(options.get("page_size", settings.PAGE_SIZE))
        self.token = options.get("app_token", "").strip()
        self.max_attempts = int(options.get("max_attempts", settings.MAX_ATTEMPTS))
        self.backoff_min = float(options.get("backoff_min", settings.BACKOFF_MIN_SECONDS))
        self.backoff_max = float(options.get("backoff_max", settings.BACKOFF_MAX_SECONDS))
        self.timeout = float(options.get("timeout", settings.REQUEST_TIMEOUT_SECONDS))
        self.transport = options.get("transport", "http")

    def partitions(self):
        return [TimeSlice(i, a, b) for i, (a, b) in enumerate(slice_bounds(self.start, self.end, self.slices))]

    def _params(self, part: TimeSlice, offset: int) -> dict:
        where = f"trip_start_timestamp >= '{part.start}'"
        if part.end:
            where += f" AND trip_start_timestamp < '{part.end}'"
        return {"$limit": self.page_size, "$offset": offset, "$where": where,
                "$order": "trip_start_timestamp ASC, trip_id ASC"}

    def fetch(self, transport, part: TimeSlice, offset: int) -> list:
        headers = {"X-App-Token": self.token} if self.token else {}
        for attempt in range(1, self.max_attempts + 1):
            try:
                status, body = transport.get(self.url, self._params(part, offset), headers, offset, attempt)
                if status in settings.RETRY_STATUSES:
                    raise RetryableStatus(f"status {status} at offset {offset}")
                if status != 200:
                    raise ApiError(f"status {status} at offset {offset}: {body[:200]}")
                payload = json.loads(body)
                if not isinstance(payload, list):
                    raise ApiError(f"payload at offset {offset} is not a list")
                return payload
            except (RetryableStatus, urllib.error.URLError, TimeoutError, ConnectionError) as err:
                if attempt == self.max_attempts:
                    raise ApiError(f"giving up at offset {offset} after {attempt} attempts: {err}") from err
                time.sleep(min(self.backoff_max, self.backoff_min * (2 ** (attempt - 1))))
        raise ApiError("unreachable")

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        transport = make_transport(self.transport, self.timeout)
        offset = 0
        while True:
            rows = self.fetch(transport, partition, offset)
            if not rows:
                return
            for pos, row in enumerate(rows):
                values = []
                for name in FEED_FIELDS:
                    v = row.get(name)
                    values.append(None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
                yield (partition.slice_id, offset, pos, *values)
            offset += self.page_size


class TripApiDataSource(DataSource):
    """``spark.read.format("trip_api")``: trips from the city API, one task per time slice."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return SCAN_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return TripApiReader(self.options)


def register(spark) -> None:
    """Make ``format("trip_api")`` available in this session."""
    spark.dataSource.register(TripApiDataSource)
