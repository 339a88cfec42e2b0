"""Default settings of the trip pipeline.

Every value here is a default only; the functions that use one take it as a
parameter.
"""

from __future__ import annotations

import datetime as _dt

# Rows per API page (the feed's limit/offset paging).
PAGE_SIZE = 5000
# A run with no saved cursor fetches this many days back from the run clock.
FIRST_RUN_DAYS = 60
# A run with a saved cursor re-reads this many hours before it, for late rows.
LOOKBACK_HOURS = 6
# Request policy of the HTTP source: attempts, backoff bounds (s), timeout (s).
MAX_ATTEMPTS = 7
BACKOFF_MIN_SECONDS = 1.0
BACKOFF_MAX_SECONDS = 60.0
REQUEST_TIMEOUT_SECONDS = 60.0
# HTTP statuses that are retried (besides connection errors): 429 and 5xx.
RETRY_STATUSES = frozenset([429] + list(range(500, 600)))
# How many of the latest raw day partitions one staging run processes.
DAYS_TO_STAGE = 7
# Rows per JDBC insert batch.
JDBC_BATCH_SIZE = 1000
# Quantile above which a measure is flagged as an outlier, per day.
OUTLIER_QUANTILE = 0.999
# Measures that get an outlier flag.
OUTLIER_MEASURES = ("trip_miles", "fare", "trip_seconds")
# Rank error of the approximate outlier thresholds (fraction of the day's values).
APPROX_RANK_ERROR = 0.0005
# Relative standard deviation of the approximate distinct taxi count.
APPROX_DISTINCT_RSD = 0.01
# Top-N sizes of the executive revenue-concentration shares.
TOP_TAXIS = 10
TOP_ZONES = 3
# Longest idle time, in hours, between two trips of one taxi shift.
SHIFT_IDLE_HOURS = 4
# Label for a missing taxi, zone or payment type in the marts.
UNKNOWN_LABEL = "unknown"
# The run clock used when a caller does not pass one (UTC).
DEFAULT_CLOCK = _dt.datetime(2024, 4, 30, 7, 0, 0, tzinfo=_dt.timezone.utc)
