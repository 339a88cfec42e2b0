"""Quality checks of the trip table: what makes a stored trip fail, and how many do per day."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.load import MEASURES, TEXT_LIMITS


def failed_checks() -> dict[str, Column]:
    """A condition per check that is true for a failing trip; a missing value fails only where the check says so."""
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    calendar = {
        "trip_date": start.cast("date"), "trip_hour": F.hour(start), "weekday": F.weekday(start), "is_weekend": F.weekday(start) >= 5,
    }
    conditions = {
        "key_format": ~F.coalesce(F.col("business_key").rlike(r"\A[0-9a-f]{64}\z"), F.lit(False)),
        "start_missing": start.isNull(),
        "calendar": start.isNotNull() & reduce(or_, (~F.col(c).eqNullSafe(wanted) for c, wanted in calendar.items())),
        "end_before_start": end < start,
        "negative": reduce(or_, (F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES)),
        "text_length": reduce(or_, (F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in TEXT_LIMITS.items())),
    }
    return {name: F.coalesce(failed, F.lit(False)) for name, failed in conditions.items()}


def failures(trips: DataFrame) -> DataFrame:
    """``business_key``, ``trip_date`` and ``check_name`` of every failure; a trip may fail several checks."""
    names = F.array_compact(F.array(*[F.when(failed, name) for name, failed in failed_checks().items()]))
    return trips.select("business_key", "trip_date", F.explode(names).alias("check_name"))


def failures_by_day(trips: DataFrame) -> DataFrame:
    """Rows checked and failed per trip date (NULL is a day of its own) and check, also where none fail."""
    checks = failed_checks()
    counted = trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("rows_failed")) for n in checks])
    return counted.select("trip_date", "rows_checked", F.explode(pairs).alias("x")).select("trip_date", "x.check_name", "rows_checked", "x.rows_failed")
