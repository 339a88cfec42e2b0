"""Data-quality reports over the raw layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.parsing import is_valid_day, iso_timestamp, plain_number, strip
from fleetflow.operators.partitioning import spread
from fleetflow.operators.staging import add_business_key, add_keys, valid_days

# Fields checked by the quarantine, in report order.
CHECKED_TIMES = ("trip_start_timestamp", "trip_end_timestamp")
CHECKED_NUMBERS = ("trip_miles", "fare", "tips", "trip_seconds")
# Fields compared between copies of one trip.
REDELIVERY_FIELDS = ("tips", "trip_seconds", "payment_type", "company", "trip_id", "extras", "tolls", "trip_total")


def invalid_reasons(raw: DataFrame) -> DataFrame:
    """Raw lines with fields that are present but do not parse, with the reasons.

    A field is invalid when its trimmed text is not empty and does not parse
    (times as ISO-8601, measures as plain decimals; NaN is invalid).  A line
    whose day directory is not a calendar date is invalid too.  ``reasons``
    lists the invalid field names, then ``dt``, joined by commas.
    """

    def present(c: str):
        return F.coalesce(strip(c) != "", F.lit(False))

    checks = [F.when(present(c) & iso_timestamp(c).isNull(), F.lit(c)) for c in CHECKED_TIMES]
    checks += [F.when(present(c) & plain_number(c).isNull(), F.lit(c)) for c in CHECKED_NUMBERS]
    checks.append(F.when(~is_valid_day("dt"), F.lit("dt")))
    with_reasons = spread(raw).withColumn("reasons", F.concat_ws(",", *checks))
    return with_reasons.where(F.col("reasons") != "")


def conflicting_redeliveries(raw: DataFrame) -> DataFrame:
    """Trips delivered more than once whose copies differ outside the key.

    Per (dt, business_key) of valid days: number of copies, number of
    distinct combinations of ``REDELIVERY_FIELDS`` (NULL equal to NULL), and
    the tips text of the first and last copy by (part_file, line_no).  Only
    keys with two or more variants are returned.  Every aggregate is
    partial-aggregated, so a key with very many copies does not gather them.
    """
    keyed = add_business_key(spread(valid_days(raw)))
    payload = F.struct(*[F.col(c) for c in REDELIVERY_FIELDS])
    pos = F.struct("part_file", "line_no")
    grouped = keyed.withColumn("_payload", payload).groupBy("dt", "business_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_payload").alias("variants"),
        F.min_by("tips", pos).alias("first_tips"),
        F.max_by("tips", pos).alias("last_tips"),
    )
    return grouped.where(F.col("variants") >= 2).select(
        "dt",
        "business_key",
        F.col("copies").cast("bigint"),
        F.col("variants").cast("bigint"),
        "first_tips",
        "last_tips",
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per valid day: lines that arrived in files after the day's first file.

    ``late_new`` counts late lines that are the first copy of their key in the
    day; ``late_copies`` the rest.  Day-level tables hold one row per day and
    are broadcast; the per-key step is a partial-aggregated group-by.
    """
    keyed = add_business_key(spread(valid_days(raw))).select("dt", "part_file", "line_no", "business_key")
    day = keyed.groupBy("dt").agg(
        F.min("part_file").alias("first_file"),
        F.count_distinct("part_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
    first_file = F.broadcast(day.select("dt", "first_file"))
    late_rows = (
        keyed.join(first_file, "dt")
        .groupBy("dt")
        .agg(F.count_if(F.col("part_file") > F.col("first_file")).alias("late_rows"))
    )
    firsts = keyed.groupBy("dt", "business_key").agg(F.min("part_file").alias("key_file"))
    late_new = (
        firsts.join(first_file, "dt")
        .groupBy("dt")
        .agg(F.count_if(F.col("key_file") > F.col("first_file")).alias("late_new"))
    )
    out = day.join(late_rows, "dt", "left").join(late_new, "dt", "left")
    return out.select(
        "dt",
        "first_file",
        F.col("files").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.col("late_new").cast("bigint"),
        (F.col("late_rows") - F.col("late_new")).cast("bigint").alias("late_copies"),
    )


def load_gaps(staged: DataFrame, trips: DataFrame, recent_days: Sequence[str]) -> DataFrame:
    """Per raw day: trips staged, held by the trip table and missing from it.

    ``staged`` has one row per ``dt`` and ``business_key``.  ``needs_backfill`` marks
    days with missing trips outside ``recent_days``, the days that an ordinary run stages.
    """
    held = trips.select("business_key").distinct().withColumn("_held", F.lit(True))
    days = staged.join(held, "business_key", "left").groupBy("dt").agg(
        F.count(F.lit(1)).alias("staged_trips"), F.count("_held").alias("loaded_trips")
    )
    missing = F.col("staged_trips") - F.col("loaded_trips")
    return days.select(
        "*", missing.alias("missing_trips"), ((missing > 0) & ~F.col("dt").isin(list(recent_days))).alias("needs_backfill")
    )


def key_choices(lines: DataFrame, choices: Mapping[str, Sequence[str]]) -> DataFrame:
    """``dt``, ``trip_id`` and a column ``key_<name>`` for each named list of key fields."""
    keyed = add_keys(lines, {f"key_{name}": fields for name, fields in choices.items()})
    return keyed.select("dt", "trip_id", *[f"key_{name}" for name in choices])


def key_audit(keyed: DataFrame) -> DataFrame:
    """Per day and key of ``key_choices``: lines, different keys, keys shared by several trips, trips under several keys.

    A trip is a ``trip_id`` text, compared exactly.  Both groupings keep two values a
    group, so a key or trip with many lines is combined before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c[4:]).alias("key_name"), F.col(c).alias("key")) for c in keyed.columns if c.startswith("key_")])
    long = keyed.select("dt", "trip_id", F.explode(pairs).alias("_k")).select("dt", "trip_id", "_k.*")
    by = ["dt", "key_name"]
    keys = long.groupBy(*by, "key").agg(F.count(F.lit(1)).alias("n"), (F.min("trip_id") != F.max("trip_id")).alias("merged"))
    trips = long.where("trip_id IS NOT NULL").groupBy(*by, "trip_id").agg((F.min("key") != F.max("key")).alias("split"))
    per_key = keys.groupBy(*by).agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("distinct_keys"), F.count_if("merged").alias("merged_keys")
    )
    per_trip = trips.groupBy(*by).agg(F.count_if("split").alias("split_trips"))
    return per_key.join(per_trip, by, "left").fillna(0, ["split_trips"])
