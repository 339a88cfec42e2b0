"""Staging: type raw lines, key each trip, keep its first copy, derive and flag.

All steps are declarative DataFrame work: parsing and hashing are built-in
column expressions, the first-copy rule is a ranked window per (day, key),
and the daily outlier thresholds are an aggregate joined back by day.
"""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow import settings
from fleetflow.functions.keys import joined_key, number_part, text_part, time_part
from fleetflow.functions.parsing import is_valid_day, parse_iso_trimmed, parse_number_trimmed, strip
from fleetflow.operators.partitioning import spread
from fleetflow.operators.quantiles import exact_quantiles
from fleetflow.schemas import FEED_FIELDS, KEY_FIELDS, STAGED_COLUMNS

# Numeric feed fields typed at staging; the other fields keep their text.
STAGED_NUMBERS = ("trip_miles", "fare", "tips", "trip_seconds")
STAGED_TIMES = ("trip_start_timestamp", "trip_end_timestamp")
# Copies of a trip within a day, and the order in which they arrived.
FIRST_COPY = (("dt", "business_key"), ("part_file", "line_no"))
# One share of a day's keys for so many tasks of a shuffle.
TASKS_PER_SHARE = 16


# Fields trimmed once and then parsed or canonicalised for the key.
_TRIMMED = STAGED_TIMES + STAGED_NUMBERS + ("taxi_id", "pickup_community_area", "dropoff_community_area")
_AREAS = ("pickup_community_area", "dropoff_community_area")


def with_feed_fields(df: DataFrame) -> DataFrame:
    """Add every feed field ``df`` lacks as NULL text, so an absent field reads as missing."""
    missing = [c for c in FEED_FIELDS if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def _with_key_inputs(raw: DataFrame) -> DataFrame:
    """Add ``_t_<field>`` (trimmed text) and ``_p_<field>`` (parsed value) columns.

    Each field is trimmed once in its own projection; parsing and the key
    then refer to the trimmed columns instead of re-running the regex.
    """
    trimmed = with_feed_fields(raw).withColumns({f"_t_{c}": strip(c) for c in _TRIMMED})
    parsed = {f"_p_{c}": parse_iso_trimmed(F.col(f"_t_{c}")) for c in STAGED_TIMES}
    parsed |= {f"_p_{c}": parse_number_trimmed(F.col(f"_t_{c}")) for c in STAGED_NUMBERS + _AREAS}
    return trimmed.withColumns(parsed)


def _key_part(field: str) -> Column:
    """Canonical key text of a feed field, from the columns that ``_with_key_inputs`` adds."""
    if field in STAGED_TIMES:
        return time_part(f"_p_{field}")
    if field in STAGED_NUMBERS:
        return number_part(f"_p_{field}")
    text = text_part(f"_t_{field}", trimmed=True) if field in _TRIMMED else text_part(field)
    if field in _AREAS:
        return F.when(F.col(f"_p_{field}").isNotNull(), number_part(f"_p_{field}")).otherwise(text)
    return text


def _temp_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_t_") or c.startswith("_p_")]


def type_trips(raw: DataFrame, key_fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Parse times and the four staged measures, and add ``business_key``.

    Unparseable values become NULL.  The key is computed from the parsed
    times and numbers and from the taxi and area text as received.
    """
    prepared = _with_key_inputs(raw).withColumn("business_key", joined_key(map(_key_part, key_fields)))
    typed = prepared.withColumns({c: F.col(f"_p_{c}") for c in STAGED_TIMES + STAGED_NUMBERS})
    return typed.drop(*_temp_columns(typed))


def add_keys(raw: DataFrame, choices: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a key column for each named list of feed fields, leaving the text fields as received."""
    keys = {name: joined_key(map(_key_part, fields)) for name, fields in choices.items()}
    prepared = _with_key_inputs(raw).withColumns(keys)
    return prepared.drop(*_temp_columns(prepared))


def add_business_key(raw: DataFrame) -> DataFrame:
    """Add ``business_key`` to raw lines."""
    return add_keys(raw, {"business_key": KEY_FIELDS})


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group by ``order``.

    A ranked window with ``row_number() == 1``: Spark shuffles on the keys and
    limits each group to one row before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_copy_rank", F.row_number().over(w)).where("_copy_rank = 1").drop("_copy_rank")


def add_calendar(df: DataFrame, ts: str = "trip_start_timestamp") -> DataFrame:
    """Add ``trip_date``, ``trip_hour``, ``weekday`` (Monday 0) and ``is_weekend``.

    A NULL start gives NULL date, hour and weekday and ``is_weekend`` false.
    """
    weekday = F.weekday(ts)
    return df.withColumns(
        {
            "trip_date": F.to_date(ts),
            "trip_hour": F.hour(ts).cast("int"),
            "weekday": weekday.cast("int"),
            "is_weekend": F.coalesce(weekday >= 5, F.lit(False)),
        }
    )


def accuracy_for(rank_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error is at most ``rank_error``."""
    return int(math.ceil(1.0 / rank_error))


def outlier_thresholds(
    df: DataFrame,
    by: str = "dt",
    measures: Iterable[str] = settings.OUTLIER_MEASURES,
    quantile: float = settings.OUTLIER_QUANTILE,
    rank_error: float | None = None,
) -> DataFrame:
    """Per ``by`` value: count of non-NULL values and the quantile of each measure.

    The exact quantile interpolates linearly between the order statistics
    around position ``quantile * (n - 1)`` (see ``operators.quantiles``).  With
    ``rank_error`` the threshold comes from ``percentile_approx`` instead,
    whose rank is within ``rank_error * n`` of the exact one and whose memory
    is fixed.
    """
    measures = tuple(measures)
    if rank_error is None:
        return exact_quantiles(df, by, measures, quantile)
    aggs = []
    for m in measures:
        approx = F.percentile_approx(F.col(m), quantile, accuracy_for(rank_error))
        aggs += [F.count(m).alias(f"n_{m}"), approx.cast("double").alias(f"t_{m}")]
    return df.groupBy(by).agg(*aggs)


def add_outlier_flags(
    df: DataFrame,
    by: str = "dt",
    measures: Iterable[str] = settings.OUTLIER_MEASURES,
    quantile: float = settings.OUTLIER_QUANTILE,
    rank_error: float | None = None,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Add ``outlier_<measure>``: value strictly above the day's quantile.

    A NULL value or threshold gives false.  The thresholds table has one row
    per day of ``df``, so it is broadcast to the rows; the rows are not
    shuffled by day.
    """
    measures = tuple(measures)
    if thresholds is None:
        thresholds = outlier_thresholds(df, by, measures, quantile, rank_error)
    th = thresholds.select(by, *[f"t_{m}" for m in measures])
    joined = df.join(F.broadcast(th), on=by, how="left")
    flags = {f"outlier_{m}": F.coalesce(F.col(m) > F.col(f"t_{m}"), F.lit(False)) for m in measures}
    return joined.withColumns(flags).drop(*[f"t_{m}" for m in measures])


def valid_days(raw: DataFrame) -> DataFrame:
    """Raw lines whose directory name is a real calendar date."""
    return raw.where(is_valid_day("dt"))


def day_counts(raw: DataFrame) -> DataFrame:
    """Rows per valid raw day: ``dt``, ``rows``."""
    return valid_days(raw).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def latest_days(raw: DataFrame, n: int = settings.DAYS_TO_STAGE) -> DataFrame:
    """The ``n`` latest existing valid days: ``dt``, ``recency_rank`` (1 = latest), ``rows``.

    Existing days, not calendar days: a gap in the dates does not shorten the
    list.  The ranking runs over at most ``n`` rows.
    """
    top = day_counts(raw).orderBy(F.col("dt").desc()).limit(n)
    w = Window.orderBy(F.col("dt").desc())
    return top.select("dt", F.row_number().over(w).cast("int").alias("recency_rank"), "rows")


_DAY_PATTERN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _is_calendar_day(name: str) -> bool:
    """The driver-side twin of ``is_valid_day`` for directory names."""
    if not _DAY_PATTERN.match(name):
        return False
    try:
        datetime.date.fromisoformat(name)
    except ValueError:
        return False
    return True


def latest_day_names(
    raw: DataFrame, n: int = settings.DAYS_TO_STAGE, candidates: list[str] | None = None
) -> list[str]:
    """Names of the ``n`` latest valid days (at most ``n`` strings reach the driver).

    ``candidates`` are day names already known from a directory listing; when
    given, no data is read to find the days.
    """
    if candidates is not None:
        return sorted([d for d in set(candidates) if _is_calendar_day(d)])[-n:] if n else []
    rows = valid_days(raw).select("dt").distinct().orderBy(F.col("dt").desc()).limit(n).collect()
    return sorted(r["dt"] for r in rows)


def select_days(
    raw: DataFrame, max_days: int | None = settings.DAYS_TO_STAGE, candidates: list[str] | None = None
) -> DataFrame:
    """Raw lines of the days one staging run processes.

    ``max_days`` latest valid days (a literal filter, so a raw layer
    partitioned by day is pruned), or every valid day when ``max_days`` is
    None.  ``candidates`` (day directory names) spare reading data to find them.
    """
    valid = valid_days(raw)
    if max_days is None:
        return valid
    return valid.where(F.col("dt").isin(latest_day_names(raw, max_days, candidates)))


def first_by_day(keyed: DataFrame) -> DataFrame:
    """The first copy of each (dt, key) among keyed lines, dealt out by day and a share of its keys.

    Keys are hexadecimal text; they travel as bytes, which take half the space.
    """
    shares = max(1, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // TASKS_PER_SHARE)
    share = F.pmod(F.xxhash64("business_key"), F.lit(shares))
    dealt = keyed.withColumns({"_share": share, "business_key": F.unhex("business_key")}).repartition("dt", "_share")
    firsts = keep_first(dealt, ["dt", "_share", "business_key"], FIRST_COPY[1]).drop("_share")
    return firsts.withColumn("business_key", F.lower(F.hex("business_key")))


def first_copies(lines: DataFrame, extra_columns: Sequence[str] = (), earlier: DataFrame | None = None) -> DataFrame:
    """Typed lines with their key, only the first copy of each (dt, key).

    ``earlier`` holds rows that an earlier call returned; they compete with the lines.  Besides ``extra_columns``, only what staging needs is kept.  Lines are dealt out by day and a
    share of its keys, so each task ends with few days, which ``write_staging`` can
    write as they lie, and rows are sorted only once.
    """
    typed = type_trips(spread(lines))
    wanted = {*STAGED_COLUMNS, *FIRST_COPY[0], *FIRST_COPY[1], *extra_columns}
    typed = typed.select(*[c for c in typed.columns if c in wanted])
    if earlier is not None:
        typed = typed.unionByName(earlier)
    return first_by_day(typed)


def derive_columns(
    kept: DataFrame,
    quantile: float = settings.OUTLIER_QUANTILE,
    rank_error: float | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Staged rows from first copies of whole days: calendar columns and daily outlier flags added."""
    thresholds = outlier_thresholds(kept, "dt", quantile=quantile, rank_error=rank_error)
    flagged = add_outlier_flags(add_calendar(kept), by="dt", thresholds=thresholds)
    return flagged.select(*STAGED_COLUMNS, *extra_columns)


def stage_lines(
    lines: DataFrame,
    quantile: float = settings.OUTLIER_QUANTILE,
    rank_error: float | None = None,
    work_dir: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Stage raw lines of valid days: type, key, keep first copy per day, derive, flag.

    The first copy is the lowest ``(part_file, line_no)`` of a (dt, key).
    The kept rows feed both the daily thresholds and the flagged output; with
    ``work_dir`` they are written there once, so parsing and hashing run once
    and the thresholds read only the three measure columns back.  Output
    columns follow ``STAGED_COLUMNS``; ``extra_columns`` of the lines come after them as received.
    """
    kept = first_copies(lines, extra_columns)
    if work_dir is not None:
        kept.write.mode("overwrite").parquet(work_dir)
        kept = kept.sparkSession.read.schema(kept.schema).parquet(work_dir)
    return derive_columns(kept, quantile, rank_error, extra_columns)


def stage_raw(
    raw: DataFrame,
    max_days: int | None = settings.DAYS_TO_STAGE,
    quantile: float = settings.OUTLIER_QUANTILE,
    rank_error: float | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage the latest ``max_days`` valid raw days (all valid days when None)."""
    return stage_lines(select_days(raw, max_days), quantile, rank_error, work_dir)


def stage_by_start_day(
    rows: DataFrame, quantile: float = settings.OUTLIER_QUANTILE, work_dir: str | None = None
) -> DataFrame:
    """Stage rows that carry no directory day or arrival order (a foreign export).

    The day is the UTC date of the parsed start; rows whose start does not
    parse are dropped.  One row per (day, key) survives; with no arrival order
    any copy may.  Thresholds are per day over the kept rows, which are
    written once to ``work_dir`` when one is given.
    """
    typed = add_calendar(type_trips(spread(rows))).where(F.col("trip_date").isNotNull())
    kept = typed.dropDuplicates(["trip_date", "business_key"])
    if work_dir is not None:
        kept.write.mode("overwrite").parquet(work_dir)
        kept = kept.sparkSession.read.schema(kept.schema).parquet(work_dir)
    flagged = add_outlier_flags(kept, by="trip_date", quantile=quantile)
    cols = ["trip_date"] + [c for c in STAGED_COLUMNS if c not in ("dt", "trip_date")]
    return flagged.select(*cols)


def threshold_report(staged: DataFrame, thresholds: DataFrame, by: str = "dt") -> DataFrame:
    """One row per (day, measure): values_count, threshold, flagged rows.

    ``thresholds`` is the output of ``outlier_thresholds`` over the kept rows
    and ``staged`` the flagged rows; both are one row per day once aggregated.
    """
    measures = settings.OUTLIER_MEASURES
    flagged = staged.groupBy(by).agg(
        *[F.count_if(F.col(f"outlier_{m}")).alias(f"f_{m}") for m in measures]
    )
    both = thresholds.join(flagged, on=by, how="left")
    stack = ", ".join(f"'{m}', n_{m}, t_{m}, f_{m}" for m in measures)
    return both.selectExpr(
        by, f"stack({len(measures)}, {stack}) as (measure, values_count, threshold, flagged)"
    ).select(
        by,
        "measure",
        F.col("values_count").cast("bigint"),
        F.col("threshold").cast("double"),
        F.coalesce(F.col("flagged"), F.lit(0)).cast("bigint").alias("flagged"),
    )
