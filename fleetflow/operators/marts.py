"""The six KPI marts and the reports built on them.

Revenue is fare + tips; trip_total, extras and tolls are never revenue.  A
NULL measure counts as 0 and its row still counts as a trip.  Sums run in
decimal (``MONEY``) so that a day's figures do not depend on how rows are
spread over partitions, then become doubles for the ratios.

Each base mart is one hash aggregation over the trip table: Spark combines
partially on every partition before the shuffle, so a busy taxi or zone adds
one partial row per partition, not its trips.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow import settings
from fleetflow.functions.parsing import nan_to_null

# Exact type for sums of money and seconds; values from LARGE on are added as doubles.
MONEY = T.DecimalType(30, 10)
LARGE = 1e15


def _total(*measures: str) -> Column:
    """Sum of the measures over all rows: exact and free of row order, whatever size a stray value has."""
    values = [F.coalesce(nan_to_null(F.col(m)), F.lit(0.0)) for m in measures]
    exact = [F.when(F.abs(v) < LARGE, v).otherwise(F.lit(0.0)).cast(MONEY) for v in values]
    large = [F.when(F.abs(v) < LARGE, F.lit(0.0)).otherwise(v) for v in values]
    return F.sum(reduce(add, exact)).cast("double") + F.sum(reduce(add, large))


def _sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("N"),
        _total("fare", "tips").alias("R"),
        _total("trip_seconds").alias("S"),
        _total("tips").alias("T"),
    ]


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def dated(trips: DataFrame) -> DataFrame:
    """Trips that have a trip date: the only row filter of the marts."""
    return trips.where(F.col("trip_date").isNotNull())


def bucket(c: str, unknown: str = settings.UNKNOWN_LABEL) -> Column:
    """Group label: the stored text, or ``unknown`` when NULL or empty (exact text)."""
    return F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(unknown))


def _fleet_measures() -> list[Column]:
    return [
        F.col("N").cast("bigint").alias("total_trips"),
        _d("R").alias("total_revenue"),
        _d("S").alias("total_trip_seconds"),
        (_d("S") / 3600.0).alias("total_trip_hours"),
        F.when(F.col("S") > 0, _d("R") / (_d("S") / 3600.0)).alias("revenue_per_active_hour"),
        (_d("R") / F.col("N")).alias("avg_revenue_per_trip"),
        ((_d("S") / 60.0) / F.col("N")).alias("avg_trip_minutes"),
        F.when(F.col("R") > 0, _d("T") / _d("R")).alias("tips_ratio"),
    ]


def _productivity_measures() -> list[Column]:
    return [
        F.col("N").cast("bigint").alias("total_trips"),
        _d("R").alias("total_revenue"),
        (_d("S") / 3600.0).alias("total_trip_hours"),
        F.when(F.col("S") > 0, _d("R") / (_d("S") / 3600.0)).alias("revenue_per_active_hour"),
    ]


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Fleet KPIs per trip day."""
    agg = dated(trips).groupBy("trip_date").agg(*_sums())
    return agg.select("trip_date", *_fleet_measures())


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Fleet KPIs per trip day and start hour; a NULL hour is its own group."""
    agg = dated(trips).groupBy("trip_date", "trip_hour").agg(*_sums())
    return agg.select("trip_date", F.col("trip_hour").cast("int"), *_fleet_measures())


def _grouped(trips: DataFrame, label: str, collation: str | None) -> DataFrame:
    """Sums per (day, label).  With ``collation`` (e.g. ``UNICODE_CI_AI``) labels that
    differ only in case or accents form one group, shown by its smallest label."""
    dated_trips = dated(trips)
    if collation is None:
        return dated_trips.groupBy("trip_date", bucket(label).alias(label)).agg(*_sums())
    keyed = dated_trips.withColumn("_label", bucket(label))
    return keyed.groupBy("trip_date", F.collate("_label", collation).alias("_group")).agg(
        F.min(F.col("_label").cast("string")).alias(label), *_sums()
    ).drop("_group")


def _productivity(trips: DataFrame, label: str, collation: str | None = None) -> DataFrame:
    agg = _grouped(trips, label, collation)
    return agg.select("trip_date", label, *_productivity_measures())


def taxi_daily_kpis(trips: DataFrame, collation: str | None = None) -> DataFrame:
    """Productivity per taxi (or ``unknown``) and day; exact ids unless a ``collation`` is given."""
    return _productivity(trips, "taxi_id", collation)


def zone_daily_kpis(trips: DataFrame, collation: str | None = None) -> DataFrame:
    """Productivity per pickup community area (or ``unknown``) and day."""
    return _productivity(trips, "pickup_community_area", collation)


def payment_mix_daily(trips: DataFrame, collation: str | None = None) -> DataFrame:
    """Trips and revenue per payment type (or ``unknown``) and day.

    Grouping is by exact text; ``collation="UNICODE_CI_AI"`` merges types that
    differ only in case or accents (``CASH`` and ``Cash``).
    """
    agg = _grouped(trips, "payment_type", collation)
    return agg.select(
        "trip_date", "payment_type", F.col("N").cast("bigint").alias("total_trips"), _d("R").alias("total_revenue")
    )


def top_n(mart: DataFrame, label: str, n: int) -> DataFrame:
    """The ``n`` highest-revenue rows of each day: trip_date, rank, label, total_revenue.

    ``row_number`` gives ranks without gaps or repeats; equal revenues are
    ordered by label so that reruns rank them the same way.  Spark limits
    each day to ``n`` rows on every partition before the shuffle, so a day
    moves at most ``n`` rows per partition.
    """
    w = Window.partitionBy("trip_date").orderBy(F.col("total_revenue").desc(), F.col(label).asc())
    ranked = mart.select("trip_date", label, "total_revenue", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "trip_date", F.col("rank").cast("int"), label, "total_revenue"
    )


def top_share_sum(mart: DataFrame, label: str, n: int, name: str) -> DataFrame:
    """Per day, the revenue sum of its ``n`` highest-revenue rows."""
    return top_n(mart, label, n).groupBy("trip_date").agg(
        _total("total_revenue").alias(name)
    )


def top_taxis_daily(taxi_mart: DataFrame, n: int = settings.TOP_TAXIS) -> DataFrame:
    """Daily leaderboard of the ``n`` highest-earning taxis (``unknown`` competes)."""
    return top_n(taxi_mart, "taxi_id", n)


def executive_kpis(
    daily: DataFrame,
    taxi_mart: DataFrame,
    zone_mart: DataFrame,
    top_taxis: int = settings.TOP_TAXIS,
    top_zones: int = settings.TOP_ZONES,
) -> DataFrame:
    """Daily headline figures with the revenue share of the top taxis and zones.

    Divisors are guarded by ``!= 0`` (negative hours still divide); a share
    may exceed 1 because negative revenues are not filtered.  The share
    tables hold one row per day, so joining them does not grow with trips.
    """
    taxis = top_share_sum(taxi_mart, "taxi_id", top_taxis, "_top_taxis")
    zones = top_share_sum(zone_mart, "pickup_community_area", top_zones, "_top_zones")
    base = daily.select("trip_date", "total_revenue", "total_trip_hours")
    joined = base.join(taxis, "trip_date", "left").join(zones, "trip_date", "left")
    rev, hours = F.col("total_revenue"), F.col("total_trip_hours")
    return joined.select(
        "trip_date",
        rev.alias("total_revenue"),
        hours.alias("total_trip_hours"),
        F.when(hours != 0, rev / hours).alias("revenue_per_active_hour"),
        F.when(rev != 0, F.col("_top_taxis") / rev).alias("revenue_share_top_10_taxis"),
        F.when(rev != 0, F.col("_top_zones") / rev).alias("revenue_share_top_3_zones"),
    )


def payment_mix_share(payment_mart: DataFrame) -> DataFrame:
    """Each payment type's share of its day's trips and revenue.

    Day totals come from one aggregate (one row per day) joined back, so no
    day's rows are gathered into one task.
    """
    totals = payment_mart.groupBy("trip_date").agg(
        F.sum("total_trips").alias("_day_trips"),
        _total("total_revenue").alias("_day_revenue"),
    )
    j = payment_mart.join(totals, "trip_date", "left")
    return j.select(
        "trip_date",
        "payment_type",
        "total_trips",
        "total_revenue",
        (F.col("total_trips") / F.col("_day_trips")).alias("trip_share"),
        F.when(F.col("_day_revenue") != 0, F.col("total_revenue") / _d("_day_revenue")).alias("revenue_share"),
    )


def reconciliation(daily: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per (trip_date of the daily mart, mart): trips and revenue differences to the daily mart.

    A day missing from a mart counts its sums as 0.  Sums are per day, so
    every joined table has at most one row per day and mart.
    """
    sums = None
    for name, mart in marts.items():
        s = mart.groupBy("trip_date").agg(
            F.sum("total_trips").alias("_trips"),
            _total("total_revenue").alias("_revenue"),
        ).withColumn("mart", F.lit(name))
        sums = s if sums is None else sums.unionByName(s)
    names = F.array(*[F.lit(n) for n in marts])
    grid = daily.select("trip_date", "total_trips", "total_revenue", F.explode(names).alias("mart"))
    j = grid.join(sums, ["trip_date", "mart"], "left")
    return j.select(
        "trip_date",
        "mart",
        (F.coalesce(F.col("_trips"), F.lit(0)) - F.col("total_trips")).cast("bigint").alias("trips_diff"),
        (F.coalesce(_d("_revenue"), F.lit(0.0)) - F.col("total_revenue")).alias("revenue_diff"),
    )


def reconciliation_failures(recon: DataFrame, daily: DataFrame, tolerance: float = 1e-6, share: float = 1e-12) -> DataFrame:
    """Rows of ``reconciliation`` whose trips differ or whose revenue differs beyond rounding.

    Rounding grows with the sums, so revenue may differ by ``tolerance`` or by
    ``share`` of the day's revenue, whichever is more.
    """
    allowed = F.greatest(F.lit(tolerance), F.abs("total_revenue") * share)
    compared = recon.join(daily.select("trip_date", "total_revenue"), "trip_date", "left")
    return compared.where((F.col("trips_diff") != 0) | (F.abs("revenue_diff") > allowed)).select(recon.columns)


def active_taxis_daily(trips: DataFrame, rsd: float = settings.APPROX_DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-empty taxi ids per day (HyperLogLog++), exact trips.

    The sketch has a fixed size per day, so long histories cost no more
    memory than one day; ``rsd`` is its relative standard deviation.
    """
    taxi = F.nullif(F.col("taxi_id"), F.lit(""))
    return (
        dated(trips)
        .groupBy("trip_date")
        .agg(
            F.approx_count_distinct(taxi, rsd).cast("bigint").alias("active_taxis"),
            F.count(F.lit(1)).cast("bigint").alias("trips"),
        )
    )


def _seconds_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def _hours_between(start: Column, end: Column) -> Column:
    """Hours from one naive time to another, to the microsecond and in no time zone."""
    fraction = lambda c: F.extract(F.lit("SECOND"), c) - F.second(c)
    seconds = F.datediff(end, start) * 86400 + _seconds_of_day(end) - _seconds_of_day(start) + fraction(end) - fraction(start)
    return seconds.cast("double") / 3600


def taxi_shifts(trips: DataFrame, idle_hours: int = settings.SHIFT_IDLE_HOURS) -> DataFrame:
    """Each taxi's trips joined into shifts, with idle time and revenue per hour on shift.

    Two trips are linked when neither starts more than ``idle_hours`` (whole hours) after the
    other ended; a shift is all trips linked directly or through others.  A trip
    without an end, or with one before its start, ends at its start.  Trips without a
    start or a taxi are left out; taxis compare as exact text.

    Trips of a taxi that start in the same ``idle_hours`` of the calendar are always linked, so
    they are summed first, on every partition before the shuffle.  What is then sorted
    per taxi grows with the calendar, not with the taxi's trips.
    """
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    hour = F.datediff(start, F.lit("1970-01-01").cast("date")) * 24 + F.hour(start)
    spans = (
        trips.where(start.isNotNull() & (F.col("taxi_id") != ""))
        .groupBy("taxi_id", F.floor(hour / idle_hours).alias("_span"))
        .agg(
            F.min(start).alias("_first"),
            F.max(F.greatest(start, end)).alias("_last"),
            F.count(F.lit(1)).alias("_trips"),
            _total("fare", "tips").alias("_revenue"),
            _total("trip_seconds").alias("_seconds"),
        )
    )
    by_time = Window.partitionBy("taxi_id").orderBy("_span")
    ended = F.max("_last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = ended.isNull() | (F.col("_first") > ended + F.make_dt_interval(hours=F.lit(idle_hours)))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_shift", F.sum("_opens").over(by_time))
    shifts = numbered.groupBy("taxi_id", "_shift").agg(
        F.min("_first").alias("shift_start"),
        F.max("_last").alias("shift_end"),
        F.sum("_trips").alias("trips"),
        _total("_revenue").alias("total_revenue"),
        (_total("_seconds") / 3600).alias("driving_hours"),
    )
    hours = _hours_between(F.col("shift_start"), F.col("shift_end"))
    return shifts.withColumn("shift_hours", hours).select(
        "taxi_id", "shift_start", "shift_end", "trips", "total_revenue", "shift_hours", "driving_hours",
        F.when(F.col("shift_hours") != 0, F.col("total_revenue") / F.col("shift_hours")).alias("revenue_per_shift_hour"),
    )
