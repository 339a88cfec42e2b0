"""Jobs over a folder of the feed's tables.

Each job takes a Spark session and a folder holding the feed's tables as
Parquet files (``raw_trips``, ``legacy_trips``, ``api_pages``,
``ingest_state``, ``loaded_trips``) and returns its result as a DataFrame.
Jobs that publish data (staging, the trip table, marts, exports, state)
write it into a fresh run folder under the session's shared folder (see
``fleetflow.session``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow import settings
from fleetflow.operators import checks, columns, load, marts, quality, staging
from fleetflow.operators.partitioning import spread
from fleetflow.plans import marts as plan_marts
from fleetflow.plans import star_schema
from fleetflow.plans.ingest import run_ingest
from fleetflow.plans.load import run_load
from fleetflow.plans.quality_gate import run_quality_gate
from fleetflow.plans.refresh import Layout, run_refresh
from fleetflow.plans.stage import run_stage
from fleetflow.schemas import KEY_FIELDS
from fleetflow.session import clock_or_default, prepare, run_dir
from fleetflow.sources import api_pages, api_source
from fleetflow.sources.layers import write_staging, write_table
from fleetflow.sources.tables import read_raw_table, read_table, table_path
from fleetflow.sources.trip_table import create_trip_table, read_trip_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_trips")


# --- keys, day selection, staging -------------------------------------------


def business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The business key of every raw line: part_file, line_no, business_key."""
    prepare(spark)
    return staging.add_business_key(spread(_raw(spark, folder))).select("part_file", "line_no", "business_key")


def latest_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The seven latest valid raw days with their rank and row count."""
    prepare(spark)
    return staging.latest_days(_raw(spark, folder), settings.DAYS_TO_STAGE)


def stage_recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the seven latest raw days into a staging layer partitioned by day."""
    prepare(spark)
    result = run_stage(_raw(spark, folder), run_dir(spark, "staging") + "/staging", settings.DAYS_TO_STAGE)
    return result.staged


def stage_backfill_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every valid raw day (backfill) into a staging layer partitioned by day."""
    prepare(spark)
    return run_stage(_raw(spark, folder), run_dir(spark, "staging") + "/staging", None).staged


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day and total counts of a staging run over the seven latest days."""
    prepare(spark)
    return run_stage(_raw(spark, folder), run_dir(spark, "staging") + "/staging", settings.DAYS_TO_STAGE).audit


def _threshold_job(spark: SparkSession, folder: str, rank_error: float | None) -> DataFrame:
    prepare(spark)
    lines = spread(staging.valid_days(_raw(spark, folder)))
    kept = staging.keep_first(staging.type_trips(lines), ["dt", "business_key"], ["part_file", "line_no"])
    # The kept rows feed the thresholds, the flags and the report: write them once.
    kept = write_table(kept.select("dt", *settings.OUTLIER_MEASURES), run_dir(spark, "thresholds") + "/kept")
    thresholds = staging.outlier_thresholds(kept, "dt", rank_error=rank_error)
    flagged = staging.add_outlier_flags(kept, "dt", thresholds=thresholds)
    return staging.threshold_report(flagged, thresholds, "dt")


def outlier_thresholds_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily 0.999 thresholds per measure and how many staged trips exceed them."""
    return _threshold_job(spark, folder, None)


def approx_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily 0.999 thresholds (bounded rank error) and the trips above them."""
    return _threshold_job(spark, folder, settings.APPROX_RANK_ERROR)


# --- marts --------------------------------------------------------------------


def _publish_mart(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, run_dir(spark, "marts") + f"/{name}")


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet KPIs per trip day, published as the daily_kpis mart."""
    prepare(spark)
    return _publish_mart(spark, marts.daily_kpis(_trips(spark, folder)), "daily_kpis")


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet KPIs per trip day and hour, published as the hourly_kpis mart."""
    prepare(spark)
    return _publish_mart(spark, marts.hourly_kpis(_trips(spark, folder)), "hourly_kpis")


def taxi_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Productivity per taxi and day, published as the taxi_daily_kpis mart."""
    prepare(spark)
    return _publish_mart(spark, marts.taxi_daily_kpis(_trips(spark, folder)), "taxi_daily_kpis")


def zone_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Productivity per pickup area and day, published as the zone_daily_kpis mart."""
    prepare(spark)
    return _publish_mart(spark, marts.zone_daily_kpis(_trips(spark, folder)), "zone_daily_kpis")


def payment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per payment type and day, published as payment_mix_daily."""
    prepare(spark)
    return _publish_mart(spark, marts.payment_mix_daily(_trips(spark, folder)), "payment_mix_daily")


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily headline figures and revenue concentration, built after its three input marts."""
    prepare(spark)
    trips = _trips(spark, folder)
    root = run_dir(spark, "marts")
    daily = write_table(marts.daily_kpis(trips), f"{root}/daily_kpis")
    taxi = write_table(marts.taxi_daily_kpis(trips), f"{root}/taxi_daily_kpis")
    zone = write_table(marts.zone_daily_kpis(trips), f"{root}/zone_daily_kpis")
    return write_table(marts.executive_kpis(daily, taxi, zone), f"{root}/executive_kpis")


def top_taxis_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-earning taxis of each day with rank and revenue."""
    prepare(spark)
    return marts.top_taxis_daily(marts.taxi_daily_kpis(_trips(spark, folder)))


def taxi_shifts(spark: SparkSession, folder: str, idle_hours: int = settings.SHIFT_IDLE_HOURS) -> DataFrame:
    """Each taxi's trips joined into work shifts, with revenue per hour on shift."""
    prepare(spark)
    return _publish_mart(spark, marts.taxi_shifts(_trips(spark, folder), idle_hours), "taxi_shifts")


def payment_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment type's share of the day's trips and revenue."""
    prepare(spark)
    return marts.payment_mix_share(marts.payment_mix_daily(_trips(spark, folder)))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Differences of the hourly, taxi, zone and payment marts to the daily mart; fails on any."""
    prepare(spark)
    trips = _trips(spark, folder)
    daily = marts.daily_kpis(trips)
    others = {
        "hourly_kpis": marts.hourly_kpis(trips),
        "taxi_daily_kpis": marts.taxi_daily_kpis(trips),
        "zone_daily_kpis": marts.zone_daily_kpis(trips),
        "payment_mix_daily": marts.payment_mix_daily(trips),
    }
    recon = write_table(marts.reconciliation(daily, others), run_dir(spark, "reconciliation") + "/result")
    bad = marts.reconciliation_failures(recon, daily).limit(5).collect()
    if bad:
        raise ValueError(f"marts do not add up to daily_kpis: {[r.asDict() for r in bad]}")
    return recon


def approx_active_taxis_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active taxis per day with exact trip counts."""
    prepare(spark)
    return marts.active_taxis_daily(_trips(spark, folder))


# --- foreign export, feeds, quality -------------------------------------------


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The foreign export with snake-case column names (leftmost wins on a clash)."""
    prepare(spark)
    return columns.normalize_columns(read_table(spark, folder, "legacy_trips"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer and the renamed foreign export as one feed, aligned by name."""
    prepare(spark)
    legacy = columns.normalize_columns(read_table(spark, folder, "legacy_trips"))
    return columns.union_by_name(_raw(spark, folder), legacy)


def stage_legacy_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the foreign export by start day into a staging layer partitioned by day."""
    prepare(spark)
    legacy = columns.normalize_columns(read_table(spark, folder, "legacy_trips")).drop("export_batch_id")
    base = run_dir(spark, "legacy-staging")
    staged = staging.stage_by_start_day(legacy, work_dir=base + "/kept")
    return write_staging(staged, base + "/staging", by="trip_date")


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with unparseable fields, set aside in a quarantine table with reasons."""
    prepare(spark)
    flagged = quality.invalid_reasons(_raw(spark, folder))
    kept = write_table(flagged, run_dir(spark, "quarantine") + "/quarantine")
    return kept.select("part_file", "line_no", "dt", "reasons")


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Trips delivered more than once with differing non-key fields."""
    prepare(spark)
    return quality.conflicting_redeliveries(_raw(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw day, lines that came in later files and how many of them were new trips."""
    prepare(spark)
    return quality.late_arrivals(_raw(spark, folder))


# Key fields that an audit compares with the ones in use.
KEY_CHOICES = {
    "seven_fields": KEY_FIELDS,
    "without_fare": tuple(f for f in KEY_FIELDS if f != "fare"),
    "trip_id": ("trip_id",),
}


def key_fields_audit(spark: SparkSession, folder: str, choices: Mapping[str, Sequence[str]] = KEY_CHOICES) -> DataFrame:
    """Per raw day and choice of key fields, how many trips a key merges and how many it splits."""
    prepare(spark)
    keyed = quality.key_choices(spread(staging.valid_days(_raw(spark, folder))), choices)
    # Two groupings read the keys: hash every line once.
    return quality.key_audit(write_table(keyed, run_dir(spark, "key-audit") + "/keys"))


def load_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw days whose trips never reached the trip table, and which of them need a backfill."""
    prepare(spark)
    raw = _raw(spark, folder)
    staged = staging.add_business_key(spread(staging.valid_days(raw))).select("dt", "business_key").distinct()
    return quality.load_gaps(staged, _trips(spark, folder), staging.latest_day_names(raw))


# --- load ---------------------------------------------------------------------


def _load_recent(spark: SparkSession, folder: str, clock: _dt.datetime | None = None, change_log: str | None = None):
    base = run_dir(spark, "load")
    stage = run_stage(_raw(spark, folder), base + "/staging", settings.DAYS_TO_STAGE)
    return run_load(
        stage.staged,
        base + "/trips",
        clock_or_default(clock),
        base + "/work",
        initial=_trips(spark, folder),
        change_log=change_log,
    )


def load_upsert_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the seven latest staged days into the trip table; the whole table after."""
    prepare(spark)
    return _load_recent(spark, folder).table


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one load run: days, rows attempted, keys inserted and updated."""
    prepare(spark)
    return _load_recent(spark, folder).audit


def load_change_log(spark: SparkSession, folder: str, clock: _dt.datetime | None = None) -> DataFrame:
    """For every trip that a load wrote, which columns changed and which lost their value."""
    prepare(spark)
    log = run_dir(spark, "changes") + "/log"
    _load_recent(spark, folder, clock, log)
    run = F.lit(clock_or_default(clock)).cast("timestamp")
    logged = "business_key string, change string, changed_columns string, lost_columns string, loaded_at timestamp"
    return spark.read.schema(logged).parquet(log).where(F.col("loaded_at") == run).drop("loaded_at")


def load_latest_versions(spark: SparkSession, folder: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Replace trips by their last delivered version, matched by the source's trip id."""
    prepare(spark)
    base = run_dir(spark, "versions")
    lines = load.latest_versions(spread(staging.valid_days(_raw(spark, folder)).drop("pickup_centroid_location")))
    # Typed and conformed in one plan, the expressions outgrow what Spark compiles: write in between.
    typed = write_table(staging.add_calendar(staging.type_trips(lines)), f"{base}/typed")
    table = load.replace_versions(_trips(spark, folder), load.conform(typed), clock_or_default(clock))
    create_trip_table(spark, f"{base}/trips", table)
    return read_trip_table(spark, f"{base}/trips").drop(*[f"outlier_{m}" for m in settings.OUTLIER_MEASURES])


# --- ingest ---------------------------------------------------------------------


def api_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded page offset: attempts, failures by status, rows delivered."""
    prepare(spark)
    return api_pages.page_audit(read_table(spark, folder, "api_pages"))


def _ingest(spark: SparkSession, folder: str, first_run: bool, clock: _dt.datetime | None = None):
    base = run_dir(spark, "ingest")
    return run_ingest(
        read_table(spark, folder, "api_pages"),
        None if first_run else read_table(spark, folder, "ingest_state"),
        base + "/raw",
        base + "/state",
        clock_or_default(clock),
        earlier_raw=None if first_run else _raw(spark, folder),
    )


def ingest_api_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Append the pages' rows from the saved cursor minus six hours to the raw layer."""
    prepare(spark)
    return _ingest(spark, folder, first_run=False).lines


def ingest_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """First ingest with no cursor: the last 60 days of the pages into a new raw layer."""
    prepare(spark)
    return _ingest(spark, folder, first_run=True).lines


def ingest_watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor record an incremental ingest saves after its raw write."""
    prepare(spark)
    return _ingest(spark, folder, first_run=False).state


NIGHTS = tuple(settings.DEFAULT_CLOCK + _dt.timedelta(days=n) for n in range(3))


def ingest_nightly_runs(spark: SparkSession, folder: str, clocks: Sequence[_dt.datetime] = NIGHTS) -> DataFrame:
    """Ingest runs on one raw layer, each from the cursor that the run before saved; one row per run."""
    prepare(spark)
    base = run_dir(spark, "nightly")
    pages, log, earlier = (read_table(spark, folder, "api_pages"), read_table(spark, folder, "ingest_state"), _raw(spark, folder))
    runs = []
    for clock in map(clock_or_default, clocks):
        done = run_ingest(pages, log, f"{base}/raw", f"{base}/state", clock, earlier_raw=earlier, before=clock)
        runs.append(done.state.withColumn("lower_bound", F.lit(done.bound)))
    return reduce(DataFrame.unionByName, runs).select("last_run_utc", "lower_bound", "last_watermark", "rows_downloaded")


# --- marts build and export -------------------------------------------------------


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six marts from the trip table; rows written per mart."""
    prepare(spark)
    result = plan_marts.build_marts(_trips(spark, folder), run_dir(spark, "marts"))
    return plan_marts.counts_frame(spark, ["mart", "row_count"], list(result.row_counts.items()))


def refresh_touched_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven latest days, then recompute only the days the load changed in each mart; one row per mart and day."""
    prepare(spark)
    base = run_dir(spark, "touched-marts")
    create_trip_table(spark, f"{base}/trips", _trips(spark, folder))
    plan_marts.refresh_marts(spark, f"{base}/trips", f"{base}/marts")
    stage = run_stage(_raw(spark, folder), f"{base}/staging", settings.DAYS_TO_STAGE)
    run_load(stage.staged, f"{base}/trips", clock_or_default(None), f"{base}/work")
    return plan_marts.refreshed_days(plan_marts.refresh_marts(spark, f"{base}/trips", f"{base}/marts"))


def data_quality_gate(spark: SparkSession, folder: str, blocking: Sequence[str] = ()) -> DataFrame:
    """Check the trip table, store the failing trips, and report failures per day; ``blocking`` checks stop the job."""
    prepare(spark)
    trips = _trips(spark, folder)
    run_quality_gate(trips, run_dir(spark, "quality") + "/failures", blocking)
    return checks.failures_by_day(trips)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table as facts and dimensions; the facts joined back to their labels."""
    prepare(spark)
    base = run_dir(spark, "star")
    return star_schema.labelled_facts(star_schema.build_star_schema(_trips(spark, folder), f"{base}/star", f"{base}/work"))


def _exported(spark: SparkSession, folder: str):
    base = run_dir(spark, "export")
    result = plan_marts.build_marts(_trips(spark, folder), base + "/marts")
    return base, result, plan_marts.export_marts(result, base + "/exports")


def export_marts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six marts as CSV folders; rows exported per mart."""
    prepare(spark)
    _, _, exported = _exported(spark, folder)
    return plan_marts.counts_frame(spark, ["mart", "rows_exported"], list(exported.items()))


def export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows found in each exported CSV folder against the mart's row count."""
    prepare(spark)
    base, result, _ = _exported(spark, folder)
    found = plan_marts.exported_rows(spark, base + "/exports")
    rows = [(name, found[name], result.row_counts[name]) for name in result.row_counts]
    return plan_marts.counts_frame(spark, ["mart", "rows_written", "rows_expected"], rows)


# --- the whole refresh ------------------------------------------------------------


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, stage the seven latest days, upsert, rebuild marts, export; the trip table after."""
    prepare(spark)
    result = run_refresh(
        read_table(spark, folder, "api_pages"),
        read_table(spark, folder, "ingest_state"),
        Layout.under(run_dir(spark, "refresh")),
        clock_or_default(None),
        earlier_raw=_raw(spark, folder),
        initial_trips=_trips(spark, folder),
    )
    return result.load.table


# --- live source ------------------------------------------------------------------


def api_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The API source's paging and retries, replaying the recorded responses of the pull.

    The recorded pull has one time slice starting at its recorded bound;
    failed attempts are retried without waiting.
    """
    prepare(spark)
    api_source.register(spark)
    pages = read_table(spark, folder, "api_pages")
    bound = pages.select(F.min("start_bound")).first()[0]
    return (
        spark.read.format(api_source.SOURCE_NAME)
        .option("start", bound)
        .option("transport", "recorded:" + table_path(folder, "api_pages"))
        .option("backoff_min", "0")
        .load()
    )
