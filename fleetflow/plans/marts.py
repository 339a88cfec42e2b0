"""Building the six marts from the trip table, keeping them up to date, and exporting them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetflow.operators import marts
from fleetflow.schemas import MART_INPUT_COLUMNS, MART_NAMES
from fleetflow.sources import dated_table
from fleetflow.sources.csv_export import export_csv, read_csv_export
from fleetflow.sources.trip_table import read_trip_table


@dataclass
class MartsResult:
    marts: dict[str, DataFrame]  # each mart as written
    row_counts: dict[str, int]  # rows written per mart
    dates: Sequence[_dt.date | None] | None = None  # the days written (None: all)


def check_columns(trips: DataFrame, required=MART_INPUT_COLUMNS) -> None:
    """Fail when the trip table lacks a column the marts need."""
    missing = [c for c in required if c not in trips.columns]
    if missing:
        raise ValueError(f"trip table lacks columns needed by the marts: {missing}")


BASE_MARTS = {
    "daily_kpis": marts.daily_kpis,
    "hourly_kpis": marts.hourly_kpis,
    "taxi_daily_kpis": marts.taxi_daily_kpis,
    "zone_daily_kpis": marts.zone_daily_kpis,
    "payment_mix_daily": marts.payment_mix_daily,
}


def build_marts(
    trips: DataFrame, root: str, dates: Sequence[_dt.date | None] | None = None, source: int | None = None
) -> MartsResult:
    """Write the six marts under ``root/<name>``, replacing all their days or only ``dates``.

    The five base marts each aggregate the trip table, of which only the given dates are
    read; ``executive_kpis`` is built afterwards from the new daily, taxi and zone
    rows.  All are written before the first is committed, and row counts are observed
    during the writes.  ``source`` is the trip table's commit that the marts now follow.
    """
    check_columns(trips)
    spark = trips.sparkSession
    if dates is not None:
        trips = trips.where(dated_table.on_dates(dates))
    folders: dict[str, str] = {}
    counts: dict[str, int] = {}
    schemas: dict[str, StructType] = {}

    def write(name: str, rows: DataFrame) -> None:
        folders[name], counts[name] = dated_table.write(rows, f"{root}/{name}")
        schemas[name] = rows.schema

    for name, build in BASE_MARTS.items():
        write(name, build(trips))
    new = {name: dated_table.read_folder(spark, f"{root}/{name}", folders[name], schemas[name]) for name in BASE_MARTS}
    write("executive_kpis", marts.executive_kpis(new["daily_kpis"], new["taxi_daily_kpis"], new["zone_daily_kpis"]))
    for name in MART_NAMES:
        dated_table.commit(spark, f"{root}/{name}", folders[name], dates, source)
    stored = {name: dated_table.read(spark, f"{root}/{name}", schemas[name]) for name in MART_NAMES}
    return MartsResult(stored, {name: counts[name] for name in MART_NAMES}, dates)


def refresh_marts(spark: SparkSession, trips_path: str, root: str) -> MartsResult:
    """Bring the marts under ``root`` up to date with the trip table, day by day.

    Recomputed are the days that the table replaced since the marts last followed
    it, also by loads whose refresh never ran or was stopped; all days if
    marts are missing or were built from elsewhere.
    """
    followed = [dated_table.last_source(spark, f"{root}/{name}") for name in MART_NAMES]
    since = None if None in followed else min(followed)
    number, dates = dated_table.changed_dates(spark, trips_path, since)
    return build_marts(read_trip_table(spark, trips_path), root, dates, number)


def refreshed_days(result: MartsResult) -> DataFrame:
    """One row per mart and refreshed day: its rows and their revenue (0 and NULL for a day without trips)."""
    days = [(name, day) for name in MART_NAMES for day in result.dates or [] if day is not None]
    spark = result.marts["daily_kpis"].sparkSession
    per_day = [
        mart.where(dated_table.on_dates(result.dates or [])).groupBy("trip_date").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("total_revenue").alias("total_revenue")
        ).withColumn("mart", F.lit(name))
        for name, mart in result.marts.items()
    ]
    found = spark.createDataFrame(days, "mart string, trip_date date").join(reduce(DataFrame.unionByName, per_day), ["mart", "trip_date"], "left")
    return found.select("mart", "trip_date", F.coalesce("rows", F.lit(0)).alias("row_count"), "total_revenue")


def export_marts(result: MartsResult, root: str) -> dict[str, int]:
    """Write each mart to ``root/<name>`` as CSV; returns data rows exported per mart."""
    return {name: export_csv(df, f"{root}/{name}") for name, df in result.marts.items()}


def exported_rows(spark: SparkSession, root: str, names=MART_NAMES) -> dict[str, int]:
    """Data rows found in each exported mart folder, read back from storage."""
    return {name: read_csv_export(spark, f"{root}/{name}").count() for name in names}


def counts_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A small report table (one row per mart) from counts gathered during a run."""
    return spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i == 0 else 'bigint'}" for i, c in enumerate(columns)))
