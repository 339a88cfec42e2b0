"""The trip table as a star schema: a fact table of keys and measures, and five dimensions.

Labels get their keys from dictionaries that are kept between runs: a label keeps
its key for good, and new labels count on from the highest one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.marts import bucket
from fleetflow.operators.numbering import number_rows
from fleetflow.sources.dated_table import path_exists
from fleetflow.sources.layers import write_table

# Dimension -> the trip columns that hold its labels.
LABELS = {
    "taxi": ["taxi_id"],
    "area": ["pickup_community_area", "dropoff_community_area"],
    "payment_type": ["payment_type"],
    "company": ["company"],
}
# Key column of each label column in the fact table.
KEYS = {
    "taxi_id": "taxi_key",
    "pickup_community_area": "pickup_area_key",
    "dropoff_community_area": "dropoff_area_key",
    "payment_type": "payment_type_key",
    "company": "company_key",
}
MEASURES = ["trip_miles", "fare", "tips", "trip_seconds"]


@dataclass
class StarSchema:
    facts: DataFrame  # business_key, trip_date, a key per label column, the measures
    dimensions: dict[str, DataFrame]  # taxi, area, payment_type, company: key, label; date: trip_date, weekday, is_weekend


def keyed_labels(labels: DataFrame, path: str, work_dir: str) -> DataFrame:
    """``key`` and ``label`` of the dictionary at ``path``, after adding those of ``labels`` that it lacks.

    New keys follow the order of the labels, so equal tables give equal dictionaries.  A
    stopped run may leave some of its labels behind; they keep the keys they got.
    """
    spark, schema = labels.sparkSession, "key bigint, label string"
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    first = 1 + (stored.agg(F.max("key")).first()[0] or 0)
    new = number_rows(labels.distinct().join(stored, "label", "left_anti"), ["label"], work_dir)
    new.select((F.col("number") + first).alias("key"), "label").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def build_star_schema(trips: DataFrame, root: str, work_dir: str) -> StarSchema:
    """Write the five dimensions and the fact table under ``root``; every trip gives one fact.

    Missing and empty labels read ``unknown``.  Labels are compared exactly.  Few labels are
    sent to all tasks, many are joined by shuffle; adaptive execution measures them and splits busy ones.
    """
    dates = trips.where("trip_date IS NOT NULL").select("trip_date").distinct()
    weekday = F.weekday("trip_date")
    dates = dates.select("trip_date", weekday.cast("int").alias("weekday"), (weekday >= 5).alias("is_weekend"))
    dimensions = {"date": write_table(dates, f"{root}/date")}
    facts = trips.select("business_key", "trip_date", *[bucket(c).alias(c) for c in KEYS], *MEASURES)
    for name, columns in LABELS.items():
        labels = facts.select(F.explode(F.array(*columns)).alias("label"))
        dimensions[name] = keyed_labels(labels, f"{root}/{name}", f"{work_dir}/{name}")
        for column in columns:
            keys = dimensions[name].select(F.col("key").alias(KEYS[column]), F.col("label").alias(column))
            facts = facts.join(keys, column)
    return StarSchema(write_table(facts.select("business_key", "trip_date", *KEYS.values(), *MEASURES), f"{root}/facts"), dimensions)


def labelled_facts(star: StarSchema) -> DataFrame:
    """The facts with each key followed by its label."""
    rows = star.facts
    for name, columns in LABELS.items():
        for column in columns:
            keys = star.dimensions[name].select(F.col("key").alias(KEYS[column]), F.col("label").alias(column))
            rows = rows.join(keys, KEYS[column])
    return rows.select("business_key", "trip_date", *[c for label, key in KEYS.items() for c in (key, label)], *MEASURES)
