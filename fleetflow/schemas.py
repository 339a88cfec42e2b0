"""Column lists and schemas of the trip feed, the staging layer and the trip table."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen feed fields the pipeline uses, plus the pickup point, in feed order.
FEED_FIELDS = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_location",
)

# The raw layer: directory day, arrival position (file name, line), then the
# feed fields, all as the text received.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
)

# Fields of the business key, in hashing order.
KEY_FIELDS = (
    "trip_start_timestamp",
    "trip_end_timestamp",
    "taxi_id",
    "pickup_community_area",
    "dropoff_community_area",
    "trip_miles",
    "fare",
)

# Staging layer columns, in order.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("business_key", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampType()),
        T.StructField("trip_end_timestamp", T.TimestampType()),
        T.StructField("trip_seconds", T.DoubleType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_community_area", T.StringType()),
        T.StructField("dropoff_community_area", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("tolls", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("trip_total", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("outlier_trip_miles", T.BooleanType()),
        T.StructField("outlier_fare", T.BooleanType()),
        T.StructField("outlier_trip_seconds", T.BooleanType()),
    ]
)
STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

# The trip table: one row per business key.
TRIP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("business_key", T.StringType(), False),
        T.StructField("trip_start_timestamp", T.TimestampNTZType()),
        T.StructField("trip_end_timestamp", T.TimestampNTZType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("trip_seconds", T.DoubleType()),
        T.StructField("pickup_community_area", T.StringType()),
        T.StructField("dropoff_community_area", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("extras", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("outlier_trip_miles", T.BooleanType()),
        T.StructField("outlier_fare", T.BooleanType()),
        T.StructField("outlier_trip_seconds", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_TABLE_SCHEMA.fields)

# Columns added to the trip table after its first version, with their length
# limits where the column is text (None for numbers).
LATER_COLUMNS = (
    ("taxi_id", T.StringType(), 64),
    ("payment_type", T.StringType(), 64),
    ("company", T.StringType(), 128),
    ("trip_id", T.StringType(), 64),
    ("trip_total", T.DoubleType(), None),
    ("extras", T.DoubleType(), None),
    ("tolls", T.DoubleType(), None),
)

# Columns the marts need from the trip table.
MART_INPUT_COLUMNS = (
    "trip_date",
    "trip_hour",
    "fare",
    "tips",
    "trip_seconds",
    "taxi_id",
    "pickup_community_area",
    "payment_type",
)

# Mart names in build order; executive_kpis reads daily, taxi and zone marts.
MART_NAMES = (
    "daily_kpis",
    "hourly_kpis",
    "taxi_daily_kpis",
    "zone_daily_kpis",
    "payment_mix_daily",
    "executive_kpis",
)

# The ingest cursor log.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_watermark", T.TimestampType()),
        T.StructField("last_run_utc", T.TimestampType()),
        T.StructField("rows_downloaded", T.LongType()),
    ]
)
