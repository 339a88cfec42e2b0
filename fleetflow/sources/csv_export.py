"""CSV extracts of the marts for BI tools: one folder per mart.

Each folder holds a header row with the mart's columns in order; fields with
commas or quotes are quoted with quotes doubled; NULL is an empty field;
white space is kept; rows have no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def export_csv(df: DataFrame, folder: str) -> int:
    """Write ``df`` as a CSV folder, replacing an earlier export; returns data rows written."""
    seen = Observation("export")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)
    return int(seen.get.get("rows", 0))


def read_csv_export(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an exported folder back (header lines excluded)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(folder)
