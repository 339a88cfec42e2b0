"""Reading the feed's tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow.schemas import RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_table(spark: SparkSession, folder: str, name: str = "raw_trips") -> DataFrame:
    """Raw lines kept as a table (dt, part_file, line_no and the feed fields as text)."""
    df = read_table(spark, folder, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
