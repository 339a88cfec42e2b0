"""Parquet layers the pipeline writes: staging by day, marts, state log.

Writes replace only what they own: staging replaces the days it staged
(dynamic partition overwrite), a mart replaces its own folder.  Each writer
returns the written data read back, which also cuts the lineage of what
comes next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow.schemas import STAGED_COLUMNS, STAGED_SCHEMA


def write_staging(staged: DataFrame, root: str, by: str = "dt", dealt: bool = False) -> DataFrame:
    """Write staged rows as Parquet partitioned by day, replacing only those days.

    Adaptive execution deals each day to as many tasks as its size needs, so a
    backfill leaves few files a day.  Rows that are ``dealt`` out by day already are
    written as they lie.
    """
    (
        (staged if dealt else staged.hint("rebalance", by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(root)
    )
    return read_staging(staged.sparkSession, root, staged.schema if by != "dt" or len(staged.columns) > len(STAGED_COLUMNS) else None)


def read_staging(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All staged days; the day column stays text."""
    if schema is None:
        return spark.read.schema(STAGED_SCHEMA).parquet(root).select(*STAGED_COLUMNS)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one Parquet table at ``path``, replacing an earlier version."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
