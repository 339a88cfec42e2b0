"""Parquet tables whose trip dates are replaced whole, and for all readers at once.

Every write goes to a folder of its own.  It counts only when one small file in
``_commits`` names the dates that the folder holds from now on, so a run
that stops at any step leaves the table as it was.  Readers take each date from the
folder named last for it; a table read before a write stays as it was read.
Older folders are not deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS = "_commits"
# ``source`` is the commit of another table up to which the written rows follow it.
COMMIT_SCHEMA = "number bigint, folder string, trip_date date, every_date boolean, source bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def on_dates(dates: Iterable[_dt.date | None]) -> Column:
    """True for rows of the given trip dates, NULL included."""
    days = set(dates)
    found = F.coalesce(F.col("trip_date").isin([d for d in days if d is not None]), F.lit(False))
    return found | F.col("trip_date").isNull() if None in days else found


def _commits(spark: SparkSession, root: str) -> list:
    """The commits since the last one of all dates, in order: one row per date and write."""
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}").orderBy("number").collect()
    start = max((r.number for r in rows if r.every_date), default=0)
    return [r for r in rows if r.number >= start]


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a table has ever been committed at ``root``."""
    return path_exists(spark, f"{root}/{COMMITS}")


def read_folder(spark: SparkSession, root: str, folder: str, schema: StructType) -> DataFrame:
    """The rows of one write, committed or not."""
    return spark.read.schema(schema).parquet(f"{root}/folder={folder}")


def last_source(spark: SparkSession, root: str) -> int | None:
    """The ``source`` of the last commit (None without one)."""
    return max(_commits(spark, root), key=lambda r: r.number).source if exists(spark, root) else None


def changed_dates(spark: SparkSession, root: str, since: int | None) -> tuple[int, list[_dt.date | None] | None]:
    """The last commit, and the dates written after commit ``since``; None instead of dates if it may be any."""
    rows = _commits(spark, root)
    newer = [r for r in rows if since is None or r.number > since]
    every = since is None or any(r.every_date for r in newer)
    return rows[-1].number, None if every else sorted({r.trip_date for r in newer}, key=str)


def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table as last committed, with the columns of ``schema`` (those a folder lacks are NULL)."""
    whole, owner = "", {}
    for row in _commits(spark, root):
        if row.every_date:
            whole = row.folder
        else:
            owner[row.trip_date] = row.folder
    folders = {whole, *owner.values()} - {""}
    rows = spark.read.schema(StructType([*schema.fields, StructField("folder", StringType())])).option("basePath", root)
    date = F.coalesce(F.col("trip_date").cast("string"), F.lit(""))
    owned = F.concat("folder", F.lit("/"), date).isin([f"{folder}/{day or ''}" for day, folder in owner.items()])
    current = ((F.col("folder") == whole) & ~on_dates(owner)) | owned
    return rows.parquet(*[f"{root}/folder={folder}" for folder in sorted(folders)]).where(current).select(*schema.fieldNames())


def write(rows: DataFrame, root: str, partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """Write rows to a new folder that no reader sees yet; returns its name and the row count."""
    folder, seen = f"w{uuid.uuid4().hex}", Observation("rows")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(f"{root}/folder={folder}")
    return folder, seen.get.get("rows", 0)


def commit(
    spark: SparkSession, root: str, folder: str, dates: Iterable[_dt.date | None] | None = None, source: int | None = None
) -> None:
    """From now on, take the given trip dates (all when None) from ``folder``; a date without rows there is empty."""
    number = 1 + max((r.number for r in _commits(spark, root)), default=0) if exists(spark, root) else 1
    rows = [(number, folder, None, True, source)] if dates is None else [(number, folder, day, False, source) for day in set(dates)]
    if rows:
        # One task writes one file, which appears whole or not at all.
        spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
