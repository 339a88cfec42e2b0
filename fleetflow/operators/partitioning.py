"""Spreading CPU-heavy work over the cluster when its input is poorly split."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Parsing and hashing raw lines costs far more CPU than reading them, but a
    scan yields one task per split, and a large gzip file or a single-row-
    group Parquet file is one split.  When the input already has at least
    ``min_partitions`` (default: the cluster's parallelism) partitions, it is
    returned unchanged and no shuffle is added.
    """
    spark = df.sparkSession
    try:
        want = min_partitions or spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    return df if have >= want else df.repartition(want)
