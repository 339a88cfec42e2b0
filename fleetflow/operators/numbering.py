"""Consecutive numbers for the rows of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, order: Sequence[str], work_dir: str) -> DataFrame:
    """Add ``number``, counting from 0 in the given order, without a sort in one task.

    Rows are sorted in ranges, one per task, and written to the new folder ``work_dir``; a task's
    rows count on from those of the tasks before it, of which only the sizes are added up in one place.
    """
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    sorted_rows.write.parquet(work_dir)
    placed = rows.sparkSession.read.schema(sorted_rows.schema).parquet(work_dir).withColumn("_task", F.shiftright("_place", 33))
    sizes = placed.groupBy("_task").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_task")) - F.col("_size")
    starts = F.broadcast(sizes.select("_task", before.alias("_start")))  # one row per task
    row = F.col("_place") - F.shiftleft("_task", 33)
    return placed.join(starts, "_task").withColumn("number", F.col("_start") + row).drop("_place", "_task", "_start")
