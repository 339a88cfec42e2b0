"""Tables and checkpoints in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session without it gets a temporary one."""
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return folder.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """The same rows, read from a checkpoint in the shared folder."""
    folder = shared_folder(rows.sparkSession)
    if not rows.sparkSession.sparkContext.getCheckpointDir():
        rows.sparkSession.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def write_and_read(rows: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to a new folder inside the shared one and read again."""
    path = f"{shared_folder(rows.sparkSession)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
