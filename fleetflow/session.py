"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from fleetflow import settings

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WORK_KEY = "fleetflow.work.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the pipeline relies on.

    * The time zone is UTC: every trip time is read and written in UTC.
    * Constraint propagation is off: the parsing and key expressions are
      large, and inferring constraints over them costs seconds per query
      while adding nothing (there are no joins it could prune).
    * Tables are compressed with zstd: keys and ids are long hexadecimal text,
      which takes about half the space of the default codec.
    * A task keeps a file open for each of its days, so rows that lie by day
      already are not sorted again (in memory or on disk) to be written by day.
    * Steps whose generated code is too long for Java to compile (8,000 bytes) run as
      several shorter ones: typing and keying lines takes about a third less time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def _conf_get(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is ``fleetflow.work.dir`` when set, else ``spark.checkpoint.dir``.  Only
    when neither is set (a local session, as in tests) does it make a local
    folder and record it in the session, so later calls reuse it.
    """
    base = _conf_get(spark, _WORK_KEY) or _conf_get(spark, _CHECKPOINT_KEY)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_WORK_KEY} or {_CHECKPOINT_KEY} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="fleetflow-")
        spark.conf.set(_WORK_KEY, base)
        try:
            spark.sparkContext.setCheckpointDir(base + "/checkpoints")
        except Exception:
            pass
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/fleetflow/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def clock_or_default(clock: _dt.datetime | None) -> _dt.datetime:
    """The run clock as an aware UTC datetime (the default clock when None)."""
    value = clock or settings.DEFAULT_CLOCK
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
