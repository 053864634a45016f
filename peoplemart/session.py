"""Spark session settings and shared storage locations."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

# Fixes the run date for jobs that are given none, so that saved extracts can
# be processed again as of the day they were cut.
AS_OF_VARIABLE = "PEOPLEMART_AS_OF"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "peoplemart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Dates and timestamps are handled in UTC, adaptive execution re-plans
    joins and shuffles at runtime, and partition overwrites replace only the
    partitions a write touches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the catalog's stored tables (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder used to cut lineage, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session and makes it the context's
    checkpoint directory when none is set yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def as_date(value: dt.date | str | None = None) -> dt.date:
    """The run date: what a caller gives, else ``PEOPLEMART_AS_OF``, else today (UTC)."""
    value = value or os.environ.get(AS_OF_VARIABLE) or dt.datetime.now(dt.timezone.utc)
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def load_time(value: dt.datetime | None = None) -> dt.datetime:
    """The time stamped on loaded rows: what a caller gives, else the start of a fixed run date, else now."""
    if value is not None:
        return value
    if os.environ.get(AS_OF_VARIABLE):
        return dt.datetime.combine(as_date(), dt.time(0), tzinfo=dt.timezone.utc)
    return dt.datetime.now(dt.timezone.utc)


def settle(df):
    """Compute a small intermediate result once for several consumers.

    With a checkpoint folder configured the result is checkpointed there
    (lineage cut, safe against lost executors); otherwise it is persisted in
    memory and on disk, and rebuilt from lineage if a block is lost.
    """
    from pyspark import StorageLevel
    spark = df.sparkSession
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
