"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ledgerline.schemas import DEFAULT_RUN_INSTANT

# Settings the jobs are designed for: adaptive execution re-plans joins with
# runtime sizes (small lookups become broadcasts), splits skewed join
# partitions (a hot buyer or postal code) and coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Jobs write their
    stage tables, lookups and table versions below it; it must be visible
    to every executor (HDFS or an object store on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return root


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh folder name below the working root for one run's outputs."""
    return os.path.join(work_root(spark), "ledgerline", f"{prefix}-{uuid.uuid4().hex}")


def parse_instant(value: str | datetime | None) -> datetime:
    """The run instant as an aware UTC datetime (default 2026-01-01T00:00Z)."""
    if value is None:
        value = DEFAULT_RUN_INSTANT
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
