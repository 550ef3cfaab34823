"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing small
# shuffles, splitting skewed join partitions) and dynamic partition
# overwrite so that a write replaces only the partitions it holds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batch jobs need no web UI; pass {"spark.ui.enabled": "true"} to get one.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "flowmetrics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it.  Only a
    local-mode session without the setting (tests, a laptop) gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="flowmetrics-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set("spark.checkpoint.dir", os.path.join(folder, "checkpoints"))
    return os.path.join(folder, "checkpoints")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
