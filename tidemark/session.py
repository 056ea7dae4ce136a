"""Session helpers: a tuned SparkSession and the shared folder used for stored layers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create or reuse a SparkSession with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Tables that lie by series can then be joined by series, year and period without a shuffle.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for stored layers and lineage cuts.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh folder is created and registered as the checkpoint folder; on
    a cluster an unset checkpoint folder is an error, because machine-local folders
    are not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage "
        "(for example an object-store or HDFS path) before running tidemark jobs"
    )
