"""Whether downloaded files lie in storage as their listing describes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.common import keep_greatest

DOWNLOAD_KEY = ["file_name", "ingestion_run_id"]


def _earlier_runs(landed: DataFrame) -> DataFrame:
    """When each content of a file was first written, and when first by any other run than that one."""
    content = ["file_name", "content_md5"]
    by_run = landed.where(F.col("content_md5").isNotNull()).groupBy(*content, "ingestion_run_id").agg(F.min("written_at").alias("written_at"))
    first = F.min(F.struct("written_at", "ingestion_run_id")).over(Window.partitionBy(*content))
    other = F.when(F.col("ingestion_run_id") != F.col("first.ingestion_run_id"), F.col("written_at"))
    return by_run.withColumn("first", first).groupBy(*content).agg(F.min("first").alias("first"), F.min(other).alias("other_written_at"))


def verify_landed_files(audit: DataFrame, landed: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per file and run that logged a download or left a file in storage.

    ``sizes`` gives the listed size of each file version.  ``status`` is the first of these
    that applies: NOT_LOGGED, MISSING, UNVERIFIED (a size is unknown), SIZE_MISMATCH, OK.
    ``refetched`` tells that an earlier run had already stored the same content.
    """
    known = F.col("file_name").isNotNull() & F.col("ingestion_run_id").isNotNull()
    good = audit.where(known & (F.col("status") == "SUCCESS"))
    logged = keep_greatest(good, DOWNLOAD_KEY, ["downloaded_at_utc", "source_modified_at"]).withColumn("logged", F.lit(True))
    stored = keep_greatest(landed.where(known), DOWNLOAD_KEY, ["written_at", "landing_id", "size_bytes", "content_md5"])
    stored = stored.withColumnRenamed("size_bytes", "stored_bytes")
    expected = sizes.withColumnRenamed("size_bytes", "expected_bytes")
    files = (
        logged.join(stored, DOWNLOAD_KEY, "full")
        .join(expected, ["file_name", "source_modified_at"], "left")
        .join(_earlier_runs(landed.where(known)), ["file_name", "content_md5"], "left")
    )
    status = (
        F.when(F.col("logged").isNull(), "NOT_LOGGED")
        .when(F.col("landing_id").isNull(), "MISSING")
        .when(F.col("expected_bytes").isNull() | F.col("stored_bytes").isNull(), "UNVERIFIED")
        .when(F.col("expected_bytes") != F.col("stored_bytes"), "SIZE_MISMATCH")
        .otherwise("OK")
    )
    own_first = F.col("first.ingestion_run_id") == F.col("ingestion_run_id")
    before = F.when(own_first, F.col("other_written_at")).otherwise(F.col("first.written_at"))
    refetched = F.coalesce(before < F.col("written_at"), F.lit(False))
    return files.select(*DOWNLOAD_KEY, "source_modified_at", "expected_bytes", "stored_bytes", status.alias("status"), refetched.alias("refetched"))
