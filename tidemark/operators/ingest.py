"""Ingestion bookkeeping over the download audit log.

The audit log holds one row per download attempt.  These operators find each file's
last good version, classify listed files against it, summarise runs and find files
that keep failing.  All of them are aggregates with map-side combining, so a file
that accounts for a large share of attempts never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.common import keep_greatest

SUCCESS = "SUCCESS"
FAILED = "FAILED"

NEW = "NEW"
UNKNOWN = "UNKNOWN"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"

AUDIT_COLUMNS = [
    "file_name",
    "source_url",
    "source_modified_at",
    "downloaded_at_utc",
    "http_status",
    "status",
    "change_type",
    "error_message",
    "ingestion_run_id",
]

CHANGE_COLUMNS = [
    "listing_id",
    "file_name",
    "source_url",
    "source_modified_at",
    "prev_modified_at",
    "change_type",
    "to_fetch",
]



def latest_version(audit: DataFrame) -> DataFrame:
    """Each file's last successful download: greatest source_modified_at, then greatest
    downloaded_at_utc (NULLs last in both).  Files that never succeeded are absent."""
    good = audit.where((F.col("status") == SUCCESS) & F.col("file_name").isNotNull())
    order = ["source_modified_at", "downloaded_at_utc", *[c for c in AUDIT_COLUMNS if c not in ("file_name", "source_modified_at", "downloaded_at_utc")]]
    return keep_greatest(good, ["file_name"], order).select(*AUDIT_COLUMNS)


def change_type(current: Column, previous: Column) -> Column:
    """NEW without a previous good version, UNKNOWN without a current timestamp,
    UPDATED when strictly newer, else UNCHANGED."""
    return (
        F.when(previous.isNull(), F.lit(NEW))
        .when(current.isNull(), F.lit(UNKNOWN))
        .when(current > previous, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )


def detect_changes(listed: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify every listed file against its last good download.

    ``listed`` holds deduplicated listing entries; ``latest`` the output of
    ``latest_version``.  Failed attempts never count, so failed files are retried.
    """
    previous = latest.select("file_name", F.col("source_modified_at").alias("prev_modified_at"))
    joined = listed.join(previous, on="file_name", how="left")
    kind = change_type(F.col("source_modified_at"), F.col("prev_modified_at"))
    return joined.select(
        "listing_id",
        "file_name",
        "source_url",
        "source_modified_at",
        "prev_modified_at",
        kind.alias("change_type"),
        (kind != UNCHANGED).alias("to_fetch"),
    )


def run_summary(audit: DataFrame) -> DataFrame:
    """Per ingestion run: attempts, downloads, failures, distinct files and time span."""
    status = F.col("status")
    return (
        audit.where(F.col("ingestion_run_id").isNotNull())
        .groupBy("ingestion_run_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status == SUCCESS).alias("downloaded"),
            F.count_if(status == FAILED).alias("failed"),
            F.count_distinct("file_name").alias("files"),
            F.min("downloaded_at_utc").alias("first_attempt_at"),
            F.max("downloaded_at_utc").alias("last_attempt_at"),
        )
    )


def audit_history(audit: DataFrame) -> DataFrame:
    """The whole log without source URLs, newest download first, then by file name."""
    return audit.select(*[c for c in AUDIT_COLUMNS if c != "source_url"]).orderBy(
        F.col("downloaded_at_utc").desc_nulls_last(), F.col("file_name").asc()
    )


def failing_files(audit: DataFrame) -> DataFrame:
    """Files whose latest attempt failed, with failures since the last success.

    Attempts are ordered by download time; at equal times a failure counts as later
    than a success.  A first aggregate finds, per file, the latest attempt and the
    last success; the per-file result is joined back (broadcast after a size check)
    to count failures since that success with a second, map-side combined aggregate.
    """
    attempts = audit.where(F.col("file_name").isNotNull() & F.col("downloaded_at_utc").isNotNull()).select(
        "file_name",
        "downloaded_at_utc",
        (F.col("status") == FAILED).alias("_failed"),
        (F.col("status") == SUCCESS).alias("_success"),
        "error_message",
        "http_status",
    )
    t = F.col("downloaded_at_utc")
    per_file = attempts.groupBy("file_name").agg(
        F.max(
            F.struct(
                t.alias("at"),
                F.coalesce("_failed", F.lit(False)).alias("failed"),
                F.col("error_message").alias("error_message"),
                F.col("http_status").alias("http_status"),
            )
        ).alias("_latest"),
        F.max(F.when(F.col("_success"), t)).alias("last_success_at"),
        F.max(F.when(F.col("_failed"), t)).alias("last_failure_at"),
    )
    failing = per_file.where(F.col("_latest.failed")).select(
        "file_name",
        "last_success_at",
        "last_failure_at",
        F.col("_latest.error_message").alias("last_error"),
        F.col("_latest.http_status").alias("last_http_status"),
    )
    since = F.col("last_success_at")
    counted = (
        attempts.where(F.col("_failed"))
        .join(failing.select("file_name", "last_success_at"), "file_name")
        .groupBy("file_name")
        .agg(F.count_if(since.isNull() | (t >= since)).alias("failures_since_success"))
    )
    return failing.join(counted, "file_name", "left").select(
        "file_name",
        F.coalesce("failures_since_success", F.lit(0).cast("bigint")).alias("failures_since_success"),
        "last_success_at",
        "last_failure_at",
        "last_error",
        "last_http_status",
    )


def count_attempts(audit: DataFrame) -> DataFrame:
    """How often the log holds each (file_name, downloaded_at_utc, status) of successes and failures; works on streams too."""
    known = F.col("file_name").isNotNull() & F.col("downloaded_at_utc").isNotNull() & F.col("status").isin(SUCCESS, FAILED)
    return audit.where(known).groupBy("file_name", "downloaded_at_utc", "status").agg(F.count(F.lit(1)).alias("attempts"))


def download_outages(attempts: DataFrame) -> DataFrame:
    """Each file's runs of failures without a success between them, from its counted attempts.

    At equal times a success counts as earlier than a failure.  ``recovered_at`` is the time of the
    next success, NULL while the outage lasts.
    """
    failed = F.col("status") == FAILED
    at = F.col("downloaded_at_utc")
    in_order = Window.partitionBy("file_name").orderBy(at, failed)
    # A success starts a stretch, which holds the failures up to the next success.
    stretches = attempts.withColumn("stretch", F.count_if(~failed).over(in_order)).groupBy("file_name", "stretch").agg(
        F.min(F.when(failed, at)).alias("started_at"),
        F.max(F.when(failed, at)).alias("last_failure_at"),
        F.sum(F.when(failed, F.col("attempts"))).alias("failures"),
        F.min(F.when(~failed, at)).alias("succeeded_at"),
    )
    recovered = F.lead("succeeded_at").over(Window.partitionBy("file_name").orderBy("stretch"))
    outages = stretches.withColumn("recovered_at", recovered).where("started_at IS NOT NULL")
    return outages.select("file_name", "started_at", "last_failure_at", "failures", "recovered_at")


MISSING, OVERDUE, ON_TIME = "MISSING", "OVERDUE", "ON_TIME"


def source_freshness(entries: DataFrame) -> DataFrame:
    """Whether each file ever listed is overdue for an update, by its own longest wait so far, or gone.

    ``entries`` are the deduplicated entries of all listing pages.  They are reduced to one row per
    file first, which holds its distinct modification times.
    """
    page = F.struct("fetched_at", "listing_id")
    files = entries.groupBy("base_url", "file_name").agg(
        F.array_sort(F.collect_set(F.unix_micros("source_modified_at"))).alias("times"),
        F.max("source_modified_at").alias("latest_modified_at"),
        F.max(page).alias("last_page"),
    )
    directories = files.groupBy("base_url").agg(F.max("last_page").alias("latest_page"))
    days = lambda micros: micros / F.lit(86_400_000_000)
    waits = F.zip_with("times", F.slice("times", 2, F.size("times") + 1), lambda time, following: following - time)
    judged = files.join(directories, "base_url").select(
        "base_url",
        "file_name",
        F.size("times").cast("bigint").alias("versions"),
        "latest_modified_at",
        F.col("latest_page.fetched_at").alias("checked_at"),
        days(F.array_max(waits)).alias("longest_wait_days"),
        days(F.unix_micros("latest_page.fetched_at") - F.unix_micros("latest_modified_at")).alias("wait_days"),
        (F.col("last_page") < F.col("latest_page")).alias("missing"),
    )
    status = (
        F.when(F.col("missing"), MISSING)
        .when(F.col("longest_wait_days").isNull(), UNKNOWN)
        .when(F.col("wait_days") > F.col("longest_wait_days"), OVERDUE)
        .otherwise(ON_TIME)
    )
    return judged.withColumn("status", status).drop("missing")
