"""What became of every file that a directory fetch listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ingest import SUCCESS, UNCHANGED, change_type


def reconcile_runs(pages: DataFrame, listed: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per directory fetch: how many listed files were downloaded, failed, were
    skipped as unchanged or never attempted.

    ``pages`` are all fetches, ``listed`` their files without repeats.  An attempt belongs to
    the latest page of its directory at that time.  Entries and attempts are put in one
    order of time for each file, so that no attempt is compared with every page.
    """
    in_directory = Window.partitionBy("base_url").orderBy("fetched_at", "listing_id")
    fetches = pages.select("listing_id", "base_url", "fetched_at", F.lead("fetched_at").over(in_directory).alias("next_fetched_at"))
    entries = listed.select("listing_id", "file_name", "source_url", "source_modified_at").join(
        fetches.select("listing_id", F.col("fetched_at").alias("at"), "next_fetched_at"), "listing_id"
    )
    attempts = audit.where(F.col("downloaded_at_utc").isNotNull()).select(
        "file_name", "source_url", "source_modified_at", F.col("downloaded_at_utc").alias("at"), F.coalesce(F.col("status") == SUCCESS, F.lit(False)).alias("success")
    )
    events = entries.unionByName(attempts, allowMissingColumns=True)
    is_attempt = F.col("success").isNotNull()

    # At equal times entries come first: the attempt follows the page and is no earlier download.
    order = ["at", is_attempt, "listing_id"]
    by_name = Window.partitionBy("file_name").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_url = Window.partitionBy("source_url").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.max(F.when(F.col("success"), F.col("source_modified_at"))).over(by_name)
    page = F.last(F.when(~is_attempt, F.struct("listing_id", "next_fetched_at")), ignorenulls=True).over(by_url)
    unchanged = ~is_attempt & (change_type(F.col("source_modified_at"), F.col("previous")) == UNCHANGED)
    in_time = F.col("page.next_fetched_at").isNull() | (F.col("at") < F.col("page.next_fetched_at"))
    placed = (
        events.withColumn("previous", previous)
        .withColumn("unchanged", unchanged)
        .withColumn("page", page)
        .where(~is_attempt | (F.col("page").isNotNull() & in_time))
    )

    files = placed.groupBy(F.col("page.listing_id").alias("listing_id"), "source_url").agg(
        F.max("success").alias("success"), F.max("unchanged").alias("unchanged")
    )
    untried = F.col("success").isNull()
    counts = files.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("discovered"),
        F.count_if("success").alias("downloaded"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_if(untried & F.col("unchanged")).alias("skipped"),
        F.count_if(untried & ~F.col("unchanged")).alias("not_attempted"),
    )
    numbers = ["discovered", "downloaded", "failed", "skipped", "not_attempted"]
    return fetches.join(counts, "listing_id", "left").select("listing_id", "base_url", "fetched_at", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers])
