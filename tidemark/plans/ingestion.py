"""Ingestion jobs: listing parsing, change detection, landing, the audit log and envelopes.

The classic incremental ingestion is: parse the latest listing of each directory,
compare every listed file with its last good download in the audit log, fetch the new
and changed files, append one attempt row per file to the audit log, and summarise
the run.  Every step here is a table operation, so listings and audit logs of any size
are processed in parallel.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, reconciliation, storage_audit
from tidemark.session import apply_runtime_conf
from tidemark.sources import listings as listing_pages
from tidemark.sources.audit import AUDIT_SCHEMA, append_audit
from tidemark.sources.envelopes import flatten_records, validate_envelopes as envelope_report
from tidemark.sources.landing import Fetch, http_fetch, land_files
from tidemark.sources.layers import LayerStore
from tidemark.sources.tables import RawInputs

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, source_dir: str) -> RawInputs:
    apply_runtime_conf(spark)
    return RawInputs(spark, source_dir)


def parse_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Productivity-file entries (name, URL, modification time) of every listing page."""
    return listing_pages.parse_listing(_raw(spark, source_dir).listings)


def listing_fetch_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing fetches that yielded no file entry."""
    return listing_pages.listing_fetch_errors(_raw(spark, source_dir).listings)


def dedupe_listing(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """One entry per file and listing, the last listed winning.

    Listings without any entry are errors: they are stored in the ``listing_errors``
    table and logged, and the other listings still produce their entries.
    """
    raw = _raw(spark, source_dir)
    store = LayerStore.for_session(spark, store_root)
    errors = store.write(listing_pages.listing_fetch_errors(raw.listings), "ingestion", "listing_errors")
    failed = errors.count()
    if failed:
        log.error("%d directory listing fetch(es) yielded no file entries; see the listing_errors table", failed)
    return listing_pages.dedupe_listing(listing_pages.parse_listing(raw.listings))


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's last successfully downloaded version in the audit log."""
    return ingest.latest_version(_raw(spark, source_dir).audit)


def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed file classified NEW, UNKNOWN, UPDATED or UNCHANGED against the audit log."""
    raw = _raw(spark, source_dir)
    listed = listing_pages.dedupe_listing(listing_pages.parse_listing(raw.listings))
    return ingest.detect_changes(listed, ingest.latest_version(raw.audit))


def download_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every file's download outages in the audit log so far, with their failures and recovery."""
    return ingest.download_outages(ingest.count_attempts(_raw(spark, source_dir).audit))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that are overdue for an update by their own history, or gone from their directory."""
    return ingest.source_freshness(listing_pages.dedupe_listing(listing_pages.parse_listing(_raw(spark, source_dir).listings)))


def verify_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged download against the file in storage and the size that its listing states."""
    raw = _raw(spark, source_dir)
    return storage_audit.verify_landed_files(raw.audit, raw.table("landed_files"), listing_pages.listed_sizes(raw.listings))


def reconcile_ingestion_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every directory fetch with what became of the files it listed."""
    raw = _raw(spark, source_dir)
    listed = listing_pages.dedupe_listing(listing_pages.parse_listing(raw.listings))
    return reconciliation.reconcile_runs(raw.listings, listed, raw.audit)


def listed_changes(listings: DataFrame, audit: DataFrame) -> DataFrame:
    """Files of the latest listing of each directory, and whether they need fetching.

    Columns: base_url, listing_id, file_name, source_url, source_modified_at, change_type, to_fetch.
    """
    latest_pages = listing_pages.latest_listings(listings)
    current = listings.join(latest_pages, on="listing_id", how="left_semi")
    listed = listing_pages.dedupe_listing(listing_pages.parse_listing(current))
    changes = ingest.detect_changes(listed, ingest.latest_version(audit))
    placed = changes.join(listed.select("listing_id", "file_name", "base_url"), on=["listing_id", "file_name"])
    return placed.select("base_url", "listing_id", "file_name", "source_url", "source_modified_at", "change_type", "to_fetch")


def changes_to_fetch(listings: DataFrame, audit: DataFrame) -> DataFrame:
    """The ``listed_changes`` that still need fetching."""
    return listed_changes(listings, audit).where("to_fetch").drop("to_fetch")


def resume_interrupted_ingestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a stopped run, the files a restarted run must still fetch.

    Restarts from the stored audit log as the stopped run left it: files whose latest
    success is at or after the listed timestamp are skipped, so nothing already landed
    is fetched again.
    """
    raw = _raw(spark, source_dir)
    return changes_to_fetch(raw.listings, raw.audit)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingestion run: attempts, downloads, failures, files and time span."""
    return ingest.run_summary(_raw(spark, source_dir).audit)


def audit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit log without source URLs, newest download first."""
    return ingest.audit_history(_raw(spark, source_dir).audit)


def failing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose latest attempts failed, with failures since the last success."""
    return ingest.failing_files(_raw(spark, source_dir).audit)


def validate_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status, record count and year range of every population document."""
    return envelope_report(_raw(spark, source_dir).population_docs)


def load_population_records(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Records of the accepted population documents, one row each; stored in bronze."""
    records = flatten_records(_raw(spark, source_dir).population_docs)
    return LayerStore.for_session(spark, store_root).write(records, "bronze", "population")


def run_incremental_ingestion(
    listings: DataFrame,
    audit_table: str,
    audit_location: str,
    dest_dir: str,
    run_id: str,
    fetch: Fetch = http_fetch,
) -> DataFrame:
    """One whole incremental ingestion run; returns the run's summary row.

    Parses the latest listing of each directory, compares it with the stored audit
    log, lands new and changed files into ``dest_dir``, appends one attempt row per
    file to the audit table and summarises the run, with zeros when nothing needs
    fetching: besides the columns of ``run_summary`` the files discovered in the listings
    and those skipped because they are up to date.  A listing page without entries is logged as an error and does not stop
    the other directories.
    """
    spark = listings.sparkSession
    errors = listing_pages.listing_fetch_errors(listing_pages.latest_listings(listings).join(listings, "listing_id"))
    n_errors = errors.count()
    if n_errors:
        log.error("%d directory listing(s) yielded no file entries in run %s", n_errors, run_id)
    empty_audit = spark.createDataFrame([], AUDIT_SCHEMA)
    audit = append_audit(spark, empty_audit, audit_table, audit_location)
    listed = listed_changes(listings, audit).checkpoint(eager=True)
    found = listed.agg(F.count(F.lit(1)).alias("discovered"), F.count_if(~F.col("to_fetch")).alias("skipped"))
    attempts = land_files(listed.where("to_fetch"), dest_dir, run_id, fetch)
    stored = append_audit(spark, attempts, audit_table, audit_location)
    summary = ingest.run_summary(stored.where(F.col("ingestion_run_id") == run_id))
    run = found.select(F.lit(run_id).alias("ingestion_run_id"), "discovered", "skipped")
    return run.join(summary, "ingestion_run_id", "left").fillna(0)
