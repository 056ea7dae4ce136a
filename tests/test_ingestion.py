"""Listing parsing, change detection, audit summaries and envelope checks on built rows
(hosts, files and runs are made up for the tests)."""

from __future__ import annotations

import io
import uuid
from collections import Counter, defaultdict
from datetime import datetime

from tests.builders import AUDIT_SCHEMA, DOC_SCHEMA, LISTING_SCHEMA
from tests.helpers import duck
from tidemark.operators import ingest
from tidemark.plans import ingestion
from tidemark.sources import listings as pages
from tidemark.sources.envelopes import flatten_records, read_documents, validate_envelopes
from tidemark.sources.landing import FetchError, land_files

BASE = "https://files.example.invalid/pub/"

PAGE = (
    "<pre> 3/7/2024  8:30 AM      102 <A HREF=\"/pub/pr.class\">pr.class</A><br>\n"
    " 3/7/2024  8:30 AM      310 <A HREF=\"/pub/notes.txt\">notes.txt</A><br>\n"
    " 3/7/2024  8:30 AM  &lt;dir&gt; <A HREF=\"/pub/old\">old</A><br>\n"
    " 2/30/2024 9:00 pm 55 <a href='/pub/pr.series'> pr.series </a><br>\n"
    " 3/8/2024 10:15 AM 56 <A HREF=\"/pub/pr.class\">pr.class</A><br>\n"
    " 3/8/2024 10:15 AM 57 <A HREF=\"/pub/PR.overview\">PR.overview</A><br></pre>"
)


def _listings(spark):
    rows = [
        (1, BASE, datetime(2024, 3, 9), PAGE),
        (2, BASE, datetime(2024, 3, 10), "<html>Service unavailable</html>"),
        (3, BASE, datetime(2024, 3, 11), None),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_parse_listing_entries(spark):
    rows = pages.parse_listing(_listings(spark)).orderBy("listing_id", "pos").collect()
    got = [(r["pos"], r["file_name"], r["source_url"], r["source_modified_at"]) for r in rows]
    assert got == [
        (0, "pr.class", BASE + "pr.class", datetime(2024, 3, 7, 8, 30)),
        (2, "pr.series", BASE + "pr.series", None),
        (3, "pr.class", BASE + "pr.class", datetime(2024, 3, 8, 10, 15)),
    ]


def test_dedupe_keeps_last_entry_and_errors_list_empty_pages(spark):
    listings = _listings(spark)
    deduped = pages.dedupe_listing(pages.parse_listing(listings)).collect()
    assert sorted((r["file_name"], r["source_modified_at"]) for r in deduped) == [
        ("pr.class", datetime(2024, 3, 8, 10, 15)),
        ("pr.series", None),
    ]
    errors = pages.listing_fetch_errors(listings).orderBy("listing_id").collect()
    assert [(r["listing_id"], r["html_length"]) for r in errors] == [(2, 32), (3, None)]


def test_in_row_dedupe_matches_grouped_dedupe(spark):
    listings = _listings(spark)
    entries = pages.listing_entries(listings).select(
        "listing_id", pages.last_entry_per_file("entries").alias("entries")
    )
    in_row = sorted((r["listing_id"], e["file_name"], e["pos"]) for r in entries.collect() for e in r["entries"] or [])
    grouped = pages.dedupe_listing(pages.parse_listing(listings)).collect()
    assert [(lid, name) for lid, name, _ in in_row] == sorted((r["listing_id"], r["file_name"]) for r in grouped)


def _audit(spark):
    t = datetime
    rows = [
        ("pr.class", BASE + "pr.class", t(2024, 3, 7, 8, 30), t(2024, 3, 9, 1), 200, "SUCCESS", None, None, "run-1"),
        ("pr.class", BASE + "pr.class", t(2024, 3, 7, 8, 30), t(2024, 3, 9, 1), 200, "SUCCESS", None, None, "run-1"),
        ("pr.series", BASE + "pr.series", t(2024, 1, 1), t(2024, 3, 9, 2), 404, "FAILED", None, "404 Client Error", "run-1"),
        ("pr.data", BASE + "pr.data", None, t(2024, 3, 9, 3), 200, "SUCCESS", None, None, "run-1"),
        ("pr.data", BASE + "pr.data", t(2024, 2, 1), t(2024, 3, 10, 3), None, "FAILED", "UPDATED", "Connection error", "run-2"),
        ("pr.old", BASE + "pr.old", t(2024, 2, 1), t(2024, 3, 10, 4), 200, "SUCCESS", "NEW", None, "run-2"),
        ("pr.old", BASE + "pr.old", t(2024, 2, 2), t(2024, 3, 11, 4), 500, "FAILED", "UPDATED", "500 Server Error", None),
        (None, None, None, None, None, None, None, None, "run-3"),
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def test_latest_version_ignores_failures(spark):
    latest = {r["file_name"]: r for r in ingest.latest_version(_audit(spark)).collect()}
    assert set(latest) == {"pr.class", "pr.data", "pr.old"}
    assert latest["pr.data"]["source_modified_at"] is None
    assert latest["pr.old"]["source_modified_at"] == datetime(2024, 2, 1)


def test_detect_changes_cases(spark):
    t = datetime
    listed = spark.createDataFrame(
        [
            (9, BASE, t(2024, 4, 1), "pr.class", BASE + "pr.class", None),
            (9, BASE, t(2024, 4, 1), "pr.old", BASE + "pr.old", t(2024, 2, 5)),
            (9, BASE, t(2024, 4, 1), "pr.series", BASE + "pr.series", t(2024, 1, 1)),
            (9, BASE, t(2024, 4, 1), "pr.data", BASE + "pr.data", t(2020, 1, 1)),
            (10, BASE, t(2024, 4, 2), "pr.old", BASE + "pr.old", t(2024, 2, 1)),
            (11, BASE, t(2024, 4, 3), "pr.old", BASE + "pr.old", t(2023, 1, 1)),
        ],
        "listing_id bigint, base_url string, fetched_at timestamp, file_name string, source_url string, source_modified_at timestamp",
    )
    changes = {
        (r["listing_id"], r["file_name"]): (r["change_type"], r["to_fetch"])
        for r in ingest.detect_changes(listed, ingest.latest_version(_audit(spark))).collect()
    }
    assert changes == {
        (9, "pr.class"): ("UNKNOWN", True),
        (9, "pr.old"): ("UPDATED", True),
        (9, "pr.series"): ("NEW", True),  # only failed attempts
        (9, "pr.data"): ("NEW", True),  # only success has a NULL timestamp
        (10, "pr.old"): ("UNCHANGED", False),
        (11, "pr.old"): ("UNCHANGED", False),
    }


def test_run_summary_matches_brute_force(spark):
    audit = _audit(spark)
    rows = audit.collect()
    expected = {}
    by_run = defaultdict(list)
    for r in rows:
        if r["ingestion_run_id"] is not None:
            by_run[r["ingestion_run_id"]].append(r)
    for run, attempts in by_run.items():
        times = [a["downloaded_at_utc"] for a in attempts if a["downloaded_at_utc"] is not None]
        expected[run] = (
            len(attempts),
            sum(a["status"] == "SUCCESS" for a in attempts),
            sum(a["status"] == "FAILED" for a in attempts),
            len({a["file_name"] for a in attempts if a["file_name"] is not None}),
            min(times) if times else None,
            max(times) if times else None,
        )
    got = {r["ingestion_run_id"]: tuple(r)[1:] for r in ingest.run_summary(audit).collect()}
    assert got == expected


def test_failing_files(spark):
    failing = {r["file_name"]: r for r in ingest.failing_files(_audit(spark)).collect()}
    assert set(failing) == {"pr.series", "pr.data", "pr.old"}
    assert (failing["pr.series"]["failures_since_success"], failing["pr.series"]["last_success_at"]) == (1, None)
    assert failing["pr.data"]["last_error"] == "Connection error" and failing["pr.data"]["last_http_status"] is None
    assert failing["pr.old"]["failures_since_success"] == 1


def test_audit_history_order(spark):
    rows = ingest.audit_history(_audit(spark)).collect()
    times = [r["downloaded_at_utc"] for r in rows]
    assert times[-1] is None and times[:-1] == sorted(times[:-1], reverse=True)
    assert "source_url" not in rows[0].asDict()


def test_envelopes(spark):
    t = datetime(2024, 1, 1)
    docs = spark.createDataFrame(
        [
            (1, t, "u", '{"data": [{"Nation ID": "N000000", "Nation": "Home", "Year": " 2013 ", "Population": 5.9}, {"Year": 2012, "Population": 3}]}'),
            (2, t, "u", '{"data": []}'),
            (3, t, "u", '{"data": null}'),
            (4, t, "u", '{"source": []}'),
            (5, t, "u", '{"data": [{"Year": "20'),
            (6, t, "u", None),
            (7, t, "u", "[1, 2]"),
        ],
        DOC_SCHEMA,
    )
    status = {r["doc_id"]: (r["status"], r["record_count"], r["min_year"], r["max_year"]) for r in validate_envelopes(docs).collect()}
    assert status == {
        1: ("ACCEPTED", 2, 2012, 2013),
        2: ("REJECTED_EMPTY", 0, None, None),
        3: ("REJECTED_EMPTY", None, None, None),
        4: ("REJECTED_NO_DATA", None, None, None),
        5: ("REJECTED_UNPARSABLE", None, None, None),
        6: ("REJECTED_UNPARSABLE", None, None, None),
        7: ("REJECTED_NO_DATA", None, None, None),
    }
    records = flatten_records(docs).collect()
    assert sorted((r["year"], r["population"]) for r in records) == [(" 2013 ", 5.9), ("2012", 3.0)]


def test_run_summary_and_latest_version_match_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = duck(folder)
    summary = con.sql(
        """SELECT ingestion_run_id, count(*), count(*) FILTER (WHERE status = 'SUCCESS'),
                  count(*) FILTER (WHERE status = 'FAILED'), count(DISTINCT file_name),
                  min(downloaded_at_utc), max(downloaded_at_utc)
           FROM download_audit WHERE ingestion_run_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    got = [tuple(r) for r in ingestion.run_summary(spark, folder).collect()]
    norm = lambda rows: Counter(tuple(v.replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v for v in r) for r in rows)
    assert norm(got) == norm(summary)
    latest = con.sql(
        """SELECT file_name, source_modified_at, downloaded_at_utc FROM (
             SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY source_modified_at DESC NULLS LAST,
                                          downloaded_at_utc DESC NULLS LAST) AS rn
             FROM download_audit WHERE status = 'SUCCESS' AND file_name IS NOT NULL) WHERE rn = 1"""
    ).fetchall()
    mine = [(r["file_name"], r["source_modified_at"], r["downloaded_at_utc"]) for r in ingestion.latest_version(spark, folder).collect()]
    assert norm(mine) == norm(latest)


def test_run_summary_without_files_to_fetch(spark, tmp_path):
    listings = spark.createDataFrame([(1, BASE, datetime(2024, 3, 9), "<html>Service unavailable</html>")], LISTING_SCHEMA)
    _audit(spark).write.parquet(str(tmp_path / "audit"))
    places = f"audit_{uuid.uuid4().hex}", str(tmp_path / "audit"), str(tmp_path / "landed")
    summary = ingestion.run_incremental_ingestion(listings, *places, "run-4")
    assert [tuple(r) for r in summary.collect()] == [("run-4", 0, 0, 0, 0, 0, 0, None, None)]


def test_run_summary_counts_every_listed_file(spark, tmp_path):
    entry = lambda name: f' 3/7/2024  8:30 AM  7 <A HREF="/p/{name}">{name}</A><br>'
    page = "".join(map(entry, ("pr.a", "pr.b", "pr.c", "pr.gone")))
    listings = spark.createDataFrame([(1, BASE, datetime(2024, 3, 9), page)], LISTING_SCHEMA)
    known = [("pr.a", "u", datetime(2024, 3, 7, 8, 30), datetime(2024, 3, 8), 200, "SUCCESS", "NEW", None, "run-1")]
    spark.createDataFrame(known, AUDIT_SCHEMA).write.parquet(str(tmp_path / "audit"))

    def fetch(url: str) -> io.BytesIO:
        if url.endswith("gone"):
            raise FetchError("404 Client Error", 404)
        return io.BytesIO(b"content" * 3_000_000)

    places = f"audit_{uuid.uuid4().hex}", str(tmp_path / "audit"), str(tmp_path / "landed")
    row = ingestion.run_incremental_ingestion(listings, *places, "run-5", fetch).first()
    assert (row.discovered, row.skipped, row.attempts, row.downloaded, row.failed) == (4, 1, 3, 2, 1)
    assert (tmp_path / "landed" / "pr.b").read_bytes() == b"content" * 3_000_000


def test_a_broken_connection_leaves_no_file(spark, tmp_path):
    class Broken(io.BytesIO):
        length = 5  # what an HTTP response that ended too early still expects

    plan = spark.createDataFrame([("pr.a", "u/a", None, "NEW")], "file_name string, source_url string, source_modified_at timestamp, change_type string")
    row = land_files(plan, str(tmp_path), "run", lambda url: Broken(b"half")).first()
    assert (row.status, row.error_message) == ("FAILED", "Connection error: 5 bytes missing")
    assert list(tmp_path.iterdir()) == []


def test_documents_are_read_one_per_file(spark, tmp_path):
    record = '{"Nation ID": "N000000", "Nation": "Home", "Year": "2013", "Population": 5}'
    (tmp_path / "a.json").write_text('{\n  "data": [\n    ' + record + "\n  ]\n}", "utf-8")
    (tmp_path / "b.json").write_text("no JSON: é", "utf-8")
    docs = read_documents(spark, str(tmp_path))
    assert {r.source_url.rsplit("/", 1)[1]: r.body[:7] for r in docs.collect()} == {"a.json": '{\n  "da', "b.json": "no JSON"}
    assert docs.select("doc_id").distinct().count() == 2
    assert [(r.year, r.population) for r in flatten_records(docs).collect()] == [("2013", 5.0)]
