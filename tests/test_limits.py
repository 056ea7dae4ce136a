"""Values, years and inputs at the edges that earlier limits cut off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import quarters, raw_inputs
from tidemark.functions.numbers import truncate_to_long
from tidemark.plans.datasets import Datasets
from tidemark.sources import landing
from tidemark.sources.envelopes import envelope_status
from tidemark.sources.listings import listing_entries


def test_annual_sums_of_any_size(spark):
    lines = quarters("L", 2000, ["1e30", "1e30", "1e30", "1e30"]) + quarters("S", 2000, ["1e-15", "2e-15"])
    lines += quarters("T", 2000, ["0.1", "0.2", "0.3", "0.4", "0.4", "0.3", "0.2", "0.1"])
    rows = {(r.series_id, r.year): r for r in Datasets(raw_inputs(spark, lines)).series_annual_metrics.collect()}
    assert rows["L", 2000].annual_value == pytest.approx(4e30)
    assert rows["S", 2000].annual_value == pytest.approx(3e-15)
    assert rows["T", 2001].is_best_year and rows["T", 2001].annual_value == rows["T", 2000].annual_value


def test_dates_of_any_year(spark):
    lines = [("A", "0", "Q02", "1", None), ("A", "12345", "Q01", "2", None)]
    fact = Datasets(raw_inputs(spark, lines)).fact_productivity
    dates = [r.d for r in fact.select(F.datediff("observation_date", F.lit("1970-01-01").cast("date")).alias("d")).collect()]
    assert None not in dates and min(dates) < -700_000 and max(dates) > 3_700_000


def test_whole_numbers_up_to_the_limit(spark):
    row = spark.range(1).select(*[truncate_to_long(F.lit(x)) for x in (9.22e18, -1.9, 1e19, float("nan"))]).first()
    assert list(row) == [int(9.22e18), -1, None, None]


def test_json_followed_by_junk_is_rejected(spark):
    good = '{"data": [{"Year": "2001"}]}'
    bodies = [good, f" {good}\n", f"{good} junk", f"{good} {good}", f"{good}] [{good}", f"{good}, 1", "", "7", "{"]
    found = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string").select("i", envelope_status(F.col("body")).alias("s"))
    assert [r.s for r in found.orderBy("i").collect()] == ["ACCEPTED"] * 2 + ["REJECTED_UNPARSABLE"] * 5 + ["REJECTED_NO_DATA", "REJECTED_UNPARSABLE"]


def test_link_text_over_two_lines(spark):
    page = '1/2/2024  8:30 AM  10 <A HREF="/x/pr.a">\n pr.a\n</A><br>1/2/2024  8:31 AM  10 <A HREF="/x/pr.b">pr.b</A>'
    pages = spark.createDataFrame([(1, "u/", page)], "listing_id long, base_url string, html string").withColumn("fetched_at", F.current_timestamp())
    assert [(e.pos, e.file_name) for e in listing_entries(pages).first().entries] == [(0, "pr.a"), (1, "pr.b")]


def test_files_land_at_their_address(spark, tmp_path):
    def fetch(url: str) -> bytes:
        if url.endswith("gone"):
            raise landing.FetchError("404 Client Error", 404)
        return b"content"

    rows = [("pr.a", "u/a", None, "NEW"), ("pr.b", "u/gone", None, "NEW")]
    plan = spark.createDataFrame(rows, "file_name string, source_url string, source_modified_at timestamp, change_type string")
    landed = {r.file_name: r.status for r in landing.land_files(plan, f"file://{tmp_path}/new folder", "run", fetch).collect()}
    assert landed == {"pr.a": "SUCCESS", "pr.b": "FAILED"}
    assert (tmp_path / "new folder" / "pr.a").read_bytes() == b"content"
    assert {r.status for r in landing.land_files(plan, "unknown://store/x", "run", fetch).collect()} == {"FAILED"}
