"""Every quality rule passes on clean rows and fails on a table seeded with its violation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import quarters, raw_inputs
from tidemark.operators import quality as q
from tidemark.plans import validation
from tidemark.plans.datasets import Datasets


def _violations(df) -> dict[str, int]:
    return {r["check_name"]: r["violations"] for r in df.collect()}


def test_row_rules_count_and_pass_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a", "Q01", 50.0), (None, " ", "Q09", -1.0), (3, None, None, None)], "n int, s string, p string, x double"
    )
    rules = [
        q.not_null("n"),
        q.not_blank("s"),
        q.in_range("x_range", "x", 0, 100),
        q.accepted_values("p_values", "p", ("Q01", "Q02")),
        q.implies("n_needs_s", F.col("n").isNotNull(), F.col("s").isNotNull()),
    ]
    got = _violations(q.table_checks(df, "silver", "t", rules))
    assert got == {"not_null:n": 1, "not_blank:s": 2, "x_range": 1, "p_values": 1, "n_needs_s": 1}


def test_unique_counts_groups_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    rules = [q.not_null("k")]
    assert _violations(q.table_checks(df, "gold", "t", rules, ["k"], filled=True)) == {"unique": 2, "not_null:k": 2, "non_empty": 0}


def test_exactly_one_counts_groups_without_a_flag(spark):
    df = spark.createDataFrame([("a", True), ("a", False), ("b", False), ("c", True), ("c", True)], "k string, f boolean")
    assert q.exactly_one(df, "gold", "t", "one", "k", "f").first()["violations"] == 2


def test_missing_keys_ignore_null_parts(spark):
    src = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "a int, b string")
    dst = spark.createDataFrame([(1, "a")], "a int, b string")
    assert q.keys_exist(src, dst, "silver", "t", "keys", ["a", "b"]).first()["violations"] == 2


def test_non_empty_fails_on_empty_table(spark):
    empty = spark.createDataFrame([], "a int")
    assert q.table_checks(empty, "bronze", "t", filled=True).first()["passed"] is False
    assert _violations(q.table_checks(empty, "gold", "t", [q.not_null("a")], ["a"], filled=True)) == {"unique": 0, "not_null:a": 0, "non_empty": 1}


@pytest.fixture(scope="module")
def suite(spark):
    lines = quarters("S1", 2000, [1, 2, 3, 4, 5, 9]) + [("S1", "2000", "A01", "10", None), ("S1", "2000", "Q05", "1", None)]
    series = [("S1", "1009", "3", "01", "1", "S", "2017", "2000", "Q01", "2001", "Q02", "title")]
    ds = Datasets(
        raw_inputs(spark, lines, series, sectors=[("1009", "Manufacturing")], classes=[("3", "All")], measures=[("01", "Output")])
    )
    return {(r["table_name"], r["check_name"]): r for r in validation.quality_report(ds).collect()}


def test_suite_flags_annual_and_other_codes(suite):
    assert suite[("clean_observations", "period_values")]["violations"] == 2
    assert suite[("fact_productivity", "date_present")]["violations"] == 1
    assert suite[("fact_productivity", "quarter_for_quarterly")]["passed"]
    assert suite[("anomaly_scores", "coverage_from_fact")]["violations"] == 2
    assert suite[("anomaly_scores", "coverage_from_fact")]["passed"]
    assert suite[("population", "non_empty")]["passed"] is False


@pytest.fixture(scope="module")
def damaged(data_dir, tmp_path_factory) -> str:
    """A folder of raw tables, one of which is not readable and one missing."""
    folder = tmp_path_factory.mktemp("damaged")
    for name in ("pr_data_current", "pr_series", "pr_measure", "population_docs"):
        (folder / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    (folder / "pr_sector.parquet").write_bytes(b"PAR1 no table at all PAR1")
    return str(folder)


def test_reports_survive_damaged_and_missing_files(spark, data_dir, damaged):
    whole = {r.table_name: r.row_count for r in validation.run_volume_summary(spark, f"{data_dir}/sf0.001").collect()}
    counts = {r.table_name: r.row_count for r in validation.run_volume_summary(spark, damaged).collect()}
    readable = {"pr_data_current", "pr_series", "pr_measure", "population", "clean_observations", "clean_population", "population_context"}
    assert counts == {name: count if name in readable else None for name, count in whole.items()}

    key = lambda r: (r.table_name, r.check_name)
    expected = {key(r): tuple(r) for r in validation.run_quality_report(spark, f"{data_dir}/sf0.001").collect()}
    found = {key(r): tuple(r) for r in validation.run_quality_report(spark, damaged).collect()}
    assert {k: v for k, v in found.items() if k[0] in readable} == {k: v for k, v in expected.items() if k[0] in readable}
    failed = {k for k, v in found.items() if v[3] is None and v[4] is False}
    assert ("pr_sector", "readable") in failed and ("anomaly_events", "readable") in failed and (None, "check_keys_exist") in failed
    gate = validation.run_quality_gate(spark, damaged, enforce=False).first()
    assert gate.failed_checks >= len(failed) - 1 and "pr_class.readable" in gate.failed_names


def test_gate_summary_and_enforcement(spark):
    checks = spark.createDataFrame(
        [("gold", "b", "x", 0, True), ("gold", "a", "y", 3, False), ("silver", "a", "z", 1, False)],
        "layer string, table_name string, check_name string, violations bigint, passed boolean",
    )
    summary = q.gate_summary(checks)
    row = summary.first()
    assert (row["total_checks"], row["passed_checks"], row["failed_checks"]) == (3, 1, 2)
    assert row["failed_names"] == ["a.y", "a.z"] and abs(row["pass_rate"] - 1 / 3) < 1e-12
    with pytest.raises(q.QualityGateError):
        q.enforce_gate(summary)
    q.enforce_gate(q.gate_summary(checks.where("passed")))
