"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from tidemark.operators.common import stored
from tidemark.operators.quality import missing_keys
from tidemark.plans import validation
from tidemark.plans.datasets import Datasets
from tidemark.plans.jobs import datasets_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ds(spark, data_dir):
    return datasets_for(spark, f"{data_dir}/sf0.001")


def test_one_window_exchange_for_all_trailing_statistics(spark, ds, tmp_path):
    path = str(tmp_path / "fact")
    ds.fact_productivity.write.parquet(path)
    stored = Datasets(ds.raw)
    stored.__dict__["fact_productivity"] = spark.read.parquet(path)
    plan = _plan(stored.anomaly_events)
    assert len(re.findall(r"Exchange hashpartitioning\(series_id#\d+, \d+\)", plan)) == 1
    assert plan.count("Window [") == 1


def test_dedupe_combines_map_side(ds):
    plan = _plan(ds.clean_observations)
    assert "partial_max(struct(value" in plan


def test_no_python_in_analytics(ds):
    for name in ["anomaly_events", "dashboard_overview", "series_statistics", "series_annual_metrics", "population_context"]:
        plan = _plan(getattr(ds, name))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(ds):
    plan = ds.fact_productivity._jdf.queryExecution().executedPlan().toString()
    series_scans = [line for line in plan.splitlines() if "pr_series" in line and "ReadSchema" in line]
    assert series_scans and all("series_title" not in line for line in series_scans)


def test_lookups_are_broadcast(ds):
    plan = _plan(ds.clean_series)
    assert plan.count("BroadcastHashJoin") >= 3


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def test_trailing_statistics_are_computed_before_texts_are_joined(ds):
    # Expressions may hold line breaks; only lines that start with a branch are operators.
    lines = [line for line in _plan(ds.anomaly_scores).split("\n") if re.match(r"[ :]*[+:]- ", line)]
    start = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = []
    for line in lines[start + 1 :]:
        if _depth(line) <= _depth(lines[start]):
            break
        below.append(line)
    assert any("pr_data" in line for line in below)
    assert not any("pr_series" in line for line in below)


def test_filter_by_severity_does_not_sort_trailing_values(ds):
    filters = [line for line in ds.anomaly_events._jdf.queryExecution().optimizedPlan().toString().split("\n") if re.match(r"[ :]*[+:]- Filter ", line)]
    assert filters and not any("sort_array" in line for line in filters)


def test_intermediate_tables_are_kept_as_columns(spark):
    kept = stored(spark.range(3).selectExpr("id", "id * 2 AS twice"))
    assert kept.inputFiles() and all(name.endswith(".parquet") for name in kept.inputFiles())
    assert sorted(tuple(row) for row in kept.collect()) == [(0, 0), (1, 2), (2, 4)]


def test_tables_that_derive_from_stored_observations_need_no_shuffle_of_them(spark, data_dir):
    kept = datasets_for(spark, f"{data_dir}/sf0.001").materialize(["clean_observations", "clean_series"])
    before = datasets_for(spark, f"{data_dir}/sf0.001")
    assert sorted(map(str, kept.clean_observations.collect())) == sorted(map(str, before.clean_observations.collect()))
    assert not any(table.name.startswith("clean_observations") for table in spark.catalog.listTables())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unique = kept.enrich_observations.groupBy(*validation.OBSERVATION_KEY).count()
        missing = missing_keys(kept.clean_observations, kept.fact_productivity, validation.OBSERVATION_KEY)
        for df in (kept.anomaly_scores, unique, missing):
            lines = [line for line in _plan(df).split("\n") if re.match(r"[ :]*[+:]- ", line)]
            for i, line in enumerate(lines):
                if "Exchange " in line:
                    below = []
                    for other in lines[i + 1 :]:
                        if _depth(other) <= _depth(line):
                            break
                        below.append(other)
                    assert not any(re.search(r"FileScan.*\bperiod#", other) for other in below), line
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_accepted_values_are_checked_without_storing_all_statistics(spark, data_dir, monkeypatch):
    names = []
    monkeypatch.setattr(Datasets, "materialize", lambda self, more, store=None: names.extend(more) or self)
    validation.run_check_accepted_values(spark, f"{data_dir}/sf0.001")
    assert names == ["clean_observations"]
