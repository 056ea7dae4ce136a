"""Sketch-based statistics stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tidemark.operators import analysis
from tidemark.plans.jobs import datasets_for


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return datasets_for(spark, f"{data_dir}/sf0.01").fact_productivity.cache()


def _rank_ok(sorted_values: list[float], value: float, p: float, slack: float) -> bool:
    """True when ``value`` occupies some 1-based rank within ``slack`` of ceil(p * n)."""
    n = len(sorted_values)
    target = math.ceil(p * n)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    return lo <= hi and max(lo, target - slack) <= min(hi, target + slack)


def test_series_quartiles_within_rank_error(fact):
    exact = defaultdict(list)
    for r in fact.select("series_id", "value").collect():
        exact[r["series_id"]].append(r["value"])
    rows = analysis.approx_series_quartiles(fact).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[r["series_id"]])
        slack = max(1, len(values) / 1000)
        assert r["n"] == len(values)
        for col, p in [("q25", 0.25), ("median_value", 0.5), ("q75", 0.75)]:
            assert _rank_ok(values, r[col], p, slack), (r["series_id"], col)


def test_distinct_series_within_five_percent(fact):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in fact.select("sector_name", "year", "series_id").collect():
        exact[(r["sector_name"], r["year"])].add(r["series_id"])
        counts[(r["sector_name"], r["year"])] += 1
    rows = analysis.approx_distinct_series(fact).collect()
    assert len(rows) == len(exact)
    for r in rows:
        key = (r["sector_name"], r["year"])
        true = len(exact[key])
        assert abs(r["series_estimate"] - true) <= max(1, 0.05 * true), key
        assert r["observations"] == counts[key]


def test_measure_percentiles_within_rank_error(fact):
    exact = defaultdict(list)
    for r in fact.where("period_type = 'QUARTERLY'").select("measure_code", "value").collect():
        exact[r["measure_code"]].append(r["value"])
    rows = analysis.approx_value_percentiles_by_measure(fact).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[r["measure_code"]])
        slack = max(1, len(values) / 100)
        for col, p in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            assert _rank_ok(values, r[col], p, slack), (r["measure_code"], col)
