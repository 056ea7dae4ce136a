"""Golden vectors and edge cases of the metric and scoring rules, on hand-built series."""

from __future__ import annotations

import pytest

from tests.builders import quarters, raw_inputs
from tidemark.plans.datasets import Datasets

GOLDEN = [100, 102, 101, 103, 102, 106, 101, 120, 104, 90]

# Expected per quarter, rounded to 4 places (None is NULL), for the golden series.
EXPECTED = {
    "qoq_change_pct": [None, 2, -0.9804, 1.9802, -0.9709, 3.9216, -4.717, 18.8119, -13.3333, -13.4615],
    "yoy_change_pct": [None, None, None, None, 2, 3.9216, 0, 16.5049, 1.9608, -15.0943],
    "baseline_mean_8": [None, 100, 101, 101, 101.5, 101.6, 102.3333, 102.1429, 104.375, 104.875],
    "baseline_stddev_8": [None, None, 1.4142, 1, 1.291, 1.1402, 2.0656, 1.9518, 6.567, 6.3344],
    "baseline_q25_8": [None, 100, 100, 100, 100, 101, 101, 101, 101, 101],
    "baseline_q75_8": [None, 100, 102, 102, 102, 102, 103, 103, 103, 104],
    "z_score_8": [None, None, 0, 2, 0.3873, 3.8591, -0.6455, 9.1491, -0.0571, -2.3483],
    "iqr_score": [None, None, 0, 0.5, 0, 4, 0, 8.5, 0.5, 3.6667],
    "anomaly_score": [0, 0, 0, 0, 0, 4, 0, 6, 1, 4],
    "severity": ["INSUFFICIENT_HISTORY"] * 4 + ["NORMAL", "HIGH", "NORMAL", "CRITICAL", "NORMAL", "HIGH"],
}


def _r(v):
    return round(v, 4) if isinstance(v, float) else v


@pytest.fixture(scope="module")
def golden(spark):
    return Datasets(raw_inputs(spark, quarters("S1", 2018, GOLDEN)))


def test_golden_scores(golden):
    rows = golden.anomaly_scores.orderBy("observation_date").collect()
    assert len(rows) == len(GOLDEN)
    for column, expected in EXPECTED.items():
        got = [_r(r[column]) for r in rows]
        assert got == [_r(float(e)) if isinstance(e, int) and column != "severity" else e for e in expected], column


def test_golden_annual_and_profile(golden):
    annual = {r["year"]: r for r in golden.series_annual_metrics.collect()}
    assert {y: r["annual_value"] for y, r in annual.items()} == {2018: 406.0, 2019: 429.0, 2020: 194.0}
    assert [y for y, r in annual.items() if r["is_best_year"]] == [2019]
    profile = golden.series_statistics.collect()[0]
    assert (round(profile["mean_value"], 4), profile["q25"], profile["median_value"], profile["q75"]) == (102.9, 101.0, 102.0, 104.0)


def test_flat_history_then_jump_is_medium(spark):
    rows = Datasets(raw_inputs(spark, quarters("S", 2000, [50, 50, 50, 50, 500]))).anomaly_scores.orderBy("observation_date").collect()
    last = rows[-1]
    assert last["z_score_8"] is None and last["iqr_score"] is None
    assert (last["anomaly_score"], last["severity"]) == (2.0, "MEDIUM")


def test_movement_edges(spark):
    lines = quarters("NEG", 2000, [-10, -5]) + quarters("ZERO", 2000, [0, 3]) + quarters("ONE", 2000, [100, 101]) + quarters("FIVE", 2000, [100, 105])
    movement = {(r["series_id"], r["period"]): r for r in Datasets(raw_inputs(spark, lines)).series_movement.collect()}
    assert movement[("NEG", "Q02")]["qoq_change_pct"] == 50.0
    zero = movement[("ZERO", "Q02")]
    assert (zero["qoq_change_pct"], zero["movement_magnitude"], zero["movement_direction"]) == (None, "UNKNOWN", "INCREASE")
    first = movement[("ONE", "Q01")]
    assert (first["movement_direction"], first["movement_magnitude"]) == ("NO_CHANGE", "UNKNOWN")
    assert movement[("ONE", "Q02")]["movement_magnitude"] == "MODERATE"
    assert movement[("FIVE", "Q02")]["movement_magnitude"] == "LARGE"


def test_first_row_has_no_history(spark):
    first = Datasets(raw_inputs(spark, quarters("S", 2000, [1, 2]))).anomaly_scores.orderBy("observation_date").first()
    assert first["baseline_observation_count"] == 0 and first["severity"] == "INSUFFICIENT_HISTORY"


def test_equal_annual_sums_prefer_later_year(spark):
    ds = Datasets(raw_inputs(spark, quarters("S", 2000, [1.1, 2.2, 3.3, 4.4, 4.4, 3.3, 2.2, 1.1])))
    best = [r["year"] for r in ds.series_annual_metrics.collect() if r["is_best_year"]]
    assert best == [2001]


def test_yoy_looks_four_rows_back_across_a_gap(spark):
    lines = [l for l in quarters("S", 2000, [1, 2, 3, 4, 5, 6]) if not (l[1] == "2000" and l[2] == "Q03")]
    rows = Datasets(raw_inputs(spark, lines)).series_quarterly_metrics.orderBy("observation_date").collect()
    # 2001 Q02 is the fifth row; four rows back is 2000 Q01 (value 1), not 2000 Q02.
    assert rows[4]["period"] == "Q02" and rows[4]["previous_year_same_quarter"] == 1.0


def test_period_codes_and_dates(spark):
    lines = [("S", "2001", " q01 ", "1", None), ("S", "2001", "A01", "2", None), ("S", "2001", "Q05", "3", None)]
    fact = {r["period"]: r for r in Datasets(raw_inputs(spark, lines)).fact_productivity.collect()}
    assert fact["Q01"]["period_type"] == "QUARTERLY" and str(fact["Q01"]["observation_date"]) == "2001-01-01"
    assert fact["A01"]["period_type"] == "ANNUAL" and str(fact["A01"]["observation_date"]) == "2001-01-01"
    assert fact["Q05"]["period_type"] == "OTHER" and fact["Q05"]["observation_date"] is None


def test_malformed_values_are_dropped_and_quarantined(spark):
    lines = [
        ("S", "2001", "Q01", "-", None),
        ("S", "2001", "Q02", "", None),
        ("S", "2001", "Q03", "NaN", None),
        ("S", "2001", "Q04", "1,204.5", None),
        ("S", "19x7", "Q01", "1", None),
        ("  ", "2001", "Q01", "1", None),
        ("S", "2002", "  ", "1", None),
        ("S", " 2002\t", " Q01 ", "  7.5 ", " P "),
    ]
    ds = Datasets(raw_inputs(spark, lines))
    clean = ds.clean_observations.collect()
    assert [(r["series_id"], r["year"], r["period"], r["value"], r["footnote_codes"]) for r in clean] == [("S", 2002, "Q01", 7.5, "P")]
    reasons = sorted(r["reason"] for r in ds.observation_rejects.collect())
    assert reasons == sorted(["BAD_VALUE"] * 4 + ["BAD_YEAR", "MISSING_SERIES_ID", "BAD_PERIOD"])
    assert len(clean) + len(reasons) == len(lines)


def test_duplicate_keys_keep_largest_value_then_footnote(spark):
    lines = [("S", "2001", "Q01", "5", None), ("S", "2001", "Q01", "5", "R"), ("S", "2001", "Q01", "4", "Z"), ("S", "2001", "Q01", "5", "P")]
    row = Datasets(raw_inputs(spark, lines)).clean_observations.collect()
    assert [(r["value"], r["footnote_codes"]) for r in row] == [(5.0, "R")]


def test_orphan_observation_keeps_empty_label(spark):
    fact = Datasets(raw_inputs(spark, quarters("ORPHAN", 2000, [1]))).fact_productivity.first()
    assert (fact["series_label"], fact["is_manufacturing"], fact["sector_name"]) == ("", False, None)


def test_no_events_gives_zero_counts(spark):
    overview = Datasets(raw_inputs(spark, quarters("S", 2000, [1, 1, 1]))).dashboard_overview.first()
    assert (overview["total_anomalies"], overview["high_critical_anomalies"], overview["critical_anomalies"]) == (0, 0, 0)
