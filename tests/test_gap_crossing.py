"""Gap-crossing changes against a brute-force walk over each series' quarters."""

from __future__ import annotations

from tidemark.operators.metrics import gap_crossing_changes

# Series A skips 2001 Q02 and all of 2002; series B is complete; series C has annual
# and odd rows that must be ignored and only two quarters, one gap apart.
QUARTERS_A = [(2000, q) for q in range(1, 5)] + [(2001, 1), (2001, 3), (2001, 4), (2003, 1), (2003, 2)]
QUARTERS_B = [(2000, q) for q in range(1, 5)] + [(2001, q) for q in range(1, 5)]
ROWS = (
    [("A", y, f"Q0{q}", 1.0, "QUARTERLY") for y, q in QUARTERS_A]
    + [("B", y, f"Q0{q}", 2.0, "QUARTERLY") for y, q in QUARTERS_B]
    + [("C", 2000, "Q01", 3.0, "QUARTERLY"), ("C", 2000, "Q04", 3.0, "QUARTERLY")]
    + [("C", 2000, "A01", 9.0, "ANNUAL"), ("C", 2000, "M13", 9.0, "OTHER")]
)


def _brute_force(rows):
    out = set()
    by_series: dict[str, list[tuple[int, int]]] = {}
    for sid, year, period, _value, kind in rows:
        if kind == "QUARTERLY":
            by_series.setdefault(sid, []).append((year, int(period[-1])))
    for sid, quarters in by_series.items():
        quarters.sort()
        index = [4 * y + q for y, q in quarters]
        for i, (y, q) in enumerate(quarters):
            qoq = index[i] - index[i - 1] if i >= 1 else None
            yoy = index[i] - index[i - 4] if i >= 4 else None
            qoq_gap = qoq is not None and qoq > 1
            yoy_gap = yoy is not None and yoy > 4
            if qoq_gap or yoy_gap:
                out.add((sid, y, f"Q0{q}", qoq, qoq_gap, yoy, yoy_gap))
    return out


def test_gap_crossing_changes_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "series_id string, year int, period string, value double, period_type string")
    got = {
        (r.series_id, r.year, r.period, r.qoq_quarters_apart, r.qoq_crosses_gap, r.yoy_quarters_apart, r.yoy_crosses_gap)
        for r in gap_crossing_changes(df).collect()
    }
    assert got == _brute_force(ROWS)
    assert not any(sid == "B" for sid, *_ in got)


def test_gap_crossing_changes_names_the_compared_quarter(spark):
    df = spark.createDataFrame(ROWS, "series_id string, year int, period string, value double, period_type string")
    rows = {(r.series_id, r.year, r.period): r for r in gap_crossing_changes(df).collect()}
    after_gap = rows[("A", 2003, "Q01")]
    assert (after_gap.qoq_compared_year, after_gap.qoq_compared_period, after_gap.qoq_quarters_apart) == (2001, "Q04", 5)
    assert (after_gap.yoy_compared_year, after_gap.yoy_compared_period, after_gap.yoy_quarters_apart) == (2000, "Q04", 9)
    assert rows[("C", 2000, "Q04")].yoy_compared_year is None
