"""Population coverage against a brute-force listing of covered and missing years."""

from __future__ import annotations

from pyspark.sql import Row

from tidemark.operators.analysis import population_coverage

# Small clean population rows: gaps of one and several years, a single-year nation,
# an unsorted input, a nation renamed over time and a row without a nation id.
ROWS = [
    ("N1", "Alpha", 2000, 10),
    ("N1", "Alpha", 2001, 11),
    ("N1", "Alpha", 2003, 12),
    ("N1", "Alpha New", 2008, 13),
    ("N1", "Alpha", 2004, 14),
    ("N2", "Beta", 1990, 5),
    ("N3", None, 2010, 7),
    ("N3", "Gamma", 2011, 8),
    ("N3", "Gamma", 2012, 9),
    (None, "Nobody", 2000, 1),
    (None, "Nobody", 2005, 1),
]


def _brute_force(rows):
    by_nation: dict[str, dict[int, str | None]] = {}
    for nation_id, nation, year, _ in rows:
        if nation_id is not None:
            by_nation.setdefault(nation_id, {})[year] = nation
    out = {}
    for nation_id, years in by_nation.items():
        first, last = min(years), max(years)
        missing = [y for y in range(first, last + 1) if y not in years]
        ranges = []
        for y in missing:
            if ranges and ranges[-1][1] == y - 1:
                ranges[-1] = (ranges[-1][0], y)
            else:
                ranges.append((y, y))
        out[nation_id] = (years[last], first, last, len(years), len(missing), ranges)
    return out


def test_population_coverage_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "nation_id string, nation string, year int, population bigint")
    got = population_coverage(df)
    assert got.columns == [
        "nation_id",
        "nation",
        "first_year",
        "last_year",
        "years_covered",
        "missing_count",
        "missing_ranges",
    ]
    result = {
        r.nation_id: (
            r.nation,
            r.first_year,
            r.last_year,
            r.years_covered,
            r.missing_count,
            [(m.first_missing, m.last_missing) for m in r.missing_ranges],
        )
        for r in got.collect()
    }
    assert result == _brute_force(ROWS)
    assert result["N1"][5] == [(2002, 2002), (2005, 2007)]
    assert result["N2"][4:] == (0, [])


def test_population_coverage_of_a_wide_span_lists_runs_not_years(spark):
    # Made-up junk years far apart: the gap is one run, not a billion rows.
    df = spark.createDataFrame(
        [Row(nation_id="N9", nation="Far", year=1, population=1), Row(nation_id="N9", nation="Far", year=2_000_000_000, population=2)]
    )
    (row,) = population_coverage(df).collect()
    assert row.missing_count == 1_999_999_998
    assert [(m.first_missing, m.last_missing) for m in row.missing_ranges] == [(2, 1_999_999_999)]
