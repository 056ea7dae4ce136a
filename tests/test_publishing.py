"""Published releases against a plain replay, stops at every step, and late releases."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, duck
from tidemark.plans import publishing
from tidemark.plans.publishing import  publish_releases

SCHEMA = "line_id long, released_at timestamp, series_id string, year string, period string, value string, footnote_codes string"


def lines(spark, *releases: list[tuple]):
    """Each release is a list of (series, year, period, value), made up for the tests."""
    rows = [(100 * day + i, datetime(2024, 1, day), *line, None) for day, release in enumerate(releases, 1) for i, line in enumerate(release)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_equals_reference_sql(spark, data_dir, tmp_path, tables):
    folder = f"{data_dir}/{tables}"
    found = publish_releases(spark, folder, str(tmp_path))
    assert_same_rows(found.collect(), duck(folder).sql(publishing.PUBLISH_RELEASES).fetchall())
    again = publish_releases(spark, folder, str(tmp_path))
    assert again.exceptAll(found).count() == 0 and again.count() == found.count() > 1


RELEASES = (
    [("A", "2020", "Q01", "1"), ("A", "2020", "Q02", "2"), ("A", "2020", "Q02", "3"), ("A", "x", "Q02", "3")],
    [("A", "2020", "Q01", "1.0"), ("A", "2020", "Q02", "4"), ("B", "2223", "Q02", "4")],
    [(" ", "2020", "Q01", "1")],
    [("A ", "2020", "q02", "3"), ("A", "2020", "Q01", "5"), ("B", "2020", "Q01", "5")],
)
EXPECTED = [(4, 1, True, 2, 0, 0, 2), (3, 0, False, 0, 0, 0, 2), (1, 1, False, 0, 0, 0, 2), (3, 0, True, 1, 1, 1, 3)]


def report(df) -> list[tuple]:
    return [tuple(r)[1:] for r in df.orderBy("released_at").collect()]
