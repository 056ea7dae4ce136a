"""Forecasts: quality on held-out quarters, no leaks, and a plain version of the method."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import OBSERVATION_SCHEMA, quarters
from tidemark.operators.clean import clean_observations
from tidemark.operators.forecasts import forecast_series
from tidemark.plans import jobs


def forecasts(spark, lines: list[tuple]) -> dict:
    found = forecast_series(clean_observations(spark.createDataFrame(lines, OBSERVATION_SCHEMA)))
    return {(r.series_id, r.kind, r.step): r for r in found.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_quality_on_the_last_known_quarters(spark, data_dir, tables):
    rows = jobs.forecast_series(spark, f"{data_dir}/{tables}").toPandas()
    assert (rows.low <= rows.forecast).all() and (rows.forecast <= rows.high).all()
    tested = rows[rows.kind == "BACKTEST"]
    assert len(tested) * 2 == len(rows) and rows[rows.kind == "FORECAST"].value.isna().all()
    assert 0.7 < ((tested.low <= tested.value) & (tested.value <= tested.high)).mean() < 0.9
    errors = tested.assign(naive=(tested.naive_forecast - tested.value).abs(), ours=(tested.forecast - tested.value).abs())
    errors = errors.groupby("series_id")[["naive", "ours"]].sum().query("naive > 0")
    assert (errors.ours < errors.naive).mean() > 0.65


def plain_forecast(values: list[float]) -> list[tuple]:
    """Forecast and range for each of the next four quarters."""

    def predict(n, step, seasonal):
        four = sorted(values[n - 4 : n])
        level = values[n - 1] / 2 + four[1] / 4 + four[2] / 4
        return level * 2 / 3 + values[n - 5 + step] / 3 if seasonal else level

    errors = {(step, seasonal): [abs(values[n - 1 + step] - predict(n, step, seasonal)) for n in range(4, len(values) - step + 1)] for step in range(1, 5) for seasonal in (True, False)}
    seasonal = sum(sum(errors[step, True]) for step in range(1, 5)) < sum(sum(errors[step, False]) for step in range(1, 5))
    result = []
    for step in range(1, 5):
        past = sorted(errors[step, seasonal])
        result.append((predict(len(values), step, seasonal), past[math.ceil(0.8 * len(past)) - 1]))
    return result


def test_equals_the_plain_method_and_dates_follow_the_last_row(spark):
    dice = random.Random(2)
    values = {name: [round(dice.gauss(100, 5) + (i % 4) * season, 1) for i in range(n)] for name, n, season in [("A", 12, 0), ("B", 31, 40), ("C", 45, 0), ("D", 11, 0)]}
    found = forecasts(spark, [line for name, series in values.items() for line in quarters(name, 2000, series)])
    assert {key[0] for key in found} == {"A", "B", "C"} and len(found) == 3 * 8
    for (name, kind, step), row in found.items():
        series = values[name]
        known = series if kind == "FORECAST" else series[:-4]
        forecast, reach = plain_forecast(known)[step - 1]
        assert [row.forecast, row.low, row.high] == pytest.approx([forecast, forecast - reach, forecast + reach])
        place = len(known) + step - 1
        assert (row.year, row.period) == (2000 + place // 4, f"Q0{place % 4 + 1}") and row.naive_forecast == series[place - 4]
        assert row.value == (series[place] if kind == "BACKTEST" else None)


def test_the_last_four_values_do_not_leak(spark):
    values = [3.0, 5, 4, 6, 3, 7, 4, 6, 5, 5, 4, 8, 3, 6, 4, 7]
    one, other = (forecasts(spark, quarters("A", 2000, values[:-4] + last)) for last in ([1, 2, 3, 4], [-900, 1e9, 0, 7]))
    for step in range(1, 5):
        assert one["A", "BACKTEST", step][-4:] == other["A", "BACKTEST", step][-4:]


def test_gaps_repeats_and_huge_values(spark):
    lines = quarters("A", 2000, [1e308, -1e308] * 10) + quarters("B", 2000, [5] * 12)[:-1] + [("B", "2005", "Q04", "5", None)] * 2
    found = forecasts(spark, lines)
    assert all(math.isfinite(x) for r in found.values() for x in (r.forecast, r.low, r.high))
    assert all(r.low <= r.forecast <= r.high for r in found.values())
    assert [(found["B", "FORECAST", s].year, found["B", "FORECAST", s].period) for s in (1, 4)] == [(2006, "Q01"), (2006, "Q04")]
    assert found["B", "BACKTEST", 4].year == 2005 and found["B", "BACKTEST", 3].period == "Q03"
