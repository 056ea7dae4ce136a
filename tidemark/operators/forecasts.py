"""Forecasts of quarterly series, with ranges learned from how far off earlier ones would have been."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY, quarter_of, rank_pick

BACKTEST, FORECAST = "BACKTEST", "FORECAST"
STEPS = 4
#: Shorter series get no forecasts: four quarters to test on, four to start from and four to learn from.
LEAST_HISTORY = 12
#: Share of earlier errors that lie within the range.
COVERED = 0.8
FORECAST_COLUMNS = ["series_id", "kind", "step", "year", "period", "value", "naive_forecast", "forecast", "low", "high"]


def _levels(values: Column, known: Column) -> Column:
    """After each number of known values from four on: halfway between the last value and the median of four.

    The median keeps a single outlier from passing for the new level.
    """

    def level(n: Column) -> Column:
        four = F.sort_array(F.slice(values, n - 3, 4))
        return F.get(values, n - 1) / 2 + F.get(four, F.lit(1)) / 4 + F.get(four, F.lit(2)) / 4

    return F.transform(F.sequence(F.lit(4), known), level)


def _predict(n: Column, step: int, seasonal: bool) -> Column:
    """The value ``step`` quarters after the first ``n``: their level, or a third of the way to the same quarter a year before."""
    level, year_before = F.get("levels", n - 4), F.get("values", n - 5 + step)
    return level * 2 / 3 + year_before / 3 if seasonal else level


def _errors(step: int, seasonal: bool) -> Column:
    """How far off the forecasts from each earlier point were."""
    return F.transform(F.sequence(F.lit(4), F.col("known") - step), lambda n: F.abs(F.get("values", n - 1 + step) - _predict(n, step, seasonal)))


def _finite(value: Column) -> Column:
    return F.greatest(F.lit(-sys.float_info.max), F.least(F.lit(sys.float_info.max), value))


def forecast_series(observations: DataFrame) -> DataFrame:
    """The next four quarters of every series of 12 or more, and as a test its last four as forecast before them.

    A series is forecast by its recent level, or by that and the same quarter a year before,
    whichever was closer so far.  The range around a forecast holds ``COVERED`` of the errors that
    its method made in the past, so many quarters ahead.  Test forecasts (BACKTEST) know
    only what lies before the four quarters, for these choices too.  ``naive_forecast`` is the value four
    rows earlier.  One shuffle brings a series together, whose length the calendar bounds.
    """
    quarter = quarter_of("period", F.lit(QUARTERLY))
    place = (F.col("year").cast("long") * 4 + quarter - 1).alias("place")
    rows = observations.where(F.col("period_type") == QUARTERLY)
    series = rows.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct(place, "value"))).alias("rows")).where(F.size("rows") >= LEAST_HISTORY)

    kinds = [F.struct(F.lit(kind).alias("kind"), (F.size("rows") - held_back).alias("known")) for kind, held_back in ((BACKTEST, STEPS), (FORECAST, 0))]
    series = series.select("series_id", "rows", F.explode(F.array(*kinds)).alias("of")).select("series_id", "rows", "of.*")
    series = series.withColumn("values", F.transform("rows", lambda row: row["value"])).withColumn("levels", _levels(F.col("values"), F.col("known")))

    total = lambda seasonal: sum((F.aggregate(_errors(step, seasonal), F.lit(0.0), lambda a, b: a + b) for step in range(1, STEPS + 1)), F.lit(0.0))
    series = series.withColumn("seasonal", total(True) < total(False))

    def forecast(step: int) -> Column:
        choose = lambda what: F.when(F.col("seasonal"), what(True)).otherwise(what(False))
        known = F.col("known")
        ahead = F.when(F.col("kind") == BACKTEST, F.get("rows", known + step - 1)["place"]).otherwise(F.get("rows", known - 1)["place"] + step)
        return F.struct(
            F.lit(step).alias("step"),
            ahead.alias("place"),
            F.when(F.col("kind") == BACKTEST, F.get("values", known + step - 1)).alias("value"),
            F.get("values", known - 5 + step).alias("naive_forecast"),
            _finite(choose(lambda seasonal: _predict(known, step, seasonal))).alias("forecast"),
            rank_pick(F.sort_array(choose(lambda seasonal: _errors(step, seasonal))), COVERED).alias("reach"),
        )

    steps = series.select("series_id", "kind", F.explode(F.array(*[forecast(step) for step in range(1, STEPS + 1)])).alias("of")).select("series_id", "kind", "of.*")
    dated = steps.withColumns({
        "year": F.floor(F.col("place") / 4).try_cast("int"),
        "period": F.concat(F.lit("Q0"), (F.pmod("place", F.lit(4)) + 1).cast("string")),
        "low": _finite(F.col("forecast") - F.col("reach")),
        "high": _finite(F.col("forecast") + F.col("reach")),
    })
    return dated.select(*FORECAST_COLUMNS)
