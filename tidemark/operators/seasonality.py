"""Seasonal adjustment of series that are published unadjusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY, quarter_of


def seasonal_adjustment(observations: DataFrame, dim: DataFrame) -> DataFrame:
    """Quarterly values split into trend, seasonal effect and adjusted value, for unadjusted series of ``dim``.

    The trend is the mean of a year centred on the quarter, so it needs two quarters on each side.
    A quarter's effect is its mean distance from the trend over all years, less the mean of all four,
    so that the effects add up to 0; without a trend in each of the four there is none.  A
    series above 0 throughout is split by factors (``seasonal`` is the logarithm of one), others by
    sums.  All windows share one shuffle by series, whose length the calendar bounds.
    """
    unadjusted = dim.where(~F.col("is_seasonally_adjusted")).select("series_id")
    quarter = quarter_of("period", F.lit(QUARTERLY))
    place = F.col("year").cast("long") * 4 + quarter - 1
    rows = observations.where(F.col("period_type") == QUARTERLY).join(unadjusted, "series_id", "left_semi")
    rows = rows.select("series_id", "year", "period", "value", quarter.alias("quarter"), place.alias("place"))

    series = Window.partitionBy("series_id")
    in_order = series.orderBy("place")
    near = lambda column, away: (F.lag(column, -away) if away < 0 else F.lead(column, away)).over(in_order)
    rows = rows.withColumn("by_factors", F.min("value").over(series) > 0)
    rows = rows.withColumn("x", F.when(F.col("by_factors"), F.ln("value")).otherwise(F.col("value")))
    complete = (near("place", -2) == F.col("place") - 2) & (near("place", 2) == F.col("place") + 2)
    year = near("x", -2) / 2 + near("x", -1) + F.col("x") + near("x", 1) + near("x", 2) / 2
    rows = rows.withColumn("level", F.when(complete, year / 4))

    distance = F.col("x") - F.col("level")
    effects = [F.avg(F.when(F.col("quarter") == q, distance)).over(series) for q in range(1, 5)]
    rows = rows.withColumn("effects", F.array(*effects))
    effect = lambda q: F.get("effects", q - 1)
    rows = rows.withColumn("seasonal", effect(F.col("quarter")) - sum((effect(F.lit(q)) for q in range(2, 5)), effect(F.lit(1))) / 4)
    back = lambda x: F.when(F.col("by_factors"), F.exp(x)).otherwise(x)
    return rows.select("series_id", "year", "period", "value", back(F.col("level")).alias("trend"), "seasonal", back(F.col("x") - F.col("seasonal")).alias("adjusted_value"))
