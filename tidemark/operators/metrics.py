"""Gold-layer metrics over keyed periodic series.

Every per-series window is partitioned by ``series_id`` and ordered by year and
quarter.  All trailing frames are ``ROWS BETWEEN n PRECEDING AND 1 PRECEDING``: they count
rows, not calendar periods, and exclude the current row.  The lags, trailing means,
deviations, quartiles and history counts of one series share one window
specification, so Spark computes them with a single shuffle and sort.  Cleaned series
hold one row per period, so a window partition is bounded by the length of the
history, never by how often a line was republished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    QUARTERLY,
    direction,
    magnitude,
    pct_change,
    rank_pick,
    signed_pct_change,
    variation,
    z_score,
)
from tidemark.operators.enrich import FACT_COLUMNS, TEXT_COLUMNS

ROLLING_SIZES = (4, 8, 12)

QUARTERLY_METRIC_COLUMNS = [
    "previous_value",
    "qoq_change",
    "qoq_change_pct",
    "previous_year_same_quarter",
    "yoy_change",
    "yoy_change_pct",
    *[f"rolling_{n}_period_{s}" for n in ROLLING_SIZES for s in ("avg", "stddev")],
]
QUARTERLY_COLUMNS = [*FACT_COLUMNS, *QUARTERLY_METRIC_COLUMNS]

BASELINE_METRIC_COLUMNS = [
    "baseline_mean_8",
    "baseline_stddev_8",
    "baseline_mean_12",
    "baseline_stddev_12",
    "baseline_median_8",
    "baseline_q25_8",
    "baseline_q75_8",
    "baseline_iqr_8",
    "baseline_observation_count",
    "deviation_from_mean_8",
    "deviation_pct_from_mean_8",
]
BASELINE_COLUMNS = [*QUARTERLY_COLUMNS, *BASELINE_METRIC_COLUMNS]

MOVEMENT_METRIC_COLUMNS = [
    "movement_direction",
    "baseline_deviation",
    "baseline_deviation_pct",
    "z_score",
    "movement_magnitude",
]
MOVEMENT_COLUMNS = [*QUARTERLY_COLUMNS, *MOVEMENT_METRIC_COLUMNS]

ANNUAL_COLUMNS = [
    "series_id",
    "year",
    "annual_value",
    "avg_quarterly_value",
    "min_quarterly_value",
    "max_quarterly_value",
    "quarterly_stddev",
    "quarter_count",
    "population",
    *TEXT_COLUMNS,
    "previous_year_value",
    "yoy_change",
    "yoy_change_pct",
    "year_rank",
    "is_best_year",
]

STATISTICS_COLUMNS = [
    "series_id",
    *TEXT_COLUMNS,
    "observation_count",
    "first_year",
    "last_year",
    "mean_value",
    "median_value",
    "stddev_value",
    "min_value",
    "max_value",
    "q25",
    "q75",
    "coefficient_of_variation",
]

POPULATION_CONTEXT_COLUMNS = [
    "nation_id",
    "nation",
    "year",
    "population",
    "previous_year_population",
    "population_yoy_change",
    "population_yoy_change_pct",
    "population_rolling_3_year_avg",
]

GAP_CROSSING_COLUMNS = [
    "series_id",
    "year",
    "period",
    "qoq_compared_year",
    "qoq_compared_period",
    "qoq_quarters_apart",
    "qoq_crosses_gap",
    "yoy_compared_year",
    "yoy_compared_period",
    "yoy_quarters_apart",
    "yoy_crosses_gap",
]

GAP_COLUMNS = ["series_id", "gap_count", "missing_quarters", "first_missing_year", "first_missing_quarter"]


#: Duration codes whose values are percent changes already.
CHANGE_CODES = ("2", "3")


def growth() -> Column:
    """A quarterly row's growth in percent: its change on the quarter before, or the value itself where the series states changes."""
    return F.when(F.col("duration_code").isin(*CHANGE_CODES), F.col("value")).otherwise(F.col("qoq_change_pct"))


def series_window(*order: str, key: str = "series_id") -> Window:
    return Window.partitionBy(key).orderBy(*order)


def _trailing(w: Window, n: int) -> Window:
    return w.rowsBetween(-n, -1)


def quarterly_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("period_type") == QUARTERLY)


def with_trailing_metrics(rows: DataFrame, quartiles: bool = True) -> DataFrame:
    """Quarterly rows with every trailing statistic of their series added, in one window pass.

    ``rows`` need series_id, year, quarter and value.  Whatever else they hold is sorted along, so
    what depends on the series or the year alone is better joined afterwards.

    Spark moves filters below the columns that they read and writes out these columns' whole formulas
    there, so a filter by severity would sort each row's trailing values dozens of times.  It moves none
    below ``inline``, which therefore hands on the quartiles.  Spark does not drop it when nobody reads
    them; without ``quartiles`` they, the median and the distance between them are left out.
    """
    w = series_window("year", "quarter")
    v, given = F.col("value"), rows.columns
    windowed = rows.select(
        *given,
        F.lag(v, 1).over(w).alias("previous_value"),
        F.lag(v, 4).over(w).alias("previous_year_same_quarter"),
        *[F.avg(v).over(_trailing(w, n)).alias(f"rolling_{n}_period_avg") for n in ROLLING_SIZES],
        *[F.stddev_samp(v).over(_trailing(w, n)).alias(f"rolling_{n}_period_stddev") for n in ROLLING_SIZES],
        F.collect_list(v).over(_trailing(w, 8)).alias("_last_8"),
        F.count(v).over(_trailing(w, 12)).alias("baseline_observation_count"),
    )
    ranked = []
    if quartiles:
        last = windowed.withColumn("_sorted_8", F.sort_array("_last_8"))
        places = {"baseline_median_8": 0.5, "baseline_q25_8": 0.25, "baseline_q75_8": 0.75}
        windowed = last.select("*", F.inline(F.array(F.struct(*[rank_pick("_sorted_8", p).alias(name) for name, p in places.items()]))))
        ranked = [*places, (F.col("baseline_q75_8") - F.col("baseline_q25_8")).alias("baseline_iqr_8")]
    return windowed.select(
        *given,
        "previous_value",
        (v - F.col("previous_value")).alias("qoq_change"),
        pct_change(v, "previous_value").alias("qoq_change_pct"),
        "previous_year_same_quarter",
        (v - F.col("previous_year_same_quarter")).alias("yoy_change"),
        pct_change(v, "previous_year_same_quarter").alias("yoy_change_pct"),
        *[f"rolling_{n}_period_{s}" for n in ROLLING_SIZES for s in ("avg", "stddev")],
        F.col("rolling_8_period_avg").alias("baseline_mean_8"),
        F.col("rolling_8_period_stddev").alias("baseline_stddev_8"),
        F.col("rolling_12_period_avg").alias("baseline_mean_12"),
        F.col("rolling_12_period_stddev").alias("baseline_stddev_12"),
        *ranked,
        "baseline_observation_count",
        (v - F.col("rolling_8_period_avg")).alias("deviation_from_mean_8"),
        pct_change(v, "rolling_8_period_avg").alias("deviation_pct_from_mean_8"),
    )


def trailing_metrics(fact: DataFrame) -> DataFrame:
    """Quarterly fact rows with every trailing statistic.

    Columns: the fact columns, the quarterly metrics (lags, changes, rolling 4/8/12
    means and sample deviations) and the baselines (8 and 12 quarter moments, exact
    trailing quartiles of the 8 preceding values, history count, deviation from the
    8-quarter mean).
    """
    return with_trailing_metrics(quarterly_rows(fact).select(*FACT_COLUMNS)).select(*BASELINE_COLUMNS)


def series_quarterly_metrics(fact: DataFrame) -> DataFrame:
    """Quarterly fact rows with quarter-over-quarter, year-over-year and rolling metrics."""
    return with_trailing_metrics(quarterly_rows(fact).select(*FACT_COLUMNS), quartiles=False).select(*QUARTERLY_COLUMNS)


def series_baselines(fact: DataFrame) -> DataFrame:
    """Quarterly metrics plus trailing 8 and 12 quarter baselines."""
    return trailing_metrics(fact).select(*BASELINE_COLUMNS)


def movement_columns(include_direction: bool = True) -> list[Column]:
    """Movement context of a quarterly metrics row against its trailing 4-quarter mean."""
    v = F.col("value")
    heading = [direction("qoq_change").alias("movement_direction")] if include_direction else []
    return [
        *heading,
        (v - F.col("rolling_4_period_avg")).alias("baseline_deviation"),
        pct_change(v, "rolling_4_period_avg").alias("baseline_deviation_pct"),
        z_score(v, "rolling_4_period_avg", "rolling_4_period_stddev").alias("z_score"),
        magnitude("qoq_change_pct").alias("movement_magnitude"),
    ]


def series_movement(quarterly: DataFrame) -> DataFrame:
    """Quarterly metrics plus direction, magnitude and deviation from the 4-quarter mean."""
    return quarterly.select(*QUARTERLY_COLUMNS, *movement_columns())


def series_annual_metrics(fact: DataFrame) -> DataFrame:
    """Per series and year over quarterly rows: sum (partial years too), spread, YoY
    change against the previous row and a best-year rank (ties to the later year).

    A year's values, four at most, are added from the smallest to the greatest, so the
    sum does not depend on the order in which rows meet; equal years therefore tie exactly
    and the later one wins, however the data is partitioned.

    Population and text are functions of the year and the series, so they ride along
    as grouping keys: the aggregate needs no join back to the dimension.
    """
    carried = ["population", *TEXT_COLUMNS]
    annual = (
        quarterly_rows(fact)
        .groupBy("series_id", "year", *carried)
        .agg(
            F.when(F.count("value") > 0, F.aggregate(F.sort_array(F.collect_list("value")), F.lit(0.0), lambda total, value: total + value)).alias("annual_value"),
            F.avg("value").alias("avg_quarterly_value"),
            F.min("value").alias("min_quarterly_value"),
            F.max("value").alias("max_quarterly_value"),
            F.stddev_samp("value").alias("quarterly_stddev"),
            F.count("value").alias("quarter_count"),
        )
    )
    by_year = series_window("year")
    by_size = Window.partitionBy("series_id").orderBy(F.desc("annual_value"), F.desc("year"))
    prev = F.lag("annual_value", 1).over(by_year)
    rank = F.row_number().over(by_size)
    ranked = annual.select(
        *[c for c in ANNUAL_COLUMNS if c in annual.columns],
        prev.alias("previous_year_value"),
        rank.alias("year_rank"),
    )
    return ranked.select(
        *ANNUAL_COLUMNS[:14],
        (F.col("annual_value") - F.col("previous_year_value")).alias("yoy_change"),
        pct_change("annual_value", "previous_year_value").alias("yoy_change_pct"),
        "year_rank",
        (F.col("year_rank") == 1).alias("is_best_year"),
    )


def series_statistics(fact: DataFrame) -> DataFrame:
    """Per-series profile over all period types, with exact quartiles.

    Quartiles are data values at 1-based rank ``ceil(p * n)``: one window sorts each
    series by value and numbers its rows, and the aggregate that follows reuses the
    window's partitioning, so the whole profile costs one shuffle.
    """
    w_sorted = Window.partitionBy("series_id").orderBy("value")
    w_whole = w_sorted.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = fact.select(
        "series_id",
        *TEXT_COLUMNS,
        "year",
        "value",
        F.row_number().over(w_sorted).alias("_rank"),
        F.count(F.lit(1)).over(w_whole).alias("_n"),
    )

    def at_rank(p: float) -> Column:
        return F.max(F.when(F.col("_rank") == F.ceil(F.col("_n") * p), F.col("value")))

    profile = ranked.groupBy("series_id", *TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("value").alias("mean_value"),
        at_rank(0.5).alias("median_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        at_rank(0.25).alias("q25"),
        at_rank(0.75).alias("q75"),
    )
    return profile.select(
        *STATISTICS_COLUMNS[:-1],
        variation("stddev_value", "mean_value").alias("coefficient_of_variation"),
    )


def population_context(population: DataFrame) -> DataFrame:
    """Population per nation and year with change against the previous row and the
    mean of up to three preceding rows."""
    w = series_window("year", key="nation_id")
    prev = F.lag("population", 1).over(w)
    with_prev = population.select(
        "nation_id",
        "nation",
        "year",
        "population",
        prev.alias("previous_year_population"),
        F.avg("population").over(_trailing(w, 3)).alias("population_rolling_3_year_avg"),
    )
    change = F.col("population") - F.col("previous_year_population")
    return with_prev.select(
        "nation_id",
        "nation",
        "year",
        "population",
        "previous_year_population",
        change.alias("population_yoy_change"),
        signed_pct_change(change, "previous_year_population").alias("population_yoy_change_pct"),
        "population_rolling_3_year_avg",
    )


def quarter_gaps(observations: DataFrame) -> DataFrame:
    """Series whose quarterly history skips quarters.

    Quarter index = 4 * year + quarter; consecutive rows more than one index apart
    form a gap.  Columns: series_id, gap_count, missing_quarters, first_missing_year,
    first_missing_quarter.
    """
    idx = F.col("year") * 4 + F.substring("period", 3, 1).cast("int")
    indexed = observations.where(F.col("period_type") == QUARTERLY).select("series_id", idx.alias("_idx"))
    w = series_window("_idx")
    steps = indexed.select("series_id", "_idx", (F.col("_idx") - F.lag("_idx", 1).over(w)).alias("_step"))
    gap = F.col("_step") > 1
    per_series = (
        steps.groupBy("series_id")
        .agg(
            F.count_if(gap).alias("gap_count"),
            F.sum(F.when(gap, F.col("_step") - 1)).alias("missing_quarters"),
            F.min(F.when(gap, F.col("_idx") - F.col("_step") + 1)).alias("_first"),
        )
        .where(F.col("gap_count") > 0)
    )
    first = F.col("_first")
    first_year = F.floor((first - 1) / 4).cast("int")
    return per_series.select(
        "series_id",
        "gap_count",
        F.col("missing_quarters").cast("bigint").alias("missing_quarters"),
        first_year.alias("first_missing_year"),
        (first - first_year * 4).cast("int").alias("first_missing_quarter"),
    )


def gap_crossing_changes(observations: DataFrame) -> DataFrame:
    """Quarterly rows whose row-based changes compare against the wrong quarter.

    Quarter-over-quarter changes use the previous row and year-over-year changes the
    row four back, so after a missing quarter they silently compare against an older
    quarter.  Listed are the rows where the previous row is not the previous quarter
    (``qoq_crosses_gap``) or the row four back is not the same quarter a year earlier
    (``yoy_crosses_gap``), with the year and period each change actually compares
    against and how many quarters apart it is.  Rows with no earlier row (or fewer
    than four) have nothing to compare and are not listed for that change.

    One window per series ordered by quarter index; cleaned series hold one row per
    quarter, so a window partition is bounded by the length of the history.
    """
    idx = F.col("year") * 4 + F.substring("period", 3, 1).cast("int")
    indexed = observations.where(F.col("period_type") == QUARTERLY).select("series_id", "year", "period", idx.alias("_idx"))
    w = series_window("_idx")
    lagged = indexed.select(
        "series_id",
        "year",
        "period",
        F.lag("year", 1).over(w).alias("qoq_compared_year"),
        F.lag("period", 1).over(w).alias("qoq_compared_period"),
        (F.col("_idx") - F.lag("_idx", 1).over(w)).alias("qoq_quarters_apart"),
        F.lag("year", 4).over(w).alias("yoy_compared_year"),
        F.lag("period", 4).over(w).alias("yoy_compared_period"),
        (F.col("_idx") - F.lag("_idx", 4).over(w)).alias("yoy_quarters_apart"),
    )
    flagged = lagged.select(
        "*",
        F.coalesce(F.col("qoq_quarters_apart") > 1, F.lit(False)).alias("qoq_crosses_gap"),
        F.coalesce(F.col("yoy_quarters_apart") > 4, F.lit(False)).alias("yoy_crosses_gap"),
    )
    return flagged.where(F.col("qoq_crosses_gap") | F.col("yoy_crosses_gap")).select(*GAP_CROSSING_COLUMNS)
