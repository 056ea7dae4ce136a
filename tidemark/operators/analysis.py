"""Analytical questions and monitoring summaries over the gold and statistical layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_text, direction
from tidemark.operators.anomaly import (
    CRITICAL,
    DEFAULT_RULES,
    EVENT_SEVERITIES,
    HIGH,
    MEDIUM,
    SEVERITY_LEVELS,
    ScoringRules,
)

HEADLINE_PERIOD = "Q01"
POPULATION_YEARS = (2013, 2018)
SEARCH_KEYWORD = "hourly compensation"
TOP_MOVERS = 20

# Percentile sketch accuracy: rank error is at most n / accuracy.
SKETCH_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def population_stats(context: DataFrame, years: tuple[int, int] = POPULATION_YEARS) -> DataFrame:
    """Per nation over an inclusive year range: years, mean population and population
    standard deviation rounded half away from zero."""
    lo, hi = years
    return (
        context.where(F.col("year").between(lo, hi))
        .groupBy("nation_id")
        .agg(
            F.count(F.lit(1)).alias("year_count"),
            F.avg("population").alias("mean_population"),
            F.round(F.stddev_pop("population"), 0).alias("standard_deviation"),
        )
    )


def best_year_by_series(annual: DataFrame) -> DataFrame:
    """For every series, the year with the largest sum of quarterly values."""
    return annual.where(F.col("year_rank") == 1).select("series_id", "series_label", "year", "annual_value")


def headline_series(raw_observations: DataFrame) -> DataFrame:
    """One row: the trimmed series_id holding the most raw lines (ties: smallest id).

    Lines are counted with a map-side combined aggregate, so the hot series costs one
    row per map task; only the per-series counts are ordered.
    """
    counts = (
        raw_observations.select(clean_text("series_id").alias("series_id"))
        .where(F.col("series_id").isNotNull())
        .groupBy("series_id")
        .count()
    )
    return counts.orderBy(F.desc("count"), F.asc("series_id")).limit(1).select("series_id")


def is_lookup_line(series_id: str | None, period: str = HEADLINE_PERIOD) -> Column:
    """Whether a raw observation line is of the given series and period."""
    return (clean_text("series_id") == F.lit(series_id)) & (F.upper(clean_text("period")) == period)


def series_period_lookup(fact: DataFrame) -> DataFrame:
    """The facts of one series and period across years, newest first."""
    return fact.select("year", "series_id", "series_label", "period", "value", "population").orderBy(F.desc("year"))


def population_gaps(fact: DataFrame) -> DataFrame:
    """Observation years without a home-nation population figure, with how many fact
    rows (and series) miss their population because of it."""
    return (
        fact.where(F.col("population").isNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("series_id").alias("series_count"))
    )


def population_coverage(population: DataFrame) -> DataFrame:
    """Per nation: the span of years with a population figure and the runs of years
    missing inside that span.

    Columns: nation_id, nation (name of the latest year), first_year, last_year,
    years_covered, missing_count, missing_ranges (array of (first_missing,
    last_missing) in year order).  Rows without a nation id are left out.

    Gaps are found with one lag per nation rather than by listing every year of the
    span, so a span of junk years cannot blow up the row count; the window partition
    and the collected gap list hold at most one entry per covered year of a nation.
    """
    rows = population.where(F.col("nation_id").isNotNull()).select("nation_id", "nation", "year")
    previous = F.lag("year").over(Window.partitionBy("nation_id").orderBy("year"))
    gaps = (
        rows.select("nation_id", "year", previous.alias("previous_year"))
        .where(F.col("year") - F.col("previous_year") > 1)
        .groupBy("nation_id")
        .agg(
            F.sum(F.col("year") - F.col("previous_year") - 1).alias("missing_count"),
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (F.col("previous_year") + 1).alias("first_missing"),
                        (F.col("year") - 1).alias("last_missing"),
                    )
                )
            ).alias("missing_ranges"),
        )
    )
    spans = rows.groupBy("nation_id").agg(
        F.max_by("nation", "year").alias("nation"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_covered"),
    )
    no_gaps = F.array().cast("array<struct<first_missing:int,last_missing:int>>")
    return spans.join(gaps, on="nation_id", how="left").select(
        "nation_id",
        "nation",
        "first_year",
        "last_year",
        "years_covered",
        F.coalesce("missing_count", F.lit(0).cast("bigint")).alias("missing_count"),
        F.coalesce("missing_ranges", no_gaps).alias("missing_ranges"),
    )


def series_by_keyword(dim: DataFrame, keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Series whose label contains ``keyword``, ignoring case."""
    return dim.where(F.lower("series_label").contains(keyword.lower())).select(
        "series_id",
        "series_label",
        "is_manufacturing",
        "is_seasonally_adjusted",
        "series_start_year",
        "series_end_year",
    )


def severity_distribution(scores: DataFrame) -> DataFrame:
    """Scored rows and distinct series per severity level, every level listed."""
    counts = scores.groupBy("severity").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("series_id").alias("series_count"),
    )
    levels = scores.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SEVERITY_LEVELS])).alias("severity")
    )
    return levels.join(counts, on="severity", how="left").select(
        "severity",
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        F.coalesce("series_count", F.lit(0).cast("bigint")).alias("series_count"),
    )


def anomaly_signal_counts(events: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Per severity: events and how many of them each signal's message appears in."""
    reason = F.col("anomaly_reason")
    names = ["z_signals", "iqr_signals", "qoq_signals", "yoy_signals"]
    return events.groupBy("severity").agg(
        F.count(F.lit(1)).alias("events"),
        *[
            F.count_if(F.coalesce(reason.contains(s.message), F.lit(False))).alias(n)
            for n, s in zip(names, rules.signals())
        ],
    )


def sector_anomaly_counts(events: DataFrame) -> DataFrame:
    """Anomaly events per sector and year, split by severity."""
    sev = F.col("severity")
    return events.groupBy("sector_name", "year").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(sev == MEDIUM).alias("medium"),
        F.count_if(sev == HIGH).alias("high"),
        F.count_if(sev == CRITICAL).alias("critical"),
        F.count_distinct("series_id").alias("series_count"),
    )


def anomaly_rate_by_year(scores: DataFrame) -> DataFrame:
    """Per year: ready quarters, those flagged MEDIUM or above, and their share."""
    return (
        scores.where(F.col("baseline_ready"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("ready_rows"),
            F.count_if(F.col("severity").isin(*EVENT_SEVERITIES)).alias("flagged_rows"),
        )
        .select("year", "ready_rows", "flagged_rows", (F.col("flagged_rows") / F.col("ready_rows")).alias("flagged_share"))
    )


def latest_quarter_snapshot(scores: DataFrame) -> DataFrame:
    """Each series' most recent scored quarter.

    A rank-1 filter next to the window lets Spark apply a per-partition group limit
    before the shuffle, and the scores are already partitioned by series.
    """
    w = Window.partitionBy("series_id").orderBy(F.desc("observation_date"))
    latest = scores.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1)
    return latest.select(
        "series_id",
        "series_label",
        "year",
        "period",
        "value",
        "qoq_change_pct",
        "yoy_change_pct",
        "anomaly_score",
        "severity",
    )


def top_movers(quarterly: DataFrame, k: int = TOP_MOVERS) -> DataFrame:
    """The k largest absolute quarter-over-quarter changes in the latest quarter.

    The latest date is a one-row global aggregate, broadcast into a semi join; the
    top k is a bounded ordered take, so no task holds more than k rows per partition.
    """
    latest = quarterly.agg(F.max("observation_date").alias("observation_date"))
    current = quarterly.join(F.broadcast(latest), on="observation_date", how="left_semi").where(
        F.col("qoq_change_pct").isNotNull()
    )
    order = [F.desc(F.abs("qoq_change_pct")), F.asc("series_id")]
    top = current.orderBy(*order).limit(k)
    ranked = top.select(
        "*",
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
    )
    return ranked.select(
        "rank",
        "series_id",
        "series_label",
        "value",
        "previous_value",
        "qoq_change_pct",
        direction("qoq_change").alias("movement_direction"),
    )


def approx_series_quartiles(fact: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per-series quartiles from mergeable quantile sketches (rank error <= n / accuracy).

    Sketches combine map-side, so a series of any length never has to be sorted in one
    task.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        fact.groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("series_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median_value"), F.col("_q")[2].alias("q75"))
    )


def approx_distinct_series(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sector and year: sketch estimate of distinct series and exact row count."""
    return fact.groupBy("sector_name", "year").agg(
        F.approx_count_distinct("series_id", rsd).alias("series_estimate"),
        F.count(F.lit(1)).alias("observations"),
    )


def approx_value_percentiles_by_measure(fact: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per measure over quarterly rows: 1st, 50th and 99th percentile from sketches."""
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return (
        fact.where(F.col("period_type") == "QUARTERLY")
        .groupBy("measure_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("measure_code", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )
