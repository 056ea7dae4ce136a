"""Runnable jobs: each takes a SparkSession and the folder of raw landing tables.

A job builds its dataset from the raw tables with the operators of
``tidemark.operators``, stores it in the layer store when the dataset is a stored
layer (replacing the previous version), and returns the result as a DataFrame.  The
store lives under ``store_root`` or, by default, under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analysis, breaks, clean, codes, comovement, enrich, forecasts, metrics, peers, releases, seasonality
from tidemark.plans.datasets import Datasets
from tidemark.session import apply_runtime_conf
from tidemark.sources.layers import LayerStore
from tidemark.sources.tables import RawInputs


def datasets_for(spark: SparkSession, source_dir: str) -> Datasets:
    """The dataset graph over the raw tables in ``source_dir``."""
    apply_runtime_conf(spark)
    return Datasets(RawInputs(spark, source_dir))


def _store(spark: SparkSession, store_root: str | None) -> LayerStore:
    return LayerStore.for_session(spark, store_root)


def _stored(spark: SparkSession, source_dir: str, layer: str, name: str, store_root: str | None) -> DataFrame:
    df = getattr(datasets_for(spark, source_dir), name)
    return _store(spark, store_root).write(df, layer, name)


# Silver ------------------------------------------------------------------------------


def clean_observations(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed, classified observations, one per (series_id, year, period); stored in silver."""
    return _stored(spark, source_dir, "silver", "clean_observations", store_root)


def clean_series(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Deduplicated series catalog with sector, class and measure names; stored in silver."""
    return _stored(spark, source_dir, "silver", "clean_series", store_root)


def clean_population(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """One population figure per nation and year; stored in silver."""
    return _stored(spark, source_dir, "silver", "clean_population", store_root)


def enrich_observations(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Clean observations with series metadata and home-nation population; stored in silver."""
    return _stored(spark, source_dir, "silver", "enrich_observations", store_root)


def observation_rejects(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Raw observation lines dropped by cleaning, with the reason; stored as quarantine."""
    return _stored(spark, source_dir, "quarantine", "observation_rejects", store_root)


def orphan_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series with clean observations but no catalog row, with their row count and year span.

    Observations are first reduced to one row per series (map-side combined), so the
    anti join against the catalog runs on series, not on observations.
    """
    ds = datasets_for(spark, source_dir)
    per_series = ds.clean_observations.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_series.join(ds.clean_series.select("series_id"), on="series_id", how="left_anti")


def duplicate_observation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation keys that occur on more than one raw line, with counts and value range."""
    return clean.duplicate_observation_groups(datasets_for(spark, source_dir).raw.observations)


def series_catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series ids listed more than once in the catalog, and which columns disagree."""
    return clean.series_catalog_conflicts(datasets_for(spark, source_dir).raw.series)


#: Files that spell out codes, landed as they are.
CODE_TABLES = ["pr_period", "pr_footnote", "pr_duration", "pr_seasonal"]


def decode_observations(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Clean observations with their codes spelt out; the code files are stored in bronze."""
    ds, store = datasets_for(spark, source_dir), _store(spark, store_root)
    landed = [store.write(ds.raw.table(name), "bronze", name) for name in CODE_TABLES]
    return codes.decode_observations(ds.clean_observations, ds.clean_series, *landed)


# Gold --------------------------------------------------------------------------------


def dim_series(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Series dimension with label and flags; stored in gold."""
    return _stored(spark, source_dir, "gold", "dim_series", store_root)


def fact_productivity(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Observation fact with metadata, label, quarter, period date and population; stored in gold."""
    return _stored(spark, source_dir, "gold", "fact_productivity", store_root)


def series_annual_metrics(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Per series and year sums, spread, YoY change and best-year rank; stored in gold."""
    return _stored(spark, source_dir, "gold", "series_annual_metrics", store_root)


def series_quarterly_metrics(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """QoQ and YoY changes and rolling 4/8/12 quarter moments; stored in gold."""
    return _stored(spark, source_dir, "gold", "series_quarterly_metrics", store_root)


def series_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-series profile over all observations with exact quartiles."""
    return datasets_for(spark, source_dir).series_statistics


def population_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population per nation and year with growth and a trailing three-year mean."""
    return datasets_for(spark, source_dir).population_context


def series_movement(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Direction, magnitude and deviation from the 4-quarter mean per quarter; stored in gold."""
    return _stored(spark, source_dir, "gold", "series_movement", store_root)


def quarter_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series whose quarterly history skips quarters."""
    return metrics.quarter_gaps(datasets_for(spark, source_dir).clean_observations)


def gap_crossing_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly rows whose quarter-over-quarter or year-over-year change crosses a gap."""
    return metrics.gap_crossing_changes(datasets_for(spark, source_dir).clean_observations)


# Statistical -------------------------------------------------------------------------


def series_baselines(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Trailing 8 and 12 quarter baselines; stored in the statistical layer."""
    return _stored(spark, source_dir, "statistical", "series_baselines", store_root)


def anomaly_scores(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Anomaly signals, score and severity for every quarter; stored in the statistical layer."""
    return _stored(spark, source_dir, "statistical", "anomaly_scores", store_root)


def anomaly_events(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Quarters of severity MEDIUM or above with a reason; stored in the statistical layer."""
    return _stored(spark, source_dir, "statistical", "anomaly_events", store_root)


# Serving -----------------------------------------------------------------------------


def dashboard_overview(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """One-row headline figures; stored in serving.

    Observations and anomalies are counted apart, so the clean observations are computed once for both."""
    ds = datasets_for(spark, source_dir).materialize(["clean_observations"])
    return _store(spark, store_root).write(ds.dashboard_overview, "serving", "dashboard_overview")


def dashboard_series_trend(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Trend rows with rolling means and changes; stored in serving."""
    return _stored(spark, source_dir, "serving", "dashboard_series_trend", store_root)


def dashboard_anomalies(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Anomaly events with four-quarter movement context; stored in serving."""
    return _stored(spark, source_dir, "serving", "dashboard_anomalies", store_root)


def dashboard_best_years(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Each series' best year; stored in serving."""
    return _stored(spark, source_dir, "serving", "dashboard_best_years", store_root)


# Questions and monitoring ------------------------------------------------------------


def population_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nation, 2013-2018: years, mean population and population standard deviation."""
    return analysis.population_stats(datasets_for(spark, source_dir).population_context)


def best_year_by_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series' year with the largest sum of quarterly values (later year on ties)."""
    return datasets_for(spark, source_dir).best_year_by_series


def series_period_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline series' Q01 values across years, newest first, with population.

    Only the raw lines of that series and period are cleaned and enriched.
    """
    ds = datasets_for(spark, source_dir)
    headline = ds.headline_series.first()
    lines = ds.raw.observations.where(analysis.is_lookup_line(headline and headline.series_id))
    return analysis.series_period_lookup(Datasets(ds.raw.with_tables(pr_data_current=lines)).fact_productivity)


def population_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation years lacking a home-nation population figure."""
    return analysis.population_gaps(datasets_for(spark, source_dir).fact_productivity)


def population_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nation, the years with a population figure and the missing runs between them."""
    return analysis.population_coverage(datasets_for(spark, source_dir).clean_population)


def series_by_keyword(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series whose label mentions hourly compensation."""
    return analysis.series_by_keyword(datasets_for(spark, source_dir).dim_series)


def severity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored quarters and series per severity level."""
    return analysis.severity_distribution(datasets_for(spark, source_dir).anomaly_scores)


def anomaly_signal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each signal fired among anomaly events, per severity."""
    return analysis.anomaly_signal_counts(datasets_for(spark, source_dir).anomaly_events)


def sector_anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly events per sector and year, split by severity."""
    return analysis.sector_anomaly_counts(datasets_for(spark, source_dir).anomaly_events)


def anomaly_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ready quarters flagged MEDIUM or above, per year."""
    return analysis.anomaly_rate_by_year(datasets_for(spark, source_dir).anomaly_scores)


def latest_quarter_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series' most recent scored quarter."""
    return analysis.latest_quarter_snapshot(datasets_for(spark, source_dir).anomaly_scores)


def top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest quarter-over-quarter movers of the latest quarter."""
    return analysis.top_movers(datasets_for(spark, source_dir).series_quarterly_metrics)


def approx_series_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-series quartiles from mergeable sketches."""
    return analysis.approx_series_quartiles(datasets_for(spark, source_dir).fact_productivity)


def approx_distinct_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct series per sector and year."""
    return analysis.approx_distinct_series(datasets_for(spark, source_dir).fact_productivity)


def approx_value_percentiles_by_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of quarterly values per measure."""
    return analysis.approx_value_percentiles_by_measure(datasets_for(spark, source_dir).fact_productivity)


def series_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the published value of every series, year and period moved across releases."""
    return releases.revision_history(datasets_for(spark, source_dir).raw.table("pr_data_releases"))


def live_anomaly_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters flagged at their first release or today, with what became of the alert."""
    return releases.live_anomaly_review(datasets_for(spark, source_dir).raw.table("pr_data_releases"))


def forecast_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series' next four quarters with a range, and the same for its last four as a test."""
    return forecasts.forecast_series(datasets_for(spark, source_dir).clean_observations)


def growth_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series' stretches of steady growth and the shifts between them."""
    return breaks.growth_breaks(datasets_for(spark, source_dir).series_quarterly_metrics)


def observation_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation with the home nation's population at its date."""
    ds = datasets_for(spark, source_dir)
    return enrich.observation_population(ds.fact_productivity, ds.clean_population, ds.home_nation)


def peer_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters whose growth is extreme among all series of the same measure."""
    return peers.peer_outliers(datasets_for(spark, source_dir).anomaly_scores)


def sector_breadth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rising and falling series per quarter, measure and sector, and the median growth."""
    return peers.sector_breadth(datasets_for(spark, source_dir).series_quarterly_metrics)


def comoving_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of series whose quarterly growth moves together."""
    return comovement.comoving_series(datasets_for(spark, source_dir).series_quarterly_metrics)


def seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend, seasonal effect and adjusted value of every series published unadjusted."""
    ds = datasets_for(spark, source_dir)
    return seasonality.seasonal_adjustment(ds.clean_observations, ds.dim_series)
