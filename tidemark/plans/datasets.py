"""The named datasets and how they derive from one another.

``Datasets`` builds every table of the layered model lazily from one set of raw
inputs.  Each dataset is built once per ``Datasets`` object, so tables that share an
upstream (the fact feeds a dozen outputs) reuse the same logical plan and Spark reuses
its exchanges.  Nothing here runs a job except the bounded size checks that decide
whether a lookup is broadcast.

Dependency order::

    raw observations -> clean_observations ----+
    raw catalog + lookups -> clean_series -> dim_series
    population documents -> population_records -> clean_population -> population_context
    clean_observations + dim_series + home population -> fact_productivity
    clean_observations -> trailing metrics (+ dim_series, home population) -> quarterly metrics / movement / baselines -> scores -> events
    fact -> annual metrics -> best years;  fact -> series statistics
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY, quarter_of
from tidemark.operators import analysis, anomaly, clean, enrich, metrics, serving
from tidemark.operators.anomaly import DEFAULT_RULES, ScoringRules
from tidemark.session import shared_dir
from tidemark.sources.envelopes import flatten_records, validate_envelopes
from tidemark.sources.layers import LayerStore
from tidemark.sources.tables import RawInputs

#: Raw lines for each group of series in a stored table of observations, about.
GROUP_LINES = 500_000


class Datasets:
    """Every dataset of the layered model over one set of raw inputs."""

    def __init__(self, raw: RawInputs, home_nation: str = enrich.HOME_NATION, rules: ScoringRules = DEFAULT_RULES):
        self.raw = raw
        self.home_nation = home_nation
        self.rules = rules

    def materialize(self, names: list[str], store: LayerStore | None = None) -> "Datasets":
        """Compute the named datasets once and cut their lineage.

        Each is written as a Parquet table in ``store`` (by default a fresh folder under
        the session's shared checkpoint folder) and replaced by the stored copy, so
        every table derived from it afterwards reads the stored rows - with column
        pruning - instead of recomputing the chain, and a lost executor costs a
        re-read, not a recomputation.  Name upstream datasets before their dependants.

        Observations are stored by series, as nearly all that derives from them is grouped, joined
        or ordered by series and then needs no shuffle.
        """
        spark = self.raw.spark
        target = store or LayerStore(spark, f"{shared_dir(spark)}/materialized-{uuid.uuid4().hex}")
        for name in names:
            df = getattr(self, name)
            if name == "clean_observations":
                groups = 1 + self.raw.observations.count() // GROUP_LINES
                self.__dict__[name] = target.write_grouped(df, "shared", name, clean.OBSERVATION_KEY, groups)
            else:
                self.__dict__[name] = target.write(df, "shared", name)
        return self

    # Bronze -------------------------------------------------------------------------
    @cached_property
    def envelope_report(self) -> DataFrame:
        return validate_envelopes(self.raw.population_docs)

    @cached_property
    def population_records(self) -> DataFrame:
        return flatten_records(self.raw.population_docs)

    # Silver -------------------------------------------------------------------------
    @cached_property
    def clean_observations(self) -> DataFrame:
        return clean.clean_observations(self.raw.observations)

    @cached_property
    def observation_rejects(self) -> DataFrame:
        return clean.observation_rejects(self.raw.observations)

    @cached_property
    def clean_series(self) -> DataFrame:
        return clean.clean_series(self.raw.series, self.raw.sectors, self.raw.classes, self.raw.measures)

    @cached_property
    def clean_population(self) -> DataFrame:
        return clean.clean_population(self.population_records)

    @cached_property
    def home_population(self) -> DataFrame:
        return enrich.nation_population(self.clean_population, self.home_nation)

    @cached_property
    def enrich_observations(self) -> DataFrame:
        return enrich.enrich_observations(self.clean_observations, self.clean_series, self.home_population)

    # Gold ---------------------------------------------------------------------------
    @cached_property
    def dim_series(self) -> DataFrame:
        return enrich.dim_series(self.clean_series)

    @cached_property
    def fact_productivity(self) -> DataFrame:
        return enrich.fact_productivity(self.clean_observations, self.dim_series, self.home_population)

    def _with_trailing_metrics(self, *added: str, quartiles: bool = True) -> DataFrame:
        """Quarterly facts with the trailing statistics ``added``.

        These are computed on the bare observations, which are far smaller to sort than facts: a quarter's period
        and period type follow from its number, and the series' texts are joined afterwards."""
        rows = metrics.quarterly_rows(self.clean_observations)
        rows = rows.select("series_id", "year", "value", "footnote_codes", quarter_of("period", "period_type").alias("quarter"))
        known = metrics.with_trailing_metrics(rows, quartiles)
        known = known.withColumns({"period": F.concat(F.lit("Q0"), "quarter"), "period_type": F.lit(QUARTERLY)}).drop("quarter")
        return enrich.fact_productivity(known, self.dim_series, self.home_population, *added)

    def _has_only_facts(self) -> bool:
        return "fact_productivity" in self.__dict__ and "clean_observations" not in self.__dict__

    @cached_property
    def trailing_metrics(self) -> DataFrame:
        """Quarterly facts with all trailing statistics; a graph that was given only facts uses those."""
        if self._has_only_facts():
            return metrics.trailing_metrics(self.fact_productivity)
        return self._with_trailing_metrics(*metrics.QUARTERLY_METRIC_COLUMNS, *metrics.BASELINE_METRIC_COLUMNS)

    @cached_property
    def series_quarterly_metrics(self) -> DataFrame:
        """Taken from the trailing statistics if these are known already."""
        if "trailing_metrics" in self.__dict__:
            return self.trailing_metrics.select(*metrics.QUARTERLY_COLUMNS)
        if self._has_only_facts():
            return metrics.series_quarterly_metrics(self.fact_productivity)
        return self._with_trailing_metrics(*metrics.QUARTERLY_METRIC_COLUMNS, quartiles=False).select(*metrics.QUARTERLY_COLUMNS)

    @cached_property
    def series_movement(self) -> DataFrame:
        return metrics.series_movement(self.series_quarterly_metrics)

    @cached_property
    def series_annual_metrics(self) -> DataFrame:
        return metrics.series_annual_metrics(self.fact_productivity)

    @cached_property
    def series_statistics(self) -> DataFrame:
        return metrics.series_statistics(self.fact_productivity)

    @cached_property
    def population_context(self) -> DataFrame:
        return metrics.population_context(self.clean_population)

    # Statistical ----------------------------------------------------------------------
    @cached_property
    def series_baselines(self) -> DataFrame:
        return self.trailing_metrics.select(*metrics.BASELINE_COLUMNS)

    @cached_property
    def anomaly_scores(self) -> DataFrame:
        return anomaly.anomaly_scores(self.series_baselines, self.rules)

    @cached_property
    def anomaly_events(self) -> DataFrame:
        return anomaly.anomaly_events(self.anomaly_scores, self.rules)

    # Serving --------------------------------------------------------------------------
    @cached_property
    def dashboard_overview(self) -> DataFrame:
        return serving.dashboard_overview(self.fact_productivity, self.dim_series, self.anomaly_events)

    @cached_property
    def dashboard_series_trend(self) -> DataFrame:
        return serving.dashboard_series_trend(self.series_quarterly_metrics)

    @cached_property
    def dashboard_anomalies(self) -> DataFrame:
        return anomaly.dashboard_anomalies(self.anomaly_scores, self.rules)

    @cached_property
    def dashboard_best_years(self) -> DataFrame:
        return serving.dashboard_best_years(self.series_annual_metrics)

    # Questions --------------------------------------------------------------------------
    @cached_property
    def best_year_by_series(self) -> DataFrame:
        return analysis.best_year_by_series(self.series_annual_metrics)

    @cached_property
    def headline_series(self) -> DataFrame:
        return analysis.headline_series(self.raw.observations)


# Datasets that feed many others, in dependency order: computed once when a job
# builds many tables together (refresh, validation).
SHARED_DATASETS = [
    "population_records",
    "clean_observations",
    "clean_series",
    "clean_population",
    "fact_productivity",
    "trailing_metrics",
]

# Tables of each layer, in dependency order within the layer.
LAYER_TABLES: dict[str, list[str]] = {
    "silver": ["clean_observations", "clean_series", "clean_population", "enrich_observations"],
    "gold": [
        "dim_series",
        "fact_productivity",
        "series_annual_metrics",
        "series_quarterly_metrics",
        "series_statistics",
        "population_context",
        "series_movement",
    ],
    "statistical": ["series_baselines", "anomaly_scores", "anomaly_events"],
    "serving": ["dashboard_overview", "dashboard_series_trend", "dashboard_anomalies", "dashboard_best_years"],
}
