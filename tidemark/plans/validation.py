"""The named check suite over every layer, the quality gate and the volume summary.

Checks run lazily over a ``Datasets`` graph (built from raw tables or read from the
layer store); every check result is one ``(layer, table_name, check_name,
violations, passed)`` row and the whole suite is one report DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY
from tidemark.functions.movement import DECREASE, INCREASE, LARGE, MODERATE, NO_CHANGE, STABLE, UNKNOWN
from tidemark.operators import quality as q
from tidemark.operators.anomaly import EVENT_SEVERITIES, SEVERITY_LEVELS
from tidemark.plans.datasets import Datasets
from tidemark.plans.jobs import datasets_for
from tidemark.sources.layers import LayerStore

log = logging.getLogger(__name__)

BRONZE_FILES = ["pr_data_current", "pr_series", "pr_sector", "pr_class", "pr_measure"]

# Layer of every stored table, in refresh order.
TABLE_LAYERS: dict[str, str] = {
    **{name: "bronze" for name in BRONZE_FILES},
    "population": "bronze",
    "clean_observations": "silver",
    "clean_series": "silver",
    "clean_population": "silver",
    "enrich_observations": "silver",
    "dim_series": "gold",
    "fact_productivity": "gold",
    "series_annual_metrics": "gold",
    "series_quarterly_metrics": "gold",
    "population_context": "gold",
    "series_movement": "gold",
    "series_baselines": "statistical",
    "anomaly_scores": "statistical",
    "anomaly_events": "statistical",
}

OBSERVATION_KEY = ["series_id", "year", "period"]
CHECK_SCHEMA = "layer string, table_name string, check_name string, violations bigint, passed boolean"
VOLUME_SCHEMA = "layer string, table_name string, row_count bigint"
#: What a missing table and a damaged file raise.
READ_ERRORS = (PySparkException, Py4JJavaError)
#: Parts of a report that are computed at the same time.
PARTS_AT_ONCE = 4
#: Datasets that many tables of the whole suite derive from.
MUCH_READ = ["clean_observations", "clean_series"]
ACCEPTED_PERIODS = ("Q01", "Q02", "Q03", "Q04")


def table(ds: Datasets, name: str) -> DataFrame:
    """A layer table of the graph by its stored name."""
    if name in BRONZE_FILES:
        return ds.raw.table(name)
    if name == "population":
        return ds.population_records
    return getattr(ds, name)


def _t(ds: Datasets, name: str) -> tuple[DataFrame, str, str]:
    return table(ds, name), TABLE_LAYERS[name], name


UNIQUE_KEYS: dict[str, list[str]] = {
    "clean_observations": OBSERVATION_KEY,
    "enrich_observations": OBSERVATION_KEY,
    "fact_productivity": OBSERVATION_KEY,
    "series_quarterly_metrics": OBSERVATION_KEY,
    "anomaly_events": OBSERVATION_KEY,
    "clean_series": ["series_id"],
    "dim_series": ["series_id"],
    "clean_population": ["nation_id", "year"],
    "population_context": ["nation_id", "year"],
    "series_annual_metrics": ["series_id", "year"],
}


def row_rules(name: str) -> dict[str, list[q.RowRule]]:
    """The row rules of a table, by the check that they belong to."""
    return {
        "population": lambda: {"not_null": [q.not_null("year")]},
        "clean_observations": lambda: {
            "not_null": [q.not_null(c) for c in ["series_id", "year", "period", "value"]],
            "in_range": [q.in_range("year_range", "year", 1900, 2100)],
            "accepted_values": [q.accepted_values("period_values", "period", ACCEPTED_PERIODS)],
        },
        "clean_series": lambda: {"not_null": [q.not_null("sector_name"), q.not_null("measure_text")]},
        "clean_population": lambda: {"in_range": [q.in_range("population_positive", "population", lo=0, strict_lo=True)]},
        "dim_series": lambda: {"not_blank": [q.not_blank("series_label")]},
        "fact_productivity": lambda: {
            "implies": [
                q.implies("quarter_for_quarterly", F.col("period_type") == QUARTERLY, F.col("quarter").between(1, 4)),
                q.implies("date_present", F.lit(True), F.col("observation_date").isNotNull()),
            ]
        },
        "series_movement": lambda: {
            "accepted_values": [
                q.accepted_values("direction_values", "movement_direction", (INCREASE, DECREASE, NO_CHANGE)),
                q.accepted_values("magnitude_values", "movement_magnitude", (STABLE, MODERATE, LARGE, UNKNOWN)),
            ]
        },
        "anomaly_scores": lambda: {
            "in_range": [q.in_range("score_non_negative", "anomaly_score", lo=0)],
            "accepted_values": [q.accepted_values("severity_values", "severity", SEVERITY_LEVELS)],
            "implies": [q.implies("ready_has_history", F.col("baseline_ready"), F.col("baseline_observation_count") >= 4)],
        },
        "anomaly_events": lambda: {
            "not_blank": [q.not_blank("anomaly_reason")],
            "accepted_values": [q.accepted_values("event_severity", "severity", EVENT_SEVERITIES)],
        },
    }.get(name, dict)()


def _rule_check(ds: Datasets, kind: str) -> DataFrame:
    """The rules of one kind over all tables that have some."""
    found = {name: row_rules(name).get(kind) for name in TABLE_LAYERS}
    return q.stack([q.table_checks(*_t(ds, name), rules) for name, rules in found.items() if rules])


def check_non_empty(ds: Datasets) -> DataFrame:
    """Each bronze table must hold rows."""
    return q.stack([q.table_checks(*_t(ds, n), filled=True) for n, layer in TABLE_LAYERS.items() if layer == "bronze"])


def check_not_null(ds: Datasets) -> DataFrame:
    """Required columns must be filled."""
    return _rule_check(ds, "not_null")


def check_not_blank(ds: Datasets) -> DataFrame:
    """Labels and anomaly reasons must not be blank."""
    return _rule_check(ds, "not_blank")


def check_in_range(ds: Datasets) -> DataFrame:
    """Years, populations and scores must lie in their ranges."""
    return _rule_check(ds, "in_range")


def check_accepted_values(ds: Datasets) -> DataFrame:
    """Codes must come from their accepted sets."""
    return _rule_check(ds, "accepted_values")


def check_implies(ds: Datasets) -> DataFrame:
    """Quarterly facts carry a quarter and every fact a date; ready scores have history."""
    return _rule_check(ds, "implies")


def check_unique(ds: Datasets) -> DataFrame:
    """Keys must identify one row."""
    return q.stack([q.table_checks(*_t(ds, name), keys=keys) for name, keys in UNIQUE_KEYS.items()])


def check_exactly_one_best_year(ds: Datasets) -> DataFrame:
    """Every series with annual metrics has exactly one best year."""
    return q.exactly_one(*_t(ds, "series_annual_metrics"), "one_best_year", "series_id", "is_best_year")


def check_keys_exist(ds: Datasets) -> DataFrame:
    """Every clean observation key reaches the enriched and fact tables."""
    source = ds.clean_observations
    return q.stack(
        [
            q.keys_exist(source, table(ds, name), TABLE_LAYERS[name], name, "keys_from_clean_observations", OBSERVATION_KEY)
            for name in ["enrich_observations", "fact_productivity"]
        ]
    )


def coverage_gap(ds: Datasets) -> DataFrame:
    """Informational: fact keys without an anomaly score (the non-quarterly rows)."""
    return q.keys_exist(
        ds.fact_productivity, ds.anomaly_scores, "statistical", "anomaly_scores", "coverage_from_fact", OBSERVATION_KEY, informational=True
    )


def _all_checks_of(name: str) -> Callable[[Datasets], DataFrame]:
    """Every check that needs only the table ``name``, in one pass over it."""
    rules = [rule for kind in row_rules(name).values() for rule in kind]
    return lambda ds: q.table_checks(*_t(ds, name), rules, UNIQUE_KEYS.get(name, ()), TABLE_LAYERS[name] == "bronze")


def _attempt(part: Callable[[], DataFrame], failed: dict[str, object], schema: str) -> list[tuple]:
    """The rows of a part of a report, or the row ``failed`` if a table that it needs can't be read.

    A damaged file shows only when it is read, so the part is computed here; it has a few rows.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    try:
        return [tuple(row) for row in part().select(*names).collect()]
    except READ_ERRORS as err:
        log.warning("%s cannot be read: %s", failed.get("table_name"), str(err).splitlines()[0])
        return [tuple(failed.get(name) for name in names)]


def _report(spark: SparkSession, parts: list[tuple[Callable[[], DataFrame], dict[str, object]]], schema: str) -> DataFrame:
    """All parts, some of them computed at the same time."""
    with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
        rows = list(pool.map(lambda part: _attempt(*part, schema), parts))
    return spark.createDataFrame([row for part in rows for row in part], schema)


def check_results(ds: Datasets, more: Sequence[Callable[[Datasets], DataFrame]] = ()) -> DataFrame:
    """Every check that can fail, one row each, and the results of ``more``.

    If a table can't be read, one failed row stands for its checks; the other tables have theirs.
    """
    own = {name: _all_checks_of(name) for name in TABLE_LAYERS if row_rules(name) or name in UNIQUE_KEYS or TABLE_LAYERS[name] == "bronze"}
    parts = [(partial(check, ds), {"layer": TABLE_LAYERS[name], "table_name": name, "check_name": "readable", "passed": False}) for name, check in own.items()]
    parts += [(partial(check, ds), {"check_name": check.__name__, "passed": False}) for check in (check_exactly_one_best_year, check_keys_exist, *more)]
    return _report(ds.raw.spark, parts, CHECK_SCHEMA)


def quality_report(ds: Datasets) -> DataFrame:
    """The full suite with a readable ``details`` column."""
    results = check_results(ds, [coverage_gap])
    details = (
        F.when(F.col("violations").isNull(), F.lit("a table cannot be read"))
        .when(F.col("check_name") == "coverage_from_fact", F.format_string("informational: %d fact keys without a score", F.col("violations")))
        .otherwise(F.format_string("%d violation(s)", F.col("violations")))
    )
    return results.select(*q.CHECK_COLUMNS, details.alias("details"))


def volume_summary(ds: Datasets) -> DataFrame:
    """Row count of every layer table; a table that cannot be read counts as NULL."""
    count = lambda name: _t(ds, name)[0].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(TABLE_LAYERS[name]).alias("layer"), F.lit(name).alias("table_name"), "row_count")
    parts = [(partial(count, name), {"layer": layer, "table_name": name}) for name, layer in TABLE_LAYERS.items()]
    return _report(ds.raw.spark, parts, VOLUME_SCHEMA)


# Jobs --------------------------------------------------------------------------------


def shared_datasets(spark: SparkSession, source_dir: str, stored: Sequence[str] = MUCH_READ) -> Datasets:
    """The dataset graph with the datasets ``stored`` computed once.

    A dataset whose source can't be read is left out; whatever needs it fails on its own.
    """
    ds = datasets_for(spark, source_dir)
    for name in stored:
        try:
            ds.materialize([name])
        except READ_ERRORS as err:
            log.warning("%s cannot be built: %s", name, str(err).splitlines()[0])
    return ds


def _job(check: Callable[[Datasets], DataFrame], *stored: str) -> Callable[[SparkSession, str], DataFrame]:
    """``check`` as a job that stores the datasets it reads more than once."""

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return check(shared_datasets(spark, source_dir, stored))

    run.__name__ = check.__name__
    run.__doc__ = check.__doc__
    return run


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full check suite over every layer table built from ``source_dir``."""
    return quality_report(shared_datasets(spark, source_dir))


def run_volume_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every layer table built from ``source_dir``."""
    return volume_summary(shared_datasets(spark, source_dir))


def run_quality_gate(
    spark: SparkSession, source_dir: str, store_root: str | None = None, enforce: bool = True
) -> DataFrame:
    """Summarise every check, store the summary row, then raise ``QualityGateError`` if
    any check failed, unless ``enforce`` is off."""
    summary = q.gate_summary(check_results(shared_datasets(spark, source_dir)))
    stored = LayerStore.for_session(spark, store_root).write(summary, "quality", "quality_gate")
    if enforce:
        q.enforce_gate(stored)
    return stored


def summarize_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored summary of every check, whether or not one failed."""
    return run_quality_gate(spark, source_dir, enforce=False)


run_check_non_empty = _job(check_non_empty)
run_check_not_null = _job(check_not_null)
run_check_not_blank = _job(check_not_blank)
run_check_in_range = _job(check_in_range, "clean_observations")
run_check_accepted_values = _job(check_accepted_values, "clean_observations")
run_check_unique = _job(check_unique, "clean_observations", "clean_series")
run_check_implies = _job(check_implies, "fact_productivity")
run_check_exactly_one_best_year = _job(check_exactly_one_best_year)
run_check_keys_exist = _job(check_keys_exist, "clean_observations")
run_coverage_gap = _job(coverage_gap, "fact_productivity")
