"""Statistical layer: anomaly signals, scores, severities and events.

A signal is declared once as (name, test, weight, message); the score, the per-signal
flags and the plain-language reason are all derived from that one list, so adding or
re-weighting a signal cannot leave the score and the reason out of step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY, direction, iqr_score, quarter_of, z_score
from tidemark.operators.enrich import FACT_COLUMNS, TEXT_COLUMNS
from tidemark.operators.metrics import BASELINE_COLUMNS, movement_columns, series_baselines

INSUFFICIENT_HISTORY = "INSUFFICIENT_HISTORY"
NORMAL = "NORMAL"
MEDIUM = "MEDIUM"
HIGH = "HIGH"
CRITICAL = "CRITICAL"
SEVERITY_LEVELS = (INSUFFICIENT_HISTORY, NORMAL, MEDIUM, HIGH, CRITICAL)
EVENT_SEVERITIES = (MEDIUM, HIGH, CRITICAL)


@dataclass(frozen=True)
class Signal:
    """One anomaly signal: a boolean test on a scored row, its weight and its message."""

    name: str
    test: Callable[[], Column]
    weight: float
    message: str

    def fired(self) -> Column:
        """The test with NULL read as false."""
        return F.coalesce(self.test(), F.lit(False))


@dataclass(frozen=True)
class ScoringRules:
    """Thresholds of the anomaly scorer; the defaults are the published rules."""

    z_threshold: float = 3.0
    iqr_threshold: float = 1.5
    qoq_pct_threshold: float = 5.0
    yoy_pct_threshold: float = 10.0
    statistical_weight: float = 2.0
    movement_weight: float = 1.0
    min_history: int = 4
    # Severity floors, highest first.
    severity_floors: Sequence[tuple[str, float]] = field(
        default=((CRITICAL, 5.0), (HIGH, 3.0), (MEDIUM, 2.0))
    )

    def signals(self) -> list[Signal]:
        """The signals in reporting order."""
        return [
            Signal(
                "z_anomaly",
                lambda: F.abs(F.col("z_score_8")) >= self.z_threshold,
                self.statistical_weight,
                "Historical z-score exceeded threshold",
            ),
            Signal(
                "iqr_anomaly",
                lambda: F.col("iqr_score") >= self.iqr_threshold,
                self.statistical_weight,
                "Value deviated materially from historical IQR",
            ),
            Signal(
                "qoq_movement",
                lambda: F.abs(F.col("qoq_change_pct")) >= self.qoq_pct_threshold,
                self.movement_weight,
                "Large quarter-over-quarter movement",
            ),
            Signal(
                "yoy_movement",
                lambda: F.abs(F.col("yoy_change_pct")) >= self.yoy_pct_threshold,
                self.movement_weight,
                "Large year-over-year movement",
            ),
        ]


DEFAULT_RULES = ScoringRules()

SCORE_METRIC_COLUMNS = [
    "z_score_8",
    "iqr_score",
    "movement_magnitude_pct",
    "movement_direction",
    "baseline_ready",
    "z_anomaly",
    "iqr_anomaly",
    "anomaly_score",
    "severity",
]
SCORE_COLUMNS = [*BASELINE_COLUMNS, *SCORE_METRIC_COLUMNS]

EVENT_COLUMNS = [
    "series_id",
    *TEXT_COLUMNS,
    "year",
    "period",
    "observation_date",
    "value",
    "previous_value",
    "qoq_change",
    "qoq_change_pct",
    "previous_year_same_quarter",
    "yoy_change",
    "yoy_change_pct",
    "baseline_mean_8",
    "baseline_stddev_8",
    "z_score_8",
    "iqr_score",
    "anomaly_score",
    "severity",
    "movement_direction",
    "anomaly_reason",
    "population",
]


def severity(score: Column, ready: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """INSUFFICIENT_HISTORY unless ready; then the highest floor the score reaches, else NORMAL."""
    expr = F.when(~ready, F.lit(INSUFFICIENT_HISTORY))
    for level, floor in rules.severity_floors:
        expr = expr.when(score >= floor, F.lit(level))
    return expr.otherwise(F.lit(NORMAL))


def anomaly_reason(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Messages of the fired signals joined with '; ' in signal order ('' when none)."""
    return F.concat_ws("; ", *[F.when(s.fired(), F.lit(s.message)) for s in rules.signals()])


def anomaly_scores(baselines: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Baselines plus z and IQR scores, signal flags, a 0-6 score and a severity.

    Scores are computed even without enough history; only the severity is masked.
    """
    v = F.col("value")
    scored = baselines.select(
        *BASELINE_COLUMNS,
        z_score(v, "baseline_mean_8", "baseline_stddev_8").alias("z_score_8"),
        iqr_score(v, "baseline_q25_8", "baseline_q75_8").alias("iqr_score"),
        F.abs("qoq_change_pct").alias("movement_magnitude_pct"),
        direction("qoq_change").alias("movement_direction"),
        (F.col("baseline_observation_count") >= rules.min_history).alias("baseline_ready"),
    )
    signals = {s.name: s for s in rules.signals()}
    score = sum(
        (F.when(s.fired(), F.lit(float(s.weight))).otherwise(F.lit(0.0)) for s in signals.values()),
        F.lit(0.0),
    )
    flagged = scored.select(
        *scored.columns,
        signals["z_anomaly"].fired().alias("z_anomaly"),
        signals["iqr_anomaly"].fired().alias("iqr_anomaly"),
        score.alias("anomaly_score"),
    )
    return flagged.select(
        *flagged.columns,
        severity(F.col("anomaly_score"), F.col("baseline_ready"), rules).alias("severity"),
    )


def score_values(rows: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Scores of bare quarterly values: series_id (of any type), year, period and value.

    All columns of ``anomaly_scores`` are there; those that describe a series are NULL.
    """
    given = {name: F.col(name) for name in ("series_id", "year", "period", "value")}
    given |= {"period_type": F.lit(QUARTERLY), "quarter": quarter_of("period", F.lit(QUARTERLY))}
    fact = rows.select(*[given.get(name, F.lit(None)).alias(name) for name in FACT_COLUMNS])
    return anomaly_scores(series_baselines(fact), rules)


def anomaly_events(scores: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Scored quarters of severity MEDIUM or above with a plain-language reason."""
    events = scores.where(F.col("severity").isin(*EVENT_SEVERITIES))
    return events.select(*EVENT_COLUMNS[:-2], anomaly_reason(rules).alias("anomaly_reason"), "population")


DASHBOARD_ANOMALY_COLUMNS = [
    "series_id",
    "series_label",
    "year",
    "period",
    "value",
    "observation_date",
    "rolling_4_period_avg",
    "baseline_deviation",
    "baseline_deviation_pct",
    "z_score",
    "movement_direction",
    "movement_magnitude",
    "anomaly_score",
    "severity",
    "anomaly_reason",
]


def dashboard_anomalies(scores: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Each anomaly event with its four-quarter movement context.

    The movement columns are derived on the same wide scored row as the event rather
    than joined back from the movement table: both are keyed by (series_id, year,
    period) and computed from the same quarterly row, so the values are identical and
    the self-join disappears.
    """
    events = scores.where(F.col("severity").isin(*EVENT_SEVERITIES))
    # movement_direction is already on the scored row, with the same definition.
    context = events.select(
        *events.columns,
        *movement_columns(include_direction=False),
        anomaly_reason(rules).alias("anomaly_reason"),
    )
    return context.select(*DASHBOARD_ANOMALY_COLUMNS)
