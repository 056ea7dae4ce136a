"""Serving layer: dashboard-ready tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.anomaly import CRITICAL, HIGH
from tidemark.operators.enrich import TEXT_COLUMNS

OVERVIEW_COLUMNS = [
    "latest_year",
    "total_series",
    "total_observations",
    "total_anomalies",
    "high_critical_anomalies",
    "critical_anomalies",
]

TREND_COLUMNS = [
    "series_id",
    *TEXT_COLUMNS,
    "year",
    "period",
    "quarter",
    "observation_date",
    "value",
    "rolling_4_period_avg",
    "rolling_8_period_avg",
    "rolling_12_period_avg",
    "qoq_change",
    "qoq_change_pct",
    "yoy_change",
    "yoy_change_pct",
]

BEST_YEAR_COLUMNS = [
    "series_id",
    "series_label",
    "year",
    "annual_value",
    "avg_quarterly_value",
    "min_quarterly_value",
    "max_quarterly_value",
]


def dashboard_overview(fact: DataFrame, dim: DataFrame, events: DataFrame) -> DataFrame:
    """Exactly one row of headline figures; anomaly counts are 0 when there are none.

    Each source is reduced to one row by a global aggregate; the three rows are
    stacked and folded into one, so no join (and no cross product) is involved.
    """
    severity = F.col("severity")
    parts = [
        fact.agg(
            F.max("year").alias("latest_year"),
            F.count(F.lit(1)).alias("total_observations"),
        ),
        dim.agg(F.count_distinct("series_id").alias("total_series")),
        events.agg(
            F.count(F.lit(1)).alias("total_anomalies"),
            F.count_if(severity.isin(HIGH, CRITICAL)).alias("high_critical_anomalies"),
            F.count_if(severity == CRITICAL).alias("critical_anomalies"),
        ),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True
    )
    folded = stacked.agg(*[F.max(c).alias(c) for c in OVERVIEW_COLUMNS])
    return folded.select(
        "latest_year",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in OVERVIEW_COLUMNS[1:]],
    )


def dashboard_series_trend(quarterly: DataFrame) -> DataFrame:
    """Each quarter's value with rolling means and period changes."""
    return quarterly.select(*TREND_COLUMNS)


def dashboard_best_years(annual: DataFrame) -> DataFrame:
    """Each series' best year by summed quarterly value."""
    return annual.where(F.col("is_best_year")).select(*BEST_YEAR_COLUMNS)
