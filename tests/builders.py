"""Small raw tables built in tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import RawInputs

OBSERVATION_SCHEMA = "series_id string, year string, period string, value string, footnote_codes string"
SERIES_SCHEMA = (
    "series_id string, sector_code string, class_code string, measure_code string, duration_code string, "
    "seasonal string, base_year string, begin_year string, begin_period string, end_year string, "
    "end_period string, series_title string"
)
DOC_SCHEMA = "doc_id bigint, fetched_at timestamp, source_url string, body string"
LISTING_SCHEMA = "listing_id bigint, base_url string, fetched_at timestamp, html string"
AUDIT_SCHEMA = (
    "file_name string, source_url string, source_modified_at timestamp, downloaded_at_utc timestamp, "
    "http_status int, status string, change_type string, error_message string, ingestion_run_id string"
)


def quarters(series_id: str, start_year: int, values: list[float | str]) -> list[tuple]:
    """Consecutive quarterly lines starting at Q01 of ``start_year``."""
    rows = []
    for i, v in enumerate(values):
        rows.append((series_id, str(start_year + i // 4), f"Q0{i % 4 + 1}", str(v), None))
    return rows


def population_doc(doc_id: int, fetched_at: datetime, records: list[tuple[str, str, float]]) -> tuple:
    """A population document holding (nation_id, year, population) records."""
    body = ", ".join(
        f'{{"Nation ID": "{n}", "Nation": "Home", "Year": "{y}", "Population": {p}}}' for n, y, p in records
    )
    return (doc_id, fetched_at, "https://population.invalid/api", f'{{"data": [{body}]}}')


def raw_inputs(
    spark: SparkSession,
    observations: list[tuple],
    series: list[tuple] | None = None,
    sectors: list[tuple] | None = None,
    classes: list[tuple] | None = None,
    measures: list[tuple] | None = None,
    docs: list[tuple] | None = None,
) -> RawInputs:
    def df(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows or [], schema)

    return RawInputs(
        spark,
        None,
        {
            "pr_data_current": df(observations, OBSERVATION_SCHEMA),
            "pr_series": df(series, SERIES_SCHEMA),
            "pr_sector": df(sectors, "sector_code string, sector_name string"),
            "pr_class": df(classes, "class_code string, class_text string"),
            "pr_measure": df(measures, "measure_code string, measure_text string"),
            "population_docs": df(docs, DOC_SCHEMA),
        },
    )
