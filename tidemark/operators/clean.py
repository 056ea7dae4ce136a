"""Silver-layer cleaning: type, validate, classify and deduplicate the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import clean_text, parse_double, parse_int, period_type, truncate_to_long
from tidemark.operators.common import keep_greatest

OBSERVATION_KEY = ["series_id", "year", "period"]
OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "period_type"]
RAW_OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]

SERIES_COLUMNS = [
    "series_id",
    "sector_code",
    "sector_name",
    "class_code",
    "class_text",
    "measure_code",
    "measure_text",
    "duration_code",
    "seasonal",
    "base_year",
    "begin_year",
    "begin_period",
    "end_year",
    "end_period",
]
# Catalog fields kept from the raw series file, in catalog order.
CATALOG_FIELDS = [
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal",
    "base_year",
    "begin_year",
    "begin_period",
    "end_year",
    "end_period",
]

POPULATION_COLUMNS = ["nation_id", "nation", "year", "population"]


# Reasons a raw observation line is quarantined, in the order they are tested.
MISSING_SERIES_ID = "MISSING_SERIES_ID"
BAD_YEAR = "BAD_YEAR"
BAD_PERIOD = "BAD_PERIOD"
BAD_VALUE = "BAD_VALUE"


def read_observation_fields(raw: DataFrame, *others: str) -> DataFrame:
    """Type the raw observation text: trimmed ids, integer year, upper-cased period,
    double value.  Unreadable fields become NULL; no row is dropped here.  Columns named in
    ``others`` come along as they are."""
    return raw.select(
        *others,
        clean_text("series_id").alias("series_id"),
        parse_int("year").alias("year"),
        F.upper(clean_text("period")).alias("period"),
        parse_double("value").alias("value"),
        clean_text("footnote_codes").alias("footnote_codes"),
    )


def _has_required(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("series_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("period").isNotNull()
        & F.col("value").isNotNull()
    )


def readable_observations(raw: DataFrame, *others: str) -> DataFrame:
    """Typed observation lines that have every required field (repeats kept), and ``others``."""
    return _has_required(read_observation_fields(raw, *others))


def clean_observations(raw: DataFrame) -> DataFrame:
    """One typed, classified row per (series_id, year, period).

    Among repeated keys the largest value wins, then footnote_codes descending with
    NULLs last.  Columns: series_id, year, period, value, footnote_codes, period_type.

    Rows missing a key field carry a NULL value into the aggregate, and groups whose
    best value is NULL are dropped afterwards.  That is the same as dropping such rows
    first (NULL sorts lowest), but it keeps the filter on the aggregate's output:
    Catalyst cannot push it down into the scan, so each field is parsed once, after any
    re-spreading of the input, instead of once for the filter and again for the rows.
    """
    typed = read_observation_fields(raw)
    complete = F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("period").isNotNull()
    candidates = typed.select(*OBSERVATION_KEY, F.when(complete, F.col("value")).alias("value"), "footnote_codes")
    deduped = keep_greatest(candidates, OBSERVATION_KEY, ["value", "footnote_codes"]).where(F.col("value").isNotNull())
    return deduped.select(*RAW_OBSERVATION_COLUMNS, period_type("period").alias("period_type"))


def reject_reason() -> Column:
    """Why cleaning drops a raw line: the first field that is missing or unreadable, else NULL."""
    return (
        F.when(clean_text("series_id").isNull(), F.lit(MISSING_SERIES_ID))
        .when(parse_int("year").isNull(), F.lit(BAD_YEAR))
        .when(clean_text("period").isNull(), F.lit(BAD_PERIOD))
        .when(parse_double("value").isNull(), F.lit(BAD_VALUE))
    )


def observation_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops for a missing or unreadable field, unchanged, with
    the first failing field as ``reason``."""
    return raw.select(*RAW_OBSERVATION_COLUMNS, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def duplicate_observation_groups(raw: DataFrame) -> DataFrame:
    """Observation keys that occur on more than one readable raw line.

    Columns: series_id, year, period, row_count, distinct_values, min_value, max_value.
    """
    return (
        readable_observations(raw)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("row_count") > 1)
    )


def clean_lookup(raw: DataFrame, code: str, name: str) -> DataFrame:
    """One row per trimmed code, keeping the greatest trimmed name; NULL codes ignored."""
    return (
        raw.select(clean_text(code).alias(code), clean_text(name).alias(name))
        .where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(F.max(name).alias(name))
    )


def _catalog_fields(raw_series: DataFrame) -> DataFrame:
    typed = {c: clean_text(c) for c in ["series_id", *CATALOG_FIELDS]}
    typed["begin_year"] = parse_int(clean_text("begin_year"))
    typed["end_year"] = parse_int(clean_text("end_year"))
    return raw_series.select(*[typed[c].alias(c) for c in ["series_id", *CATALOG_FIELDS]])


def clean_series(
    raw_series: DataFrame, sectors: DataFrame, classes: DataFrame, measures: DataFrame
) -> DataFrame:
    """One row per series_id with sector, class and measure names attached.

    Repeated catalog lines keep the row greatest on the remaining columns in output
    order (each descending, NULLs last).  Names are functions of their codes, so the
    catalog is deduplicated on its own fields first and the lookups joined after,
    on far fewer rows.  Lookups are broadcast after a size check.
    """
    catalog = keep_greatest(_catalog_fields(raw_series), ["series_id"], CATALOG_FIELDS)
    lookups = [
        (clean_lookup(sectors, "sector_code", "sector_name"), "sector_code"),
        (clean_lookup(classes, "class_code", "class_text"), "class_code"),
        (clean_lookup(measures, "measure_code", "measure_text"), "measure_code"),
    ]
    joined = catalog
    for lookup, code in lookups:
        joined = joined.join(lookup, on=code, how="left")
    return joined.select(*SERIES_COLUMNS)


def series_catalog_conflicts(raw_series: DataFrame) -> DataFrame:
    """Series ids listed on more than one catalog line, with how their lines differ.

    Columns: series_id, lines, variants (distinct trimmed lines), conflicting_columns
    (catalog columns taking more than one value, NULL counting as a value).
    """
    fields = [c for c in raw_series.columns if c != "series_id"]
    trimmed = raw_series.select(clean_text("series_id").alias("series_id"), *[clean_text(c).alias(c) for c in fields])
    per_column = [
        (
            (F.min(c) != F.max(c))
            | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        ).alias(f"_differs_{i}")
        for i, c in enumerate(fields)
    ]
    grouped = (
        trimmed.where(F.col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct(*fields)).alias("variants"),
            *per_column,
        )
        .where(F.col("lines") > 1)
    )
    names = F.array(
        *[F.when(F.coalesce(F.col(f"_differs_{i}"), F.lit(False)), F.lit(c)) for i, c in enumerate(fields)]
    )
    return grouped.select(
        "series_id", "lines", "variants", F.filter(names, lambda x: x.isNotNull()).alias("conflicting_columns")
    )


def clean_population(records: DataFrame) -> DataFrame:
    """One population figure per (nation_id, year) from flattened population records.

    The figure comes from the document fetched last (then the greatest doc_id) and,
    within one document, is the greatest.  Population is truncated toward zero to a
    whole number; rows without a readable year or population are dropped.
    """
    typed = records.select(
        clean_text("nation_id").alias("nation_id"),
        clean_text("nation").alias("nation"),
        parse_int(clean_text("year")).alias("year"),
        truncate_to_long("population").alias("population"),
        "fetched_at",
        "doc_id",
    ).where(F.col("year").isNotNull() & F.col("population").isNotNull())
    best = keep_greatest(typed, ["nation_id", "year"], ["fetched_at", "doc_id", "population", "nation"])
    return best.select(*POPULATION_COLUMNS)
