"""Enrichment: the series dimension and observations joined to metadata and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import code_flag, keyword_flag, label, period_start, quarter_of
from tidemark.functions.periods import MAX_YEAR
from tidemark.operators.clean import SERIES_COLUMNS

HOME_NATION = "N000000"
MANUFACTURING_KEYWORD = "manufactur"
SEASONALLY_ADJUSTED_CODES = ("S", "Y")

# Series metadata carried onto every observation, in output order.
META_COLUMNS = [
    "sector_code",
    "sector_name",
    "class_code",
    "class_text",
    "measure_code",
    "measure_text",
    "duration_code",
    "seasonal",
    "base_year",
]
TEXT_COLUMNS = ["series_label", "sector_name", "class_text", "measure_text"]

ENRICHED_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", *META_COLUMNS, "population"]
FACT_COLUMNS = [
    "series_id",
    "year",
    "period",
    "period_type",
    "value",
    "footnote_codes",
    *META_COLUMNS,
    "population",
    "quarter",
    "observation_date",
    "series_label",
    "is_manufacturing",
]
DIM_COLUMNS = [
    *SERIES_COLUMNS,
    "series_label",
    "is_manufacturing",
    "is_seasonally_adjusted",
    "series_start_year",
    "series_end_year",
]



def dim_series(series: DataFrame) -> DataFrame:
    """Clean series plus a readable label and manufacturing / seasonal-adjustment flags."""
    return series.select(
        *SERIES_COLUMNS,
        label("sector_name", "class_text", "measure_text").alias("series_label"),
        keyword_flag("sector_name", MANUFACTURING_KEYWORD).alias("is_manufacturing"),
        code_flag("seasonal", SEASONALLY_ADJUSTED_CODES).alias("is_seasonally_adjusted"),
        F.col("begin_year").alias("series_start_year"),
        F.col("end_year").alias("series_end_year"),
    )


def nation_population(population: DataFrame, nation_id: str = HOME_NATION) -> DataFrame:
    """``(year, population)`` of one nation; unique per year because the clean table is
    unique per (nation_id, year).  One row a year is always few, so it is broadcast: a join by
    year would bring all observations of a year together in one task."""
    return F.broadcast(population.where(F.col("nation_id") == nation_id).select("year", "population"))


def enrich_observations(observations: DataFrame, series: DataFrame, context: DataFrame) -> DataFrame:
    """Every clean observation (orphans kept) with its series metadata and population."""
    meta = series.select("series_id", *META_COLUMNS)
    return (
        observations.join(meta, on="series_id", how="left")
        .join(context, on="year", how="left")
        .select(*ENRICHED_COLUMNS)
    )


def fact_productivity(observations: DataFrame, dim: DataFrame, context: DataFrame, *others: str) -> DataFrame:
    """Observation fact: metadata, population, quarter, period start date and label.

    Label and flag are computed once per series on the dimension, then joined; an
    orphan observation gets the empty label and ``is_manufacturing`` false.  Columns of the
    observations named in ``others`` come along as they are.
    """
    meta = dim.select("series_id", *META_COLUMNS, "series_label", "is_manufacturing")
    joined = observations.join(meta, on="series_id", how="left").join(context, on="year", how="left")
    quarter = quarter_of("period", "period_type")
    return joined.select(
        "series_id",
        "year",
        "period",
        "period_type",
        "value",
        "footnote_codes",
        *META_COLUMNS,
        "population",
        quarter.alias("quarter"),
        period_start("year", quarter, "period_type").alias("observation_date"),
        F.coalesce("series_label", F.lit("")).alias("series_label"),
        F.coalesce("is_manufacturing", F.lit(False)).alias("is_manufacturing"),
        *others,
    )


KNOWN, INTERPOLATED, CARRIED = "KNOWN", "INTERPOLATED", "CARRIED"


def observation_population(fact: DataFrame, population: DataFrame, nation: str = HOME_NATION) -> DataFrame:
    """Every fact row with the nation's population at its date, so that missing years leave no gaps.

    A year's figure holds on 1 January.  In between, population follows the straight line to the
    next known figure (INTERPOLATED), and after the last one it stays (CARRIED); before the first, and
    for rows without a date, it is NULL.  Figures of 0 or less don't count.

    The figures around a date depend on its year alone, so they are found once for each year
    that occurs, and the facts meet them in a plain join.
    """
    figures = population.where((F.col("nation_id") == nation) & (F.col("population") > 0) & F.col("year").between(-MAX_YEAR, MAX_YEAR))
    figures = figures.select("year", F.struct(F.make_date("year", F.lit(1), F.lit(1)).alias("day"), F.col("population").cast("double").alias("people")).alias("figure"))
    years = fact.select("year").distinct().join(figures, "year", "full")
    in_order = Window.orderBy("year")  # one row per year
    around = years.select(
        "year",
        F.last("figure", ignorenulls=True).over(in_order).alias("before"),
        F.first("figure", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    day, before, after = F.col("observation_date"), F.col("before"), F.col("after")
    share = F.date_diff(day, before["day"]) / F.date_diff(after["day"], before["day"])
    known = day.isNotNull() & before.isNotNull()
    return fact.join(around, "year", "left").select(
        "series_id",
        "year",
        "period",
        "observation_date",
        "value",
        F.when(known, F.when((day == before["day"]) | after.isNull(), before["people"]).otherwise(before["people"] + (after["people"] - before["people"]) * share)).alias("population"),
        F.when(known, F.when(day == before["day"], KNOWN).when(after.isNull(), CARRIED).otherwise(INTERPOLATED)).alias("basis"),
    )
