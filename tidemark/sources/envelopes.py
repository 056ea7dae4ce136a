"""Population documents: JSON envelopes whose ``data`` field is an array of records.

Documents land in a table ``(doc_id, fetched_at, source_url, body)``; each body is
checked and flattened in place with Spark's JSON functions, so documents are parsed
in parallel where they are stored and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_int

ACCEPTED = "ACCEPTED"
REJECTED_UNPARSABLE = "REJECTED_UNPARSABLE"
REJECTED_NO_DATA = "REJECTED_NO_DATA"
REJECTED_EMPTY = "REJECTED_EMPTY"

# Fields read from each record; undeclared fields are ignored.
RECORD_SCHEMA = (
    "data array<struct<`Nation ID`: string, Nation: string, Year: string, Population: double>>"
)


def _is_valid_json(body: Column) -> Column:
    """Whether the whole body is one JSON value: alone in a list and in an object, both parse to their ends."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return alone & F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()


def envelope_status(body: Column) -> Column:
    """ACCEPTED, or the reason a document is rejected."""
    data = F.get_json_object(body, "$.data")
    has_data_key = F.coalesce(F.array_contains(F.json_object_keys(body), "data"), F.lit(False))
    return (
        F.when(~F.coalesce(_is_valid_json(body), F.lit(False)), F.lit(REJECTED_UNPARSABLE))
        .when(~has_data_key, F.lit(REJECTED_NO_DATA))
        .when(data.isNull() | (F.coalesce(F.json_array_length(data), F.lit(-1)) == 0), F.lit(REJECTED_EMPTY))
        .otherwise(F.lit(ACCEPTED))
    )


def validate_envelopes(docs: DataFrame) -> DataFrame:
    """One row per document: status, number of records and the range of integer years.

    Columns: doc_id, fetched_at, status, record_count, min_year, max_year.
    """
    body = F.col("body")
    years = F.transform(
        F.from_json(body, RECORD_SCHEMA)["data"], lambda r: parse_int(r["Year"])
    )
    return docs.select(
        "doc_id",
        "fetched_at",
        envelope_status(body).alias("status"),
        F.json_array_length(F.get_json_object(body, "$.data")).alias("record_count"),
        F.array_min(years).alias("min_year"),
        F.array_max(years).alias("max_year"),
    )


def flatten_records(docs: DataFrame) -> DataFrame:
    """One row per record of every accepted document, repeats kept.

    Columns: doc_id, fetched_at, nation_id, nation, year (text, untrimmed), population.
    """
    body = F.col("body")
    accepted = docs.where(envelope_status(body) == ACCEPTED)
    exploded = accepted.select(
        "doc_id", "fetched_at", F.explode(F.from_json(body, RECORD_SCHEMA)["data"]).alias("r")
    )
    return exploded.select(
        "doc_id",
        "fetched_at",
        F.col("r")["Nation ID"].alias("nation_id"),
        F.col("r")["Nation"].alias("nation"),
        F.col("r")["Year"].alias("year"),
        F.col("r")["Population"].alias("population"),
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Land JSON documents stored one per file (indented or not) as a document table.

    ``doc_id`` is a stable hash of the file path, ``fetched_at`` the file's
    modification time and ``source_url`` the path; ``body`` is the whole file text.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "modificationTime", "content")
    )
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("path").alias("source_url"),
        F.decode("content", "UTF-8").alias("body"),
    )


__all__ = [
    "ACCEPTED",
    "REJECTED_UNPARSABLE",
    "REJECTED_NO_DATA",
    "REJECTED_EMPTY",
    "RECORD_SCHEMA",
    "envelope_status",
    "validate_envelopes",
    "flatten_records",
    "read_documents",
]
