"""Headed tab-separated source files, read with every column as text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_INNER_BLANK = re.compile(r"[ \t\n]")


def normalize_header(name: str) -> str:
    """Strip a header name, then turn each inner space, tab or newline into '_' (case kept)."""
    return _INNER_BLANK.sub("_", name.strip())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_header`` in one projection."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


# Token that stands for NULL in a delimited file (the common tab-separated convention).
NULL_TOKEN = "\\N"


def read_delimited(
    spark: SparkSession, path: str, sep: str = "\t", multi_line: bool = False, null_token: str = NULL_TOKEN
) -> DataFrame:
    """Read a headed delimited file with every column as text and no type inference.

    Every field is kept exactly: padding stays, a quoted empty field (``""``) reads as
    empty text and ``null_token`` as NULL (Spark's reader also reads a bare empty
    field as NULL).  Quoted fields may contain the separator.  With
    ``multi_line`` quoted fields may also span lines, at the cost of reading each file
    in one task.
    """
    return normalize_headers(
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_token: str = NULL_TOKEN) -> None:
    """Write ``df`` as one headed delimited file set that ``read_delimited`` reads back
    unchanged (padding kept, separators inside values quoted, empty text as ``""``,
    NULL as ``null_token``)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
