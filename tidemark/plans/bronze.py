"""Bronze jobs: land source files as all-text tables, and round-trip stored layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.jobs import datasets_for
from tidemark.session import apply_runtime_conf
from tidemark.sources.delimited import read_delimited
from tidemark.sources.layers import EmptyInputError, LayerStore

log = logging.getLogger(__name__)

# Bronze table name -> source file name of the productivity file set.
PRODUCTIVITY_FILES = {
    "pr_data_current": "pr.data.0.Current",
    "pr_series": "pr.series",
    "pr_sector": "pr.sector",
    "pr_class": "pr.class",
    "pr_measure": "pr.measure",
}


def load_raw_files(
    spark: SparkSession,
    raw_dir: str,
    store_root: str | None = None,
    files: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Land every file of ``raw_dir`` as a bronze table, whole, replacing the previous one.

    Each file is read with every column as text and normalised header names; lines are
    kept unchanged (padding, repeats and junk included).  A file without rows fails its
    own table (the stored version is kept); the other files are still landed, and the
    job raises at the end listing the failed files.
    """
    apply_runtime_conf(spark)
    store = LayerStore.for_session(spark, store_root)
    landed: dict[str, DataFrame] = {}
    failed: list[str] = []
    for table, file_name in (files or PRODUCTIVITY_FILES).items():
        df = read_delimited(spark, f"{raw_dir.rstrip('/')}/{file_name}")
        try:
            landed[table] = store.write(df, "bronze", table, require_rows=True)
        except EmptyInputError as err:
            log.error("%s", err)
            failed.append(file_name)
    if failed:
        raise EmptyInputError(f"source files without rows: {', '.join(failed)}")
    return landed


def load_raw_productivity_files(spark: SparkSession, raw_dir: str, store_root: str | None = None) -> DataFrame:
    """Land the productivity file set and return the bronze observation table."""
    return load_raw_files(spark, raw_dir, store_root)["pr_data_current"]


def layer_roundtrip(spark: SparkSession, source_dir: str, name: str = "fact_productivity_by_year") -> DataFrame:
    """Store the fact table under ``name`` partitioned by year (replacing any earlier
    version) and read it back by name through the session catalog."""
    fact = datasets_for(spark, source_dir).fact_productivity
    location = LayerStore.for_session(spark).path("gold", name)
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .partitionBy("year")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.read.table(name).select(*fact.columns)
