"""Raw landing tables.

Each raw table is stored as one Parquet dataset named after the source it lands:

* ``pr_data_current``  observation lines (all text)
* ``pr_series``        series catalog lines (all text)
* ``pr_sector``, ``pr_class``, ``pr_measure``  code lookups (all text)
* ``population_docs``  fetched population documents (JSON bodies)
* ``dir_listings``     fetched directory listing pages (HTML)
* ``download_audit``   the download audit log
* ``pr_data_releases`` observation lines of every data release
* ``landed_files``     files that download runs wrote to storage
* ``pr_period``, ``pr_footnote``, ``pr_duration``, ``pr_seasonal``  code files (all text)

Reads are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawInputs:
    """Lazily opened raw tables of one landing folder.

    Any table can be replaced by passing a DataFrame, which is how incremental and
    streaming jobs feed a batch through the same operators.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        if self.overrides and name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise ValueError(f"no folder and no DataFrame given for table {name!r}")
        return read_table(self.spark, self.folder, name)

    def with_tables(self, **tables: DataFrame) -> "RawInputs":
        """A copy of these inputs with some tables replaced."""
        return RawInputs(self.spark, self.folder, {**(self.overrides or {}), **tables})

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("pr_data_current")

    @cached_property
    def series(self) -> DataFrame:
        return self.table("pr_series")

    @cached_property
    def sectors(self) -> DataFrame:
        return self.table("pr_sector")

    @cached_property
    def classes(self) -> DataFrame:
        return self.table("pr_class")

    @cached_property
    def measures(self) -> DataFrame:
        return self.table("pr_measure")

    @cached_property
    def population_docs(self) -> DataFrame:
        return self.table("population_docs")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("dir_listings")

    @cached_property
    def audit(self) -> DataFrame:
        return self.table("download_audit")
