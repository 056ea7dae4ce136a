"""Layer store: every dataset is stored whole under ``<root>/<layer>/<name>`` as Parquet.

Writing a layer replaces its previous version.  Reading a stored layer back gives a
DataFrame whose lineage starts at the files, which is how a refresh cuts lineage
between layers and lets many downstream tables share one computed upstream table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tidemark.session import shared_dir


class EmptyInputError(RuntimeError):
    """Raised when a table that must hold rows is empty; the stored version is kept."""


class LayerStore:
    """Named Parquet tables grouped by layer under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> "LayerStore":
        """The store at ``root``, or under the session's shared checkpoint folder."""
        return cls(spark, root or f"{shared_dir(spark)}/layers")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        require_rows: bool = False,
    ) -> DataFrame:
        """Replace the stored table with ``df`` and return the stored rows, read back.

        With ``require_rows`` an empty ``df`` raises ``EmptyInputError`` before anything
        is overwritten, so the previous version stays readable.
        """
        if require_rows and df.isEmpty():
            raise EmptyInputError(f"{layer}.{name}: input has no rows; stored table kept")
        # Statistics are hardly repeated numbers; zstd stores them in a sixth less than the default.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            # Static mode: replace the whole table, not only the partitions written.
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        stored = self.read(layer, name)
        return stored.select(*df.columns) if partition_by else stored

    def write_grouped(self, df: DataFrame, layer: str, name: str, order: Sequence[str], groups: int) -> DataFrame:
        """Replace the stored table with ``df``, dealt into ``groups`` by the first column of ``order`` and sorted in each.

        Spark knows of the groups, so windows, aggregates and joins by that column need no shuffle.  It keeps
        this knowledge with named tables only: the table has a name in the session catalog while it is written.
        """
        known_as = f"{name}_{uuid.uuid4().hex}"
        writer = df.repartition(groups, order[0]).write.bucketBy(groups, order[0]).sortBy(*order)
        writer.mode("overwrite").option("compression", "zstd").option("path", self.path(layer, name)).saveAsTable(known_as)
        stored = self.spark.read.table(known_as)
        self.spark.sql(f"DROP TABLE {known_as}")  # the files stay, as they have a path of their own
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def try_read(self, layer: str, name: str) -> DataFrame | None:
        """The stored table, or None when it does not exist or cannot be read."""
        try:
            return self.read(layer, name)
        except AnalysisException:
            return None
