"""Helpers shared by the corpus operators: bounded Arrow batches and lineage cuts."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import shared_dir

BATCH_BYTES = 8 * 1024 * 1024


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once for each application, so that they need no copy of it."""
    package = Path(__file__).resolve().parent.parent
    sc = spark.sparkContext
    if package.is_dir() and getattr(sc, "_shipped_package", None) != package:
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        sc.addPyFile(archive)
        sc._shipped_package = package


def map_arrow(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with batches bounded by bytes, so very long texts never pile up in a worker."""
    _ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` repartitioned by ``keys`` over as many tasks as the session's shuffles have.

    For few or small rows that take long: adaptive execution, which goes by bytes, would
    gather them in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, which should be stored already, marked for a broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without its lineage.

    Lost executors lose none of it.  Spark removes the files once the result is no longer
    referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder, registered for checkpoints."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def as_text(column: pa.Array) -> list[str]:
    """The strings of a string column, with invalid UTF-8 replaced; NULL as empty."""
    return [value.decode("utf-8", "replace") for value in as_bytes(column)]


def filter_rows(docs: DataFrame, text_col: str, keeps: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """Rows of ``docs`` whose text is kept, with all columns as they are.

    ``keeps`` runs once in each task and returns the test of a text's bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = keeps()
        for batch in batches:
            yield batch.filter(pa.array([test(text) for text in as_bytes(batch.column(text_col))], pa.bool_()))

    return map_arrow(docs, run, docs.schema)
