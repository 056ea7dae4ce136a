"""Keep-the-greatest deduplication, and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order`` compared left to right,
    each column descending with NULLs last.  Columns not in ``keys`` or ``order`` are
    dropped; output columns are ``keys`` then ``order``.

    Implemented as ``max(struct(order...))`` per key: Spark orders NULL struct fields
    lowest, which is exactly "descending, NULLs last".  Being an aggregate rather than
    a window, it combines rows map-side before the shuffle, so a key repeated millions
    of times (a republished headline series) sends one row per map task, not all of
    its copies, to a single reducer.  NULL keys form one group.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, for plans that read it several times.

    It is kept as Parquet, which takes a fraction of the space of ``DataFrame.checkpoint``'s rows and lets plans
    read only the columns that they need."""
    folder = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
