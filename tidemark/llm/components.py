"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach: id, component.

    Takes columns a and b.  Every round links the greater neighbours of an id, then the
    smaller ones, to its smallest neighbour, until each id hangs on its component's
    smallest.  Ids without a link to another are left out.  A much-linked id is combined
    before the shuffle, and links stay with the executors.
    """
    links = cut(_tidy(links.select("a", "b")))
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()):
        links = cut(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, the greater id first, none from an id to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _tidy(joined.unionByName(least.select("a", F.col("least").alias("b"))))
