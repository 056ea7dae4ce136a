"""Merkle manifest of a dataset: one root digest that vouches for every row, and checks of copies.

Every group of rows has a tree over its rows' digests, and one more tree over the groups' roots
ends in the root of the whole dataset.  Trees are never changed in place.  Putting another
digest in a leaf's place makes a new version of the tree, which consists of the leaf's new
ancestors alone and shares all other nodes with the original.  A row's copy is genuine if its
version has the original root.

Runs of ``FANOUT`` nodes form a node of the level above.  Blocks of ``FANOUT ** HEIGHT``
neighbouring nodes are therefore whole subtrees, one task builds each of them, and blocks of
blocks build the levels above.  A version grows in the same way: its block copies the lowest
ancestors, and the path of the block, found once for all its rows, gives the ones above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.common import cut, map_arrow

FANOUT, HEIGHT = 16, 3
BLOCK = FANOUT**HEIGHT

#: The siblings before and after a node on each level up to the root, as text ready to be hashed.
PATH = "array<struct<before: string, after: string>>"
CHECKED = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
NODES = ["grp", "block", "slot", "size", "digest"]
_Path = list[tuple[str, str]]


def row_digest(*values: Column) -> Column:
    """SHA-256 of ``values``, each written as its length in bytes, a colon and itself, or as ``-`` if NULL."""
    written = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(written(value.cast("string")) for value in values)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(leaf: str, path: _Path) -> str:
    """The root of the version that has ``leaf`` at the end of ``path``."""
    for before, after in path:
        leaf = _digest(before + leaf + after)
    return leaf


def build_block(digests: list[str], size: int) -> tuple[str, list[_Path]]:
    """The root of a block and each node's path to it; ``size`` counts the nodes of the whole tree."""
    paths: list[_Path] = [[] for _ in digests]
    nodes, width = digests, 1
    while len(nodes) > 1 or (size > BLOCK and width < BLOCK):
        runs = [nodes[at : at + FANOUT] for at in range(0, len(nodes), FANOUT)]
        for number, path in enumerate(paths):
            run, place = divmod(number // width, FANOUT)
            path.append(("".join(runs[run][:place]), "".join(runs[run][place + 1 :])))
        nodes, width = [_digest("".join(run)) for run in runs], width * FANOUT
    return nodes[0], paths


def _map_blocks(rows: DataFrame, function: Callable[[list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``function`` makes of the rows of each block, in order of their slots."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        for _, block in groupby(records, key=lambda record: record[:2]):
            made = zip(*function(list(block)), strict=True)
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(made, arrow, strict=True)], schema=arrow)

    return map_arrow(rows.repartition("grp", "block").sortWithinPartitions("grp", "block", "slot"), run, schema)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their block, their slot in it and the size of their group, in ``order`` within each ``grp``.

    Ranges of the order are spread over the tasks, which count their own rows; a group of any
    size is thus numbered without passing through one task.
    """
    ranged = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    ranged = cut(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))
    parts = ranged.groupBy("grp", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("grp").alias("of"), F.col("part").alias("in"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")
    )
    at = F.col("row") + F.col("shift")
    joined = ranged.join(parts, F.col("grp").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return joined.select(*rows.columns, F.floor(at / BLOCK).alias("block"), (at % BLOCK).alias("slot"), "size")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each storey of blocks, from the leaves up, and the root of each group."""

    def root(block: list[tuple]) -> Iterator[tuple]:
        grp, number, _, size, _ = block[0]
        yield grp, number // BLOCK, number % BLOCK, -(-size // BLOCK), build_block([node[4] for node in block], size)[0]

    storeys, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        upper = cut(_map_blocks(storeys[-1].select(*NODES), root, "grp string, block long, slot long, size long, digest string"))
        if largest <= BLOCK:
            return storeys, upper.select("grp", "digest")
        storeys.append(upper)
        largest = -(-largest // BLOCK)


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path of each block of leaves to the root, below the paths ``above`` of the groups: grp, block, digest, path.

    ``digest`` is the group's root, handed down with the path.
    """

    def lengthen(block: list[tuple]) -> Iterator[tuple]:
        (grp, number, _, _, subroot, path), *nodes = block
        _, paths = build_block([node[4] for node in nodes], nodes[0][3])
        for node, lower in zip(nodes, paths, strict=True):
            yield grp, number * BLOCK + node[2], subroot, _written(lower + _read(path))

    paths = above.select("grp", F.lit(0).cast("long").alias("block"), "digest", "path")
    for storey in reversed(storeys[1:]):
        paths = cut(_map_blocks(_under(paths, storey.select(*NODES)), lengthen, f"grp string, block long, digest string, path {PATH}"))
    return paths


def _read(path: list[dict]) -> _Path:
    return [(step["before"], step["after"]) for step in path]


def _written(path: _Path) -> list[dict]:
    return [{"before": before, "after": after} for before, after in path]


def _under(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes of each block, and before them a row with the block's path."""
    heads = paths.withColumn("slot", F.lit(-1).cast("long"))
    rows = nodes.unionByName(heads, allowMissingColumns=True)
    return rows.select(*nodes.columns, "path")


def verify_copies(rows: DataFrame) -> DataFrame:
    """Check the copy of every row against the manifest of the originals.

    ``rows`` has grp (string), id (long), leaf and copy: digests as hex text, ``copy`` that of the
    row's copy or NULL if there is none to check.  Groups are ordered by name, NULL first, and
    their rows by id, NULL first, then by leaf.

    Returns one row each: id, leaf, subroot (of its group), root, proof_sha256 (of all siblings from
    the leaf to the root), folded_root (of the version with the copy in the leaf's place) and
    verified.  An empty table has no manifest and gives no rows.
    """
    leaves = rows.select("grp", "id", F.col("leaf").alias("digest"), "copy", F.monotonically_increasing_id().alias("tie"))
    leaves = cut(_numbered(cut(leaves), ["id", "digest", "tie"]))
    storeys, subroots = _climb(leaves)
    whole = subroots.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    tops, roots = _climb(cut(_numbered(whole, ["name"])))

    # From the root down: the paths of the groups' roots, of the blocks and of the rows.
    start = roots.withColumn("path", F.array().cast(PATH))
    groups = _under(_descend(tops, start), tops[0].select(*NODES, "name"))
    blocks = _descend(storeys, _map_blocks(groups, _path_of_groups, f"grp string, digest string, path {PATH}"))
    return _map_blocks(_under(blocks, leaves.select(*NODES, "id", "copy")), _check, CHECKED)


def _path_of_groups(block: list[tuple]) -> Iterator[tuple]:
    (*_, path), *nodes = block
    _, paths = build_block([node[4] for node in nodes], nodes[0][3])
    for (*_, digest, name, _), lower in zip(nodes, paths, strict=True):
        yield name, digest, _written(lower + _read(path))


def _check(block: list[tuple]) -> Iterator[tuple]:
    (_, _, _, _, subroot, *_, path), *nodes = block
    upper = _read(path)
    subtree, paths = build_block([node[4] for node in nodes], nodes[0][3])
    root, siblings_above = fold(subtree, upper), "".join(before + after for before, after in upper)
    for (_, _, _, _, leaf, key, copy, _), lower in zip(nodes, paths, strict=True):
        folded = root if copy in (None, leaf) else fold(copy, lower + upper)
        proof = _digest("".join(before + after for before, after in lower) + siblings_above)
        yield key, leaf, subroot, root, proof, folded, folded == root
