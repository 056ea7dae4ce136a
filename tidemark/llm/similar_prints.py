"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints with ``BITS`` or fewer different bits differ in at most one bit of
their upper or of their lower half.  There is thus a table for each half, keyed by its 32 bits.
Every distinct fingerprint stands under its own key, and visits the keys that differ from it in
one bit; the fingerprints that it meets there are compared in full.  As either of two such
neighbours would visit the other, only the one with a 0 in that place does.

A key can hold very many fingerprints that are alike.  No pairs are written down for them: each
fingerprint is linked to one other of its component.  Keys with more than ``CROWD`` fingerprints
are not compared in one task, but through the fingerprints that lie between similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.common import as_bytes, cut, map_arrow
from tidemark.llm.components import connected_components

WORDS, SEED = 3, 42
#: Most bits in which similar fingerprints differ.  The tables and meeting points below are made for this number.
BITS = 3
HALF = 32
#: Most fingerprints under one key that are compared in one task.
CROWD = 10_000
#: Comparisons that are held in memory at once.
CELLS = 1 << 21


def fingerprint(text: bytes) -> int:
    """SimHash of a text's word shingles: each bit is 1 if it is set in over half of their hashes.

    A-Z are lower-cased and words are parted by ASCII white space.  Repeated shingles count
    again, a text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, span = b" ".join(words), min(WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    places = zip(starts[: len(words) - span + 1].tolist(), (ends[span - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in places], "<u8")
    held = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CELLS // 64):
        held += np.unpackbits(hashes[at : at + CELLS // 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * held > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text) for text in as_bytes(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return map_arrow(docs, run, "doc_id long, print long")


def _bits(n: int) -> Column:
    return F.array(*(F.lit(1 << place).cast("long") for place in range(n)))


def _half(column: Column, table: int) -> Column:
    """The upper (1) or lower (0) half of fingerprints, marked with the number of the table."""
    return F.shiftrightunsigned(column, HALF * table).bitwiseAND(F.lit((1 << HALF) - 1)).bitwiseOR(F.lit(table << HALF))


def _visited(own: Column) -> Column:
    """Keys that differ from ``own`` in one bit that is 0 there."""
    zeros = F.filter(_bits(HALF), lambda bit: own.bitwiseAND(bit) == 0)
    return F.transform(zeros, lambda bit: own.bitwiseOR(bit))


def similar(members: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each of ``prints`` the place of the first one in its component; ``members`` are the first of them.

    Links are those between a member and any other.
    """
    n, labels = len(prints), np.arange(len(prints))
    step = max(1, CELLS // n)
    while True:
        before = labels
        for at in range(0, len(members), step):
            near = np.bitwise_count(members[at : at + step, None] ^ prints) <= BITS
            least = np.where(near, labels, n).min(axis=1, keepdims=True)
            labels = np.minimum(labels, np.where(near, least, n).min(axis=0))
        if np.array_equal(before, labels):
            return labels


def _links_under_keys(rows: DataFrame) -> DataFrame:
    """Links among the fingerprints under each key; ``rows`` has key and print."""

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at_home = np.where(keys >> HALF == 1, prints >> HALF, prints & ((1 << HALF) - 1)) == keys & ((1 << HALF) - 1)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        useful = (ends - starts > 1) & (np.add.reduceat(at_home, starts, dtype=np.int64) > 0)
        for start, end in zip(starts[useful].tolist(), ends[useful].tolist(), strict=True):
            here, home = prints[start:end], at_home[start:end]
            found = np.concatenate([here[home], here[~home]])
            first = similar(found[: home.sum()], found)
            apart = first != np.arange(len(found))
            yield found[apart], found[first[apart]]

    def pack(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        none = np.zeros(0, np.uint64)
        sides = zip((none, none), *found, strict=True)
        return pa.record_batch([pa.array(np.concatenate(side).view(np.int64)) for side in sides], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.uint64)
        for batch in batches:
            new = [column.to_numpy().view(np.uint64) for column in batch.columns]
            keys, prints = np.concatenate([keys, new[0]]), np.concatenate([prints, new[1]])
            # The last key may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield pack(links(keys[:done], prints[:done]))
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield pack(links(keys, prints))

    return map_arrow(rows.repartition("key").sortWithinPartitions("key"), run, "a long, b long")


def _links_by_meeting_points(rows: DataFrame) -> DataFrame:
    """The same links for crowded keys, in time that grows with the number of fingerprints.

    Two halves that differ in three bits have a value between them, one bit from either of them
    and two from the other; so have closer ones.  At each such value, all fingerprints up to two
    bits away are similar to all up to one bit away, so a link to one of the latter is enough.
    A visitor already differs in one bit and comes only one bit near.
    """
    table = F.shiftright("key", HALF)
    home = F.when(table == 1, _half(F.col("print"), 1)).otherwise(_half(F.col("print"), 0)) == F.col("key")
    rest = F.when(table == 1, _half(F.col("print"), 0)).otherwise(_half(F.col("print"), 1))
    flip = lambda values: F.flatten(F.transform(values, lambda value: F.transform(_bits(HALF), lambda bit: value.bitwiseXOR(bit))))
    near = F.concat(F.array("rest"), flip(F.array("rest")))
    point = lambda values, close: F.transform(values, lambda value: F.struct(value.alias("value"), close.alias("close")))
    far = F.array_except(F.array_distinct(flip(flip(F.array("rest")))), F.array("rest"))
    points = F.when(F.col("home"), F.concat(point(near, F.lit(True)), point(far, F.lit(False)))).otherwise(point(near, F.lit(False)))
    at = rows.select("key", "print", home.alias("home"), rest.alias("rest")).select("key", "print", F.explode(points).alias("point")).select("key", "print", "point.*")
    anchors = at.where("close").groupBy("key", "value").agg(F.min("print").alias("b"))
    return at.join(anchors, ["key", "value"]).where("print <> b").select(F.col("print").alias("a"), "b").distinct()


def _crowded(prints: DataFrame) -> DataFrame:
    """Keys that hold more than ``CROWD`` fingerprints, and their neighbours, which those visit."""
    keys = prints.select(F.explode(F.array(_half(F.col("print"), 0), _half(F.col("print"), 1))).alias("key"))
    full = keys.groupBy("key").count().where(F.col("count") > CROWD)
    around = F.transform(_bits(HALF), lambda bit: F.col("key").bitwiseXOR(bit))
    return full.select(F.explode(F.concat(F.array("key"), around)).alias("key")).distinct()


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with their fingerprint and component: doc_id, fingerprint (hex) and component_id.

    Documents are linked if their fingerprints differ in ``BITS`` bits or fewer, those without
    words too; ``component_id`` is the smallest id that links lead to.  Rows without an id stand
    alone, with a NULL component; each row of a repeated id has the component of its own text.
    One row per row of ``docs``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = cut(_fingerprints(rows))
    nodes = cut(found.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("least")))
    prints = nodes.select("print")
    tables = [_half(F.col("print"), table) for table in (0, 1)]
    keys = F.flatten(F.array(*(F.concat(F.array(own), _visited(own)) for own in tables)))
    rows = prints.select(F.explode(keys).alias("key"), "print")
    crowded = cut(_crowded(prints))
    if crowded.isEmpty():
        links = _links_under_keys(rows)
    else:
        links = _links_under_keys(rows.join(crowded, "key", "left_anti")).unionByName(_links_by_meeting_points(rows.join(crowded, "key", "left_semi")))

    joined = connected_components(links).withColumnRenamed("id", "print")
    members = nodes.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.select("print", "component").join(least, "component").select(F.col("print").alias("of"), "component_id")
    result = found.join(named, F.when(F.col("doc_id").isNotNull(), F.col("print")) == F.col("of"), "left")
    return result.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
