"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact verification.

1. Every document becomes a MinHash signature of its word shingles; documents with equal
   shingle sets continue as one.
2. Documents that agree in a whole band of their signatures are candidates.  Their
   signatures are compared batch by batch, and a pair is dropped once the posterior
   probability that it is similar enough falls below the chosen miss probability.
3. What survives forms groups, inside which the full shingle sets are compared.

Within a bucket or group one central member is compared with all others, and then only the
members that are not linked to it are; no list of all pairs is ever made.  Large ones are
dealt out in tiles, so that no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_bytes, broadcast_if_small, cut, deal, map_arrow, unused
from tidemark.llm.components import connected_components
from tidemark.llm.repetition import BYTE_BASE, BYTE_VALUES, WHITE_SPACE, WORD_BASE, mix, rolling_hashes

BANDS, ROWS = 25, 5
#: Signature values that are compared before the posterior is looked at again.
BATCH = 25
_DICE = np.random.default_rng(11)
FACTORS = _DICE.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
OFFSETS = _DICE.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)[:, None]
#: Members of a bucket or group that are compared in one task, and shingles of their texts; a larger one is compared in tiles.
TILE, TILE_SHINGLES = 4000, 8_000_000
#: A tile gets one shared member for so many of its own, to link what is similar across tiles.
SAMPLE = 16


@dataclass(frozen=True)
class Similarity:
    """Least Jaccard similarity, in hundredths, of sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80
    miss: float = 1e-4


def shingles(text: bytes, n_words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; of a shorter text, of all its words."""
    raw = np.frombuffer(text.lower(), np.uint8)
    solid = np.concatenate([[False], ~WHITE_SPACE[raw], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = mix(rolling_hashes(BYTE_VALUES[raw], edges[::2], edges[1::2], BYTE_BASE))
    span = min(n_words, len(words))
    at = np.arange(len(words) - span + 1)
    return np.unique(mix(rolling_hashes(words, at, at + span, WORD_BASE)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at : at + 2048] * FACTORS + OFFSETS).min(axis=1), out=least)
    return least


@lru_cache(maxsize=8)
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal values at which a pair may still be similar enough.

    With a uniform prior, the similarity given ``m`` matches of ``n`` is Beta(m + 1, n - m + 1)
    distributed; its upper tail is a binomial sum.
    """
    t, found = percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail = lambda m, n=n: sum(comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(m + 1))
        found.append(next(m for m in range(n + 1) if tail(m) >= miss))
    return tuple(found)


def _link_members(n: int, centre: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """Component numbers of ``n`` members; ``linked(i)`` tells which members i is linked to."""
    component = np.arange(n)

    def join(i: int) -> np.ndarray:
        links = linked(i)
        links[i] = True
        touched = np.unique(component[links])
        component[np.isin(component, touched)] = touched[0]
        return links

    for i in np.flatnonzero(~join(centre)).tolist():
        join(i)
    return component


def _star_links(nodes: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest node of each component to its others."""
    order = np.lexsort((nodes, component))
    first = np.concatenate([[True], component[order][1:] != component[order][:-1]])
    heads = nodes[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    return nodes[order][~first], heads[~first]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Columns of each run of rows with the same first column, which may go over several batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.slice(start, stop - start)
            if waiting and waiting[0].column(0)[0] != part.column(0)[0]:
                yield pa.Table.from_batches(waiting).combine_chunks().columns
                waiting = []
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().columns


def _links_within(groups: DataFrame, compare: Callable[[list[pa.Array]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links that ``compare`` finds in each group of rows; the first column tells the groups apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for columns in _groups(batches):
            if len(columns[0]) > 1:
                found.append(compare(columns))
            if len(found) == 4096:
                yield pack(found)
                found = []
        if found:
            yield pack(found)

    def pack(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch({name: pa.array(np.concatenate(part), pa.int64()) for name, part in zip("ab", zip(*found, strict=True), strict=True)})

    key = groups.columns[0]
    return map_arrow(deal(groups, key).sortWithinPartitions(key), run, "a long, b long").distinct()


def _links_among(members: DataFrame, values: DataFrame, compare: Callable[[list[pa.Array]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links that ``compare`` finds among the members (group, id) of each group, by their ``values`` (id, value).

    ``load`` says how many ordinary members one counts for.  A large group is dealt out in tiles
    that share a sample of its members.  That links most members, and only those outside the
    group's largest component then meet all tiles.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("load"), F.min("id").alias("least")).where("n > 1")
    small = members.join(sizes.where(f"load <= {TILE}").select("group"), "group").select("group", "id")
    large = cut(sizes.where(f"load > {TILE}").select("group", "least", F.ceil(F.col("load") / TILE).alias("tiles")))
    with_values = lambda rows: rows.join(values, "id").select("group", "id", "value")
    if large.isEmpty():
        return _links_within(with_values(small), compare)

    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    tiled = members.join(broadcast_if_small(large), "group").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    sampled = (F.col("id") == F.col("least")) | (F.pmod(F.xxhash64("id", F.lit(1)), F.col("tiles") * SAMPLE) == 0)
    dealt = tiled.withColumn("tile", F.explode(F.when(sampled, up_to("tiles")).otherwise(F.array("tile"))))
    dealt = dealt.select(F.xxhash64("group", "tile").alias("group"), "id")
    found = connected_components(_links_within(with_values(small.unionByName(dealt)), compare))

    tiled = tiled.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = tiled.groupBy("group", "component").agg(F.sum("load").alias("n"))
    apart = counts.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("apart"))
    apart = cut(apart.where("apart > 0").select("group", "main", F.ceil(F.col("apart") / TILE).alias("parts")))
    tiled = tiled.join(broadcast_if_small(apart), "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    cell = lambda tile, part: F.struct(tile.alias("tile"), part.alias("part"))
    cells = F.transform(up_to("parts"), lambda part: cell(F.col("tile"), part))
    more = F.transform(up_to("tiles"), lambda tile: cell(tile, F.col("part")))
    cells = F.when(F.col("component") == F.col("main"), cells).otherwise(F.array_union(cells, more))
    dealt = tiled.select("group", "id", F.explode(cells).alias("cell")).select(F.xxhash64("group", "cell").alias("group"), "id")
    return _links_within(with_values(dealt), compare).unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b")))


def _similar_signatures(like: Similarity) -> Callable[[list[pa.Array]], tuple[np.ndarray, np.ndarray]]:
    needed = least_matches(like.percent, like.miss)

    def compare(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        nodes = columns[1].to_numpy()
        marks = np.frombuffer(b"".join(columns[2].to_pylist()), np.uint8).reshape(len(nodes), -1)

        def linked(i: int) -> np.ndarray:
            alive, matches = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            for batch, least in enumerate(needed):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                matches = matches + (marks[alive, part] == marks[i, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            links = np.zeros(len(nodes), bool)
            links[alive] = True
            return links

        return _star_links(nodes, _link_members(len(nodes), 0, linked))

    return compare


def _similar_sets(like: Similarity) -> Callable[[list[pa.Array]], tuple[np.ndarray, np.ndarray]]:
    def compare(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        sets = [shingles(text, like.words) for text in as_bytes(columns[2])]
        sizes = np.array([len(s) for s in sets])
        # Rows with one id can differ in text, and one of them can be without words.
        nodes, sets, sizes = columns[1].to_numpy()[sizes > 0], [s for s in sets if len(s)], sizes[sizes > 0]
        distinct, places, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(len(distinct), bool)

        def linked(i: int) -> np.ndarray:
            own = places[starts[i] : starts[i] + sizes[i]]
            mark[own] = True
            common = np.add.reduceat(mark[places], starts, dtype=np.int64)
            mark[own] = False
            return 100 * common >= like.percent * (sizes + sizes[i] - common)

        centre = int(np.argmax(np.add.reduceat(held[places], starts) / sizes))
        return _star_links(nodes, _link_members(len(nodes), centre, linked))

    return compare


def _sketch(docs: DataFrame, like: Similarity) -> DataFrame:
    """Of each document the size and a fingerprint of its shingle set, band keys and signature marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.cumprod(np.full(ROWS, np.uint64(WORD_BASE)))
        numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            sizes, prints, keys, marks = [], [], [], []
            for text in as_bytes(batch.column(1)):
                hashes = shingles(text, like.words)
                sizes.append(len(hashes))
                prints.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                values = signature(hashes)
                bands = mix((mix(values.astype(np.uint64) + np.uint64(1)).reshape(BANDS, ROWS) * weights).sum(axis=1) + numbers)
                keys.append(bands.view(np.int64) if len(hashes) else None)
                marks.append(values.astype(np.uint8).tobytes() if len(hashes) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "print", "bands", "marks"])

    return map_arrow(docs, run, "doc_id long, n_shingles long, print binary, bands array<long>, marks binary")


def find_near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id and kept.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  Documents
    whose shingle sets are similar enough are linked; ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document that has it.  Texts without words
    are linked with nothing.  Rows with one id count as one document; rows without an id
    stand alone, with a NULL component, and are kept.  One row per row of ``docs``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = cut(_sketch(rows, like))
    sets = sketches.where("doc_id IS NOT NULL AND print IS NOT NULL")
    # Equal sets continue as their smallest id.
    nodes = sets.groupBy("print").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("marks", "doc_id").alias("marks"), F.min("n_shingles").alias("n_shingles"))
    nodes = cut(nodes)
    buckets = nodes.select(F.explode("bands").alias("group"), F.col("node").alias("id"), F.lit(1).alias("load"))
    marks = nodes.select(F.col("node").alias("id"), F.col("marks").alias("value"))
    candidates = connected_components(_links_among(buckets, marks, _similar_signatures(like)))

    members = candidates.select(F.col("component").alias("group"), "id")
    members = members.unionByName(members.select("group", F.col("group").alias("id"))).distinct()
    load = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") * TILE / TILE_SHINGLES)).alias("load")
    members = members.join(nodes.select(F.col("node").alias("id"), load), "id")
    texts = rows.select(F.col("doc_id").alias("id"), F.col("text").alias("value"))
    links = _links_among(members, texts, _similar_sets(like))

    same = sets.join(nodes.select("print", "node"), "print").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(same))
    component = F.coalesce("component", "doc_id")
    result = sketches.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one document of each group, with all columns as they are.

    NULL, empty and wordless texts, and rows without an id, are kept.
    """
    name = unused(docs, "gone")
    gone = find_near_duplicates(docs, like, id_col, text_col).where("NOT kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(name), "left_anti")
