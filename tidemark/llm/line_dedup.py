"""Lines that many documents share, dropped from all but one of them, and reversibly so.

An index keeps which documents hold each long line (the references), exact reference
counts of the lines that are held often, and sharded cuckoo filters over those lines.  The
filters tell most lines apart from repeated ones in a few bytes a line; the exact counts
decide about the rest.  Adding documents inserts into counts and filters, deleting
documents takes their references out again, so an index never has to be built anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_bytes, cut, map_arrow

WHITE_SPACE = b" \t\n\v\f\r"
SHARDS = 64
#: Filters up to this size in total go to every task; larger ones are left out, and the exact join alone decides.
MAX_FILTER_BYTES = 64 << 20


class CuckooFilter:
    """Approximate set of 16-byte keys: two buckets of four 16-bit fingerprints for each key.

    A full filter answers yes to everything, which costs time and never a wrong result.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.full = bool(len(table) and table[0, 0] == 0xFFFF)

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(4, (n_keys * 2 // 4).bit_length()), 4), np.uint16))

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of some keys."""
        halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        prints = (halves[:, 0] % np.uint64(0xFFFE) + np.uint64(1)).astype(np.uint16)
        first = halves[:, 1] & np.uint64(len(self.table) - 1)
        return prints, first.astype(np.int64), self._other(first.astype(np.int64), prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 >> 7 & len(self.table) - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if self.full or not keys:
            return np.full(len(keys), self.full)
        prints, first, second = self.places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> None:
        for mark, first, second in zip(*(self.places(keys) if keys else ([], [], [])), strict=True):
            if self.full:
                return  # another push could move the mark of a full filter away
            for bucket in (first, second):
                if (free := np.flatnonzero(self.table[bucket] == 0)).size:
                    self.table[bucket, free[0]] = mark
                    break
            else:
                self._push(second, mark)

    def _push(self, bucket: int, mark: np.uint16) -> None:
        for turn in range(500):
            slot = turn % 4
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
            if (free := np.flatnonzero(self.table[bucket] == 0)).size:
                self.table[bucket, free[0]] = mark
                return
        self.table[0, 0], self.full = 0xFFFF, True

    def delete(self, keys: list[bytes]) -> None:
        """Take out keys that were inserted before."""
        for mark, *buckets in zip(*(self.places(keys) if keys and not self.full else ([], [], [])), strict=True):
            for bucket in buckets:
                if (held := np.flatnonzero(self.table[bucket] == mark)).size:
                    self.table[bucket, held[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without white space at its ends, A-Z lower-cased; None if it is short."""
    key = line.strip(WHITE_SPACE)
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each long line of a document once: key, doc_id.  Takes doc_id and text; rows without an id have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.record_batch({"key": pa.array(keys, pa.binary()), "doc_id": pa.array(ids, pa.int64())})

    return map_arrow(docs.where("doc_id IS NOT NULL"), run, "key binary, doc_id long")


@dataclass
class LineIndex:
    """References (key, doc_id), counts of repeated lines (key, n_docs, keeper) and filters (shard, filter)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
        """Index of the lines of ``docs`` (doc_id, text) with ``min_chars`` code points or more."""
        references = cut(line_references(docs, min_chars))
        counts = cut(_count(references, min_docs))
        return cls(references, counts, cut(_change_filters(None, counts, None)), min_docs, min_chars)

    def _updated(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        keys = touched.select("key").distinct()
        fresh = cut(_count(references.join(keys, "key", "left_semi"), self.min_docs))
        stale = self.counts.join(keys, "key", "left_semi")
        counts = cut(self.counts.join(keys, "key", "left_anti").unionByName(fresh))
        filters = _change_filters(self.filters, fresh.join(stale, "key", "left_anti"), stale.join(fresh, "key", "left_anti"))
        return LineIndex(references, counts, cut(filters), self.min_docs, self.min_chars)

    def with_documents(self, docs: DataFrame) -> LineIndex:
        """The index with more documents (doc_id, text)."""
        new = cut(line_references(docs, self.min_chars))
        return self._updated(cut(self.references.unionByName(new)), new)

    def without_documents(self, ids: DataFrame) -> LineIndex:
        """The index as if the documents whose doc_id is in ``ids`` had never been in it."""
        gone = cut(self.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select("key", "doc_id"))
        kept = self.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select("key", "doc_id")
        return self._updated(cut(kept), gone)

    def repeated_lines(self) -> DataFrame:
        """Lines that a document loses: doc_id and keys."""
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        suspects = self.references
        if size <= MAX_FILTER_BYTES:
            suspects = map_arrow(suspects, _only_hits({r.shard: bytes(r.filter) for r in self.filters.collect()}), suspects.schema)
        lost = suspects.join(self.counts, "key").where("doc_id < keeper")
        return lost.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _count(references: DataFrame, min_docs: int) -> DataFrame:
    counts = references.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_docs") >= min_docs)


def _shard(key: bytes) -> int:
    return key[-1] % SHARDS


def _change_filters(old: DataFrame | None, new: DataFrame, gone: DataFrame | None) -> DataFrame:
    """Filters with the keys of ``new`` inserted and those of ``gone`` deleted, one row for each shard."""
    rows = new.select("key", F.lit(1).alias("change"))
    if gone is not None:
        rows = rows.unionByName(gone.select("key", F.lit(-1).alias("change")))
    last_byte = F.conv(F.hex(F.substring("key", 16, 1)), 16, 10).cast("int")
    rows = rows.select((last_byte % SHARDS).alias("shard"), "change", "key")
    if old is not None:
        rows = rows.unionByName(old.select("shard", F.lit(0).alias("change"), F.col("filter").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes: dict[int, dict[int, list[bytes]]] = {}
        for batch in batches:
            for shard, change, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                changes.setdefault(shard, {0: [], 1: [], -1: []})[change].append(key)
        for shard, of in changes.items():
            cuckoo = CuckooFilter(np.frombuffer(of[0][0], np.uint16).reshape(-1, 4).copy()) if of[0] else CuckooFilter.sized(len(of[1]))
            cuckoo.delete(of[-1])
            cuckoo.insert(of[1])
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "filter": pa.array([cuckoo.table.tobytes()], pa.binary())})

    return map_arrow(rows.repartition("shard"), run, "shard int, filter binary")


def _only_hits(filters: dict[int, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the references whose key a filter may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuckoos = {shard: CuckooFilter(np.frombuffer(raw, np.uint16).reshape(-1, 4)) for shard, raw in filters.items()}
        for batch in batches:
            keys = batch.column(0).to_pylist()
            shards = np.array([_shard(key) for key in keys], np.int64)
            hits = np.zeros(len(keys), bool)
            for shard, cuckoo in cuckoos.items():
                at = np.flatnonzero(shards == shard)
                hits[at] = cuckoo.contains([keys[i] for i in at.tolist()])
            yield batch.filter(pa.array(hits))

    return run


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the long lines that ``min_docs`` or more documents share: doc_id, text, n_lines, n_dropped.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased.
    The document with the largest id keeps such a line, all others lose every occurrence.
    Rows with one id count as one document.  A NULL or empty text is one empty line.
    Rows without an id keep all lines.  One row per row of ``docs``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    lost = LineIndex.build(rows, min_docs, min_chars).repeated_lines()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                lines = text.split(b"\n")
                gone = set(keys or ())
                kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            counts = {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.binary()).cast(pa.string())} | counts)

    return map_arrow(rows.join(lost, "doc_id", "left"), run, "doc_id long, text string, n_lines long, n_dropped long")
