"""Token ids of a corpus in packed binary files, and reading them back.

A file holds the ids of consecutive documents in blocks of word-aligned codes
(``simple8b``), then an Arrow table of the blocks (offset, words, ids), an Arrow table of
the documents (id, number of ids), the lengths of both tables and a closing mark.  The
block offsets let a reader decode any range of ids without the blocks before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import simple8b
from tidemark.llm.common import cut, deal, map_arrow
from tidemark.llm.storage import locate, new_file
from tidemark.llm.tokenizing import word_encoder

BLOCK_IDS = 1 << 16
MARK = b"TOKPACK1"
TAIL = struct.Struct("<qq8s")


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes documents' ids one after another into one file."""

    def __init__(self, address: str) -> None:
        system, path = locate(address)
        self.out = system.open_output_stream(path)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.blocks: list[tuple[int, int, int]] = []
        self.docs: list[pa.Table] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.append(pa.table({"doc_id": doc_ids, "n_ids": pa.array(lengths, pa.int64())}))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(False)

    def _write(self, all_of_it: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, "<u4")])
        stop = len(ids) if all_of_it else len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, stop, BLOCK_IDS):
            words = simple8b.encode(ids[at : min(at + BLOCK_IDS, stop)])
            self.blocks.append((self.out.tell(), len(words), min(BLOCK_IDS, stop - at)))
            self.out.write(words.astype("<u8").tobytes())
        self.n_ids += stop
        self.waiting, self.n_waiting = [ids[stop:]], len(ids) - stop

    def close(self) -> int:
        """Finish the file; returns the number of ids in it."""
        self._write(True)
        columns = np.array(self.blocks, np.int64).reshape(-1, 3).T
        blocks = _table_bytes(pa.table(dict(zip(("offset", "n_words", "n_ids"), map(pa.array, columns), strict=True))))
        docs = _table_bytes(pa.concat_tables(self.docs))
        self.out.write(blocks + docs + TAIL.pack(len(blocks), len(docs), MARK))
        self.out.close()
        return self.n_ids


class TokenFile:
    """Reads a file that ``TokenFileWriter`` wrote."""

    def __init__(self, address: str) -> None:
        system, path = locate(address)
        self.file = system.open_input_file(path)
        size = self.file.size()
        n_blocks, n_docs, mark = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        if mark != MARK:
            raise ValueError(f"{address} is no complete token file")
        end = size - TAIL.size
        self.docs = pa.ipc.open_stream(self.file.read_at(n_docs, end - n_docs)).read_all()
        blocks = pa.ipc.open_stream(self.file.read_at(n_blocks, end - n_docs - n_blocks)).read_all()
        self.offsets, self.n_words, n_ids = (blocks[name].to_numpy() for name in ("offset", "n_words", "n_ids"))
        self.ends = np.cumsum(n_ids)

    def block(self, number: int) -> np.ndarray:
        raw = self.file.read_at(int(self.n_words[number]) * 8, int(self.offsets[number]))
        return simple8b.decode(np.frombuffer(raw, "<u8")).astype("<u4")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted over the whole file."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        parts = [self.block(k) for k in range(first, min(last + 1, len(self.ends)))] if stop > start else []
        return np.concatenate([*parts, np.zeros(0, "<u4")])[start - before : stop - before]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids to files in ascending ``id_col`` order.

    ``tokenizer`` is the path of a tokenizer file that every worker can read; the
    tokenizer must drop white space (see ``tokenizing``).  Rows are spread by ranges of
    their ids, so files follow one another in that order; NULL ids come first and rows
    with one id in the order of their texts' hashes.  A NULL or empty text is its end id
    alone.  Returns one row per file: file_no, file, n_ids and start, the ids in the files
    before it.  A task that runs again writes a new file, and only the files of finished
    tasks are listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(tokenizer), None
        number = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                address = new_file(folder, f"part-{number:06d}")
                writer = TokenFileWriter(address)
            ids, ends = encoder.encode(batch.column(1))
            writer.add(batch.column(0), np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1)
        if writer is not None:
            yield pa.record_batch({"file_no": pa.array([number], pa.int64()), "file": [address], "n_ids": pa.array([writer.close()], pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    files = cut(map_arrow(rows.repartitionByRange(*order).sortWithinPartitions(*order), run, "file_no long, file string, n_ids long"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files say of each document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it over all ``files``;
    ``ids_crc32`` is the CRC-32 of the document's ids as little-endian unsigned 32-bit
    integers.  Blocks are decoded one at a time.
    """

    def documents(address: str, start: int) -> Iterator[pa.RecordBatch]:
        source = TokenFile(address)
        lengths = source.docs["n_ids"].to_numpy()
        ends = np.cumsum(lengths)
        sums = np.zeros(len(lengths), np.int64)
        at = done = 0
        for k in range(len(source.ends)):
            raw, first = source.block(k).tobytes(), done
            done = int(source.ends[k])
            while at < len(ends) and first < done:
                stop = min(int(ends[at]), done)
                sums[at] = zlib.crc32(raw[4 * (first - done) + len(raw) : 4 * (stop - done) + len(raw)], int(sums[at]))
                first = stop
                at += stop == ends[at]
        columns = [source.docs["doc_id"].combine_chunks(), pa.array(ends - lengths + start), pa.array(lengths), pa.array(sums)]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield from documents(address, start)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_arrow(deal(files.select("file", "start"), "file"), run, schema)
