"""Tokens of each document, counted in flat token files that have no index.

A flat file is nothing but ids, each document's followed by an end-of-document id.  The
files are cut into blocks at any place.  Each block is searched for end ids at once, and a
running maximum over the blocks of a file tells where the document that a block starts in
began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut, deal, map_arrow
from tidemark.llm.storage import locate, new_file
from tidemark.llm.tokenizing import word_encoder

BLOCK_IDS = 1 << 20
#: Files hold unsigned 16-bit ids, which vocabularies of up to 65,536 ids fit.
ID_TYPE = np.dtype("<u2")


def write_flat_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text to flat files, each text's followed by ``end_id``.

    Strings of special tokens inside texts count as ordinary text, so ``end_id`` stands
    nowhere else.  Returns which documents a file holds, in their order: file, first (the
    place of the row's first document in the file) and doc_ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, first = word_encoder(tokenizer, True), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                address = new_file(folder, "flat")
                system, path = locate(address)
                out = system.open_output_stream(path)
            ids, ends = encoder.encode(batch.column(1))
            if len(encoder.ends_word) > np.iinfo(ID_TYPE).max + 1:
                raise ValueError("the vocabulary has more ids than the files can hold")
            out.write(np.insert(ids, ends, end_id).astype(ID_TYPE).tobytes())
            yield pa.record_batch({"file": [address], "first": pa.array([first], pa.int64()), "doc_ids": pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64()))})
            first += batch.num_rows
        if out is not None:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return cut(map_arrow(rows, run, "file string, first long, doc_ids array<long>"))


def scan_separators(files: DataFrame, end_id: int) -> DataFrame:
    """Length of each document in flat files: file, place (of the document in it) and n_tokens.

    ``files`` has a column ``file``.  The end id is not counted.  Ids after the last end
    id of a file belong to no document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                system, path = locate(address)
                n = system.get_file_info(path).size // ID_TYPE.itemsize
                starts = pa.array(range(0, n, BLOCK_IDS), pa.int64())
                yield pa.record_batch({"file": pa.array([address] * len(starts), pa.string()), "start": starts})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, path = locate(address)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(BLOCK_IDS * ID_TYPE.itemsize, start * ID_TYPE.itemsize), ID_TYPE)
                ends = pa.array([np.flatnonzero(ids == end_id) + start], pa.list_(pa.int64()))
                yield pa.record_batch({"file": [address], "start": pa.array([start], pa.int64()), "ends": ends})

    starts = deal(map_arrow(files.select("file").distinct(), blocks, "file string, start long"), "file", "start")
    found = cut(map_arrow(starts, search, "file string, start long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("place"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
    )
    lengths = F.zip_with("ends", F.concat(F.array("last"), "ends"), lambda end, previous: end - previous - 1)
    each = stitched.select("file", "place", F.posexplode(F.slice(lengths, F.lit(1), F.size("ends"))).alias("k", "n_tokens"))
    return each.select("file", (F.col("place") + F.col("k")).alias("place"), "n_tokens")


def count_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document (doc_id, n_tokens), found in flat files written to ``folder``.

    One row per row of ``docs``; a NULL or empty text has none.
    """
    written = write_flat_files(docs, folder, tokenizer, end_id, id_col, text_col)
    names = written.select("file", "first", F.posexplode("doc_ids").alias("k", "doc_id"))
    names = names.select("file", (F.col("first") + F.col("k")).alias("place"), "doc_id")
    return names.join(scan_separators(written, end_id), ["file", "place"]).select("doc_id", "n_tokens")
