"""Benchmark decontamination: test questions and answers that occur in the corpus.

The windows of all benchmark items go into one Aho-Corasick automaton over normalised
text.  Each document is normalised, scanned once, and the hits are mapped back to its own
words and characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_bytes, cut, filter_rows, map_arrow

#: Letters A-Z become small, other ASCII characters except a-z and 0-9 become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WINDOW_WORDS = 10
#: Benchmark text that one automaton takes, which needs up to 100 bytes for each of it; a larger benchmark is scanned for in several passes.
MAX_AUTOMATON_BYTES = 4 << 20


Items = tuple[tuple[str, bytes], ...]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Scanner:
    """An automaton over the windows of some items, as sequences of word numbers."""

    def __init__(self, items: Items, window: int = WINDOW_WORDS) -> None:
        import ahocorasick

        self.items, self.numbers = items, {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, numbers in owners.items():
            self.automaton.add_word(key, (len(key), numbers))
        if owners:
            self.automaton.make_automaton()
            # Where words of the items follow one another, at least as many as in the shortest window.
            self.familiar = re.compile(rb"\x01{%d,}" % min(map(len, owners)))

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged ranges of hit words (end exclusive) and ids of the items found."""
        words = words_of(text)
        spans: list[tuple[int, int]] = []
        if not words or not self.numbers:
            return len(words), spans, set()
        found: set[int] = set()
        hits = []
        for run in self.familiar.finditer(bytes(map(self.numbers.__contains__, words))):
            start, end = run.span()
            for last, (n_words, numbers) in self.automaton.iter(tuple([self.numbers[word] for word in words[start:end]])):
                hits.append((start + last + 1 - n_words, start + last + 1))
                found |= numbers
        for first, end in sorted(hits):
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((first, end))
        return len(words), spans, {self.items[n][0] for n in found}


@lru_cache(maxsize=1)
def scanner(items: Items, window: int = WINDOW_WORDS) -> Scanner:
    """The scanner for ``items``, which a worker keeps for its next tasks."""
    return Scanner(items, window)


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size."""
    items = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // MAX_AUTOMATON_BYTES) or 1
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number)
        yield tuple((row.item_id, bytes(row.text)) for row in block.collect())


def find_benchmark(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Benchmark windows in every document: doc_id, n_words, spans and items.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.  A
    window is ``window`` consecutive words of an item, or all of a shorter item's words.
    ``spans`` has the hit parts of the text: first word, word after the last, and the
    character range in the original text; ``items`` the ids of items with windows found,
    in order.  NULL and empty texts have no words.  Items without an id, text or words are
    never found.  One row per row of ``docs``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")})
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col)):
        found = map_arrow(cut(found) if number else found, _add_hits(block, window), found.schema)
    return found.drop("text")


SPANS = "array<struct<first:long,last:long,start:long,end:long>>"


def locate(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges with the character ranges that they take in the original text."""
    if not spans:
        return []
    at = [m.span() for m in WORD.finditer(text)]
    chars = lambda end: len(text[:end].decode("utf-8", "replace"))
    return [{"first": a, "last": b, "start": chars(at[a][0]), "end": chars(at[b - 1][1])} for a, b in spans]


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if merged and span["first"] <= merged[-1]["last"]:
            merged[-1] |= {side: max(merged[-1][side], span[side]) for side in ("last", "end")}
        else:
            merged.append(dict(span))
    return merged


def _add_hits(block: Items, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scans texts for one block of items and adds what it finds to the columns spans and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(block, window).scan
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old, names in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True):
                n_words, new, found = scan(text)
                counts.append(n_words)
                spans.append(_merged(locate(text, new) + (old or [])))
                items.append(sorted(found.union(names or [])))
            types = batch.schema
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(spans, types.field("spans").type), pa.array(items, types.field("items").type)],
                ["doc_id", "text", "n_words", "spans", "items"],
            )

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all columns as they are.

    NULL and empty texts are kept.
    """
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col)):

        def clean(block: Items = block) -> Callable[[bytes], bool]:
            scan = scanner(block).scan
            return lambda text: not scan(text)[1]

        docs = filter_rows(cut(docs) if number else docs, text_col, clean)
    return docs
