"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_bytes, filter_rows, map_arrow

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Odd multipliers of the rolling hashes, over bytes and over words.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


@dataclass(frozen=True)
class RepetitionRules:
    """Largest shares of a text's word characters that may lie in repeats, and the base limits.

    ``ngram_limits`` gives for n-grams of so many words the most that their second and
    later occurrences may cover; ``line_limit`` the same for repeated lines.
    ``max_symbols_per_word`` limits markup and table signs.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_words: float = 0.30
    ngram_limits: dict[int, float] = field(default_factory=lambda: {5: 0.30, 7: 0.26, 10: 0.22})
    line_limit: float = 0.30
    max_symbols_per_word: float = 0.30


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of the slices ``values[start:end]``, wherever they stand."""
    up, down = _powers(base, 1 << max(12, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which have occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, many = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    many[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many, again


def _covered(windows: np.ndarray, span: int, n_words: int) -> np.ndarray:
    """Which words lie in the marked windows of ``span`` words."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[: len(windows)] += windows
    edges[span : span + len(windows)] -= windows
    return np.cumsum(edges[:-1]) > 0


def measure(text: bytes, rules: RepetitionRules) -> dict[str, int | float | bool]:
    """Counts, repetition shares and verdict of one text (UTF-8)."""
    raw = np.frombuffer(text, np.uint8)
    solid = np.concatenate([[False], ~WHITE_SPACE[raw], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    n_words = len(starts)
    chars = np.concatenate([[0], np.cumsum(~WHITE_SPACE[raw] & ((raw & 0xC0) != 0x80))])
    word_chars, sizes = int(chars[-1]), chars[ends] - chars[starts]
    words = mix(rolling_hashes(BYTE_VALUES[raw], starts, ends, BYTE_BASE))

    n_repeat_words, shares = 0, {}
    for span in sorted({rules.repeat_window, *rules.ngram_limits}):
        n_repeats = 0.0
        if n_words >= span:
            at = np.arange(n_words - span + 1)
            many, again = _repeats(rolling_hashes(words, at, at + span, WORD_BASE))
            if span == rules.repeat_window and many.any():
                n_repeat_words = int(_covered(many, span, n_words).sum())
            if span in rules.ngram_limits and again.any():
                n_repeats = float(sizes[_covered(again, span, n_words)].sum())
        shares[span] = n_repeats / max(1, word_chars)

    seen, n_dup_lines, dup_line_bytes = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_bytes += len(line)
        elif line.strip():
            seen.add(line)
    n_symbols = int(SYMBOL[raw].sum())
    base_failed = n_words < rules.min_words or n_repeat_words > rules.max_repeat_words * n_words
    passed = (
        all(shares[n] <= limit for n, limit in rules.ngram_limits.items())
        and dup_line_bytes <= rules.line_limit * len(text)
        and n_symbols <= rules.max_symbols_per_word * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "repeated_ngram_share": max(shares[n] for n in rules.ngram_limits) if rules.ngram_limits else 0.0,
        "repeated_line_share": dup_line_bytes / max(1, len(text)),
        "base_failed": base_failed,
        "kept": passed and not base_failed,
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_ngram_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def measure_repetition(docs: DataFrame, rules: RepetitionRules | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality measures and verdict of every text: doc_id and the columns of ``MEASURES``.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` counts
    the words inside 8-word windows that occur twice or more in the text, the first
    occurrence included; ``repeated_ngram_share`` is the largest share of word characters
    that second and later occurrences of an n-gram cover.  A text is kept if it passes the
    base limits and every limit of ``rules``.  NULL and empty texts have no words and are
    not kept.  One row per row of ``docs``.
    """
    rules = rules or RepetitionRules()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text, rules) for text in as_bytes(batch.column(1))]
            if rows:
                columns = {name: pa.array([row[name] for row in rows]) for name in rows[0]}
                yield pa.record_batch({"doc_id": batch.column(0), **columns})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, run, f"doc_id long, {MEASURES}")


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all columns as they are."""
    rules = rules or RepetitionRules()

    def test() -> Callable[[bytes], bool]:
        return lambda text: bool(measure(text, rules)["kept"])

    return filter_rows(docs, text_col, test)
