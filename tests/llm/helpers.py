"""Small document tables with odd rows, invented for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def table(spark: SparkSession, texts: list, sources: list | None = None, ids: list | None = None) -> DataFrame:
    """A documents table; ``n_words`` is an extra column whose name operators use themselves."""
    rows = [
        (ids[i] if ids else i, text, None if i % 7 == 3 else "en", sources[i] if sources else f"s{i % 3}", len(text or ""), "extra")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Random words, the same for the same seed."""
    dice = random.Random(seed)
    return " ".join(f"w{dice.randrange(vocabulary):x}" + ("\n" if dice.random() < 0.05 else "") for _ in range(n_words))


ODD_TEXTS = [None, "", " ", "\n", "\n\n \t\n", "a", "é", "\x0b\x1c\x85\xa0 x", "a" * 100_000, "word " * 30_000, "ß Σ İ <|endoftext|> 𝄞"]
