"""Phrases against plain counts of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.helpers import ODD_TEXTS, table
from tidemark.llm import phrases


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    runs, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                runs[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in runs.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i : i + n] for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1) if candidates[p] >= candidates[p[i : i + n]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


def texts(n: int) -> list[str]:
    dice = random.Random(6)
    fixed = ["New York City", "as a matter of fact", "é ß", "a b a b a b", "in\tthe"]
    word = lambda: dice.choice(fixed) if dice.random() < 0.2 else f"w{int(dice.paretovariate(0.7)) % 60}"
    return ["".join(word() + dice.choice([" "] * 9 + [", ", ".\n"]) for _ in range(dice.randrange(80))) for _ in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, data_dir, monkeypatch, small):
    if small:
        monkeypatch.setattr(phrases, "BLOCK_WORDS", 500)
        monkeypatch.setattr(phrases, "SLICE_ENTRIES", 900)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("lang", "text").unionByName(table(spark, [*ODD_TEXTS, *texts(600)]).select("lang", "text"))
    docs = docs.withColumn("words", docs.text)
    rows = [(r.lang, r.text) for r in docs.collect()]
    expected = plain_phrases(rows, 12, 150)
    assert len(expected) > 150
    assert sorted(map(tuple, phrases.find_phrases(docs, 12, 150).collect())) == expected


@pytest.mark.parametrize("bits", [3, 12, 13, 21, 31, 40, 64])
def test_runs_are_read_back_from_their_keys(bits):
    dice = np.random.default_rng(bits)
    for length in range(1, 6):
        ids = dice.integers(0, 1 << 63, (length, 200)).astype(np.uint64) >> np.uint64(64 - bits)
        limbs = phrases.pack(list(ids), bits)
        assert (phrases.unpack(limbs, length, bits) == ids.T).all()
        ordered, counts, _ = phrases._merge(limbs, np.ones(200, np.int64))
        assert counts.sum() == 200 and phrases._among(limbs, ordered).all()
        assert phrases._among(limbs, ordered[:, ::2]).sum() == counts[::2].sum()


def test_no_texts(spark):
    docs = table(spark, [None, "", "once only"])
    assert phrases.find_phrases(docs).count() == phrases.find_phrases(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    words = spark.createDataFrame([(1, "en", "x", 10**15, 10**17), (2, "en", "y", 3 * 10**15, 10**17)], "id long, lang string, word string, f long, n long")
    runs = spark.createDataFrame([([1], 10**15), ([2], 3 * 10**15), ([1, 2], 10**15 - 7)], "ids array<long>, f long")
    monkeypatch.setattr(phrases, "count_runs", lambda docs, least: (words, runs))
    assert phrases.find_phrases(None).first().score == 1000 * (10**15 - 7) * 10**17 // (3 * 10**30)
