"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.helpers import ODD_TEXTS, prose, table
from tidemark.llm import similar_prints


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each id's links lead to."""
    found, left = {}, set(prints)
    while left:
        first = min(left)
        queue, left = [first], left - {first}
        while queue:
            i = queue.pop()
            found[i] = first
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= 3}
            queue, left = queue + list(near), left - near
    return found


@pytest.mark.parametrize("crowd", [similar_prints.CROWD, 12])
def test_groups_equal_those_of_all_pairs(spark, data_dir, monkeypatch, crowd):
    monkeypatch.setattr(similar_prints, "CROWD", crowd)
    dice = random.Random(5)
    base = [prose(k, 200).split() for k in range(6)]
    near = [" ".join(f"x{dice.random()}" if dice.random() < 0.02 else word for word in base[dice.randrange(6)]) for _ in range(250)]
    texts = [*ODD_TEXTS, "Two Words", "two words", *near]
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").unionByName(table(spark, texts, ids=[-9 - i for i in range(len(texts))]).select("doc_id", "text"))
    rows = [tuple(r) for r in docs.collect()]
    result = similar_prints.find_similar(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in result) == Counter((i, f"{plain_print(text):016x}") for i, text in rows)
    assert {r.doc_id: r.component_id for r in result} == components({i: plain_print(text) for i, text in rows})


@pytest.mark.parametrize("crowd", [similar_prints.CROWD, 5])
def test_links_of_chosen_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(similar_prints, "CROWD", crowd)
    dice, prints = random.Random(8), []
    for centre in (0, (1 << 64) - 1, dice.getrandbits(64), dice.getrandbits(64)):
        for _ in range(60):
            flips = dice.sample(range(64), dice.randrange(7))
            prints.append(centre ^ sum(1 << bit for bit in flips))
    monkeypatch.setattr(similar_prints, "_fingerprints", lambda rows: rows.select("doc_id", rows.text.cast("long").alias("print")))
    signed = [str(p - (1 << 64) if p >> 63 else p) for p in prints]
    found = similar_prints.find_similar(table(spark, signed)).collect()
    assert {r.doc_id: r.component_id for r in found} == components(dict(enumerate(prints)))
    assert len(set(components(dict(enumerate(prints))).values())) > 4


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = table(spark, ["same words here", "same words here", None, "same words here", "not those"], ids=[None, 4, 7, 3, 4])
    found = Counter((r.doc_id, r.component_id) for r in similar_prints.find_similar(docs).collect())
    assert found == Counter([(None, None), (4, 3), (7, 7), (3, 3), (4, 4)])
    assert similar_prints.find_similar(docs.limit(0)).count() == 0
