"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.helpers import ODD_TEXTS, prose, table
from tidemark.llm import near_duplicates
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import Similarity


def plain_groups(rows: list, n_words: int, percent: int) -> Counter:
    sets, parent = [], {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        span = min(n_words, len(words))
        sets.append({" ".join(words[i : i + span]) for i in range(len(words) - span + 1)} if words else set())
        parent[doc_id] = doc_id

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        shared = Counter(j for x in s for j in holders[x] if j < i)
        for j, common in shared.items():
            if None not in (rows[i][0], rows[j][0]) and 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(rows[i][0]), top(rows[j][0])))
                parent[b] = a
    return Counter((doc_id, len(s), None if doc_id is None else top(doc_id)) for (doc_id, _), s in zip(rows, sets, strict=True))


def changed(text: str, dice: random.Random) -> str:
    """Some words replaced and the end cut off."""
    words = text.split()
    share = dice.choice([0.0, 0.01, 0.03, 0.06])
    return " ".join(f"x{dice.random()}" if dice.random() < share else w for w in words[: int(len(words) * dice.choice([1, 1, 0.9, 0.8]))])


@pytest.mark.parametrize("like", [Similarity(3, 85), Similarity()])
def test_groups_equal_those_of_all_pairs(spark, data_dir, like, monkeypatch):
    dice = random.Random(2)
    texts = [*ODD_TEXTS, *(changed(prose(k % 9, 60 + 40 * (k % 9)), dice) for k in range(500))]
    made = table(spark, texts, ids=[None, *range(-len(texts), -2), -5]).drop("n_words")
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").unionByName(made)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = plain_groups(rows, like.words, like.percent)
    result = near_duplicates.find_near_duplicates(docs, like).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in result) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)
    if like.words == 3:
        monkeypatch.setattr(near_duplicates, "TILE", 20)
        tiled = near_duplicates.find_near_duplicates(docs, like).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in tiled) == expected


def test_no_task_holds_a_large_group(spark, monkeypatch):
    family = prose(3, 200).split()
    texts = [" ".join([*family[:k], f"own{k}", *family[k + 1 :]]) for k in range(200)] * 2
    texts = [f"{text} end{i}" for i, text in enumerate(texts)]
    within, sizes = near_duplicates._links_within, []

    def watched(groups, compare):
        sizes.append([r["count"] for r in groups.groupBy(groups.columns[0]).count().collect()])
        return within(groups, compare)

    monkeypatch.setattr(near_duplicates, "TILE", 40)
    monkeypatch.setattr(near_duplicates, "_links_within", watched)
    result = near_duplicates.find_near_duplicates(table(spark, texts)).collect()
    assert {r.component_id for r in result} == {0} and len(result) == len(texts)
    assert max(map(max, filter(None, sizes))) < 3 * 40
    # Hardly any text is compared in more than one tile.
    assert sum(map(sum, sizes[2:])) < 2 * len(texts)


def test_components(spark):
    dice = random.Random(4)
    links = [(k, k + 1) for k in range(0, 60)] + [(dice.randrange(100, 400), dice.randrange(100, 400)) for _ in range(150)] + [(500, 500)]
    parent = {i: i for link in links for i in link}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: top(i) for i in parent if top(i) != i}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_dropping_keeps_one_of_each_group(spark):
    docs = table(spark, [prose(1, 80), prose(1, 80), prose(2, 80), None, ""])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0
