"""The mix against a plain resharing of targets, and its sums."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, prose, table
from tidemark.llm import mixing


def reshared(sizes: dict) -> dict:
    """Targets by handing out what is over until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_sources_meet_their_targets(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    texts = [*ODD_TEXTS, *ODD_TEXTS, *(prose(k, 40 + k) for k in range(60))]
    odd = table(spark, texts, [("", None, "big", "é", "tiny")[i * i % 5] for i in range(len(texts))], ids=[-(i // 2) for i in range(len(texts))])
    docs = stored.unionByName(odd.drop("n_words"))
    result = mixing.draw_documents(docs).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    source = [(r.doc_id, r.source, count(r.text)) for r in docs.collect()]
    assert Counter((r.doc_id, r.source, r.size) for r in result) == Counter(source)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, name, size in source:
        sizes[name] += size
    targets = reshared(sizes)
    for r in result:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
        assert r.taken <= 2 * r.size and r.taken == sum(p.n for p in r.parts)
        taken[r.source] += r.taken
    assert all(abs(taken[name] - targets[name]) <= 1 for name in sizes)
    assert Counter(map(str, mixing.draw_documents(docs.repartition(5)).collect())) == Counter(map(str, result))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = table(spark, [None, "", *(prose(k, 1 + 37 * k) for k in range(50))])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    drawn = {r.doc_id: r.taken for r in mixing.draw_documents(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert set(r.text.split()) <= set(texts[r.doc_id].split())
    assert words == +Counter(drawn)


def test_mixed_rows_lie_in_the_order_of_their_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 20)
    docs = table(spark, [prose(k, 700) for k in range(60)])
    first = {(r.doc_id, part.pass_no): [] for r in mixing.draw_documents(docs).collect() for part in r.parts}
    for r in mixing.draw_documents(docs).collect():
        for part in r.parts:
            first[r.doc_id, part.pass_no].append((part.shard, part.position))
    places = {(shard, position) for parts in first.values() for shard, position in parts}
    assert len({shard for shard, _ in places}) > 4
    expected = Counter(min(parts)[0] for parts in first.values())
    rows = mixing.mix_documents(docs).select("doc_id", F.spark_partition_id().alias("file")).collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file].append(r.doc_id)
    assert len(rows) == expected.total()
    shards = defaultdict(list)
    for (doc_id, _), parts in first.items():
        shards[min(parts)[0]].append((min(parts), doc_id))
    runs = [[doc_id for _, doc_id in sorted(shard)] for shard in shards.values()]
    assert all(any(files[at : at + len(run)] == run for files in by_file.values() for at in range(len(files))) for run in runs)


def test_permutations_are_one_to_one_and_undone(spark):
    for size in (1, 2, 7, 1000):
        numbers = spark.range(size).select(F.col("id"), F.col("id").alias("x"), F.lit(size).cast("long").alias("size"))
        there = mixing.permute(numbers, "x", "size", F.lit("k"))
        assert sorted(r.x for r in there.collect()) == list(range(size))
        assert all(r.x == r.id for r in mixing.permute(there, "x", "size", F.lit("k"), back=True).collect())


def test_slots_are_dealt_to_shards_by_weight(spark):
    sources = spark.createDataFrame([("a", 3_000_000, 4_000_000.0), ("b", 2_000_000, 1_000_000.0)], "source string, source_size long, target double")
    shards = defaultdict(Counter)
    for r in mixing.draw_slots(sources).groupBy("shard", "source").count().collect():
        shards[r.shard][r.source] = r["count"]
    assert len(shards) == 3
    assert all(abs(c["b"] - c.total() / 5) < 5 * (c.total() * 0.16) ** 0.5 for c in shards.values())


def test_no_documents(spark):
    none = table(spark, ["x"]).limit(0)
    assert mixing.draw_documents(none).count() == mixing.mix_documents(none).count() == 0
    assert mixing.draw_documents(table(spark, [None, ""])).count() == 2
