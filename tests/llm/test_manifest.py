"""The manifest against one built in memory from its definition."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import groupby

import pytest

from tests.llm.helpers import ODD_TEXTS, table
from tidemark.llm import manifest, queries


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list, list]]]]:
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, place in zip(paths, at, strict=True):
            path.append((runs[place // 16][: place % 16], runs[place // 16][place % 16 + 1 :]))
        nodes, at = [h(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], paths


def plain_check(docs: list[tuple]) -> dict:
    def leaf(row, text):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)))

    lower = lambda text: text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    order = lambda row: (row[1] is not None, (row[1] or "").encode(), row[0])
    sources = [list(rows) for _, rows in groupby(sorted(docs, key=order), key=lambda row: row[1])]
    trees = [plain_tree([leaf(row, row[4]) for row in rows]) for rows in sources]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    result = {}
    for rows, (subroot, paths), top in zip(sources, trees, tops, strict=True):
        for row, path in zip(rows, paths, strict=True):
            folded = leaf(row, lower(row[4])) if zlib.crc32(str(row[0]).encode()) % 5 == 0 else leaf(row, row[4])
            for before, after in path + top:
                folded = h(*before, folded, *after)
            proof = h(*(digest for before, after in path + top for digest in before + after))
            result[row[0]] = (leaf(row, row[4]), subroot, root, proof, folded, folded == root)
    return result


@pytest.mark.parametrize("height", [1, 2, 3])
def test_equals_one_built_in_memory(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK", 16**height)
    texts = [*ODD_TEXTS, *(f"Row {i} é" for i in range(700))]
    sources = [None, "", *("large" if i % 3 else f"s{i % 41:x}" for i in range(len(texts) - 2))]
    docs = table(spark, texts, sources)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = plain_check([(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.collect()])
    found = queries.verified_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) and {r[0]: tuple(r[1:]) for r in found} == expected
    assert {r.verified for r in found} == {True, False}


def test_no_rows_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, None, "a", None), ("s", 1, "b", "b"), ("s", 1, "b", "c"), ("s", None, "d", None)], "grp string, id long, leaf string, copy string")
    assert manifest.verify_copies(rows.limit(0)).count() == 0
    found = manifest.verify_copies(rows).collect()
    assert sorted((r.id is not None, r.leaf, r.verified) for r in found) == [(False, "a", True), (False, "d", True), (True, "b", False), (True, "b", True)]
    alone = manifest.verify_copies(rows.limit(1)).first()
    assert alone.root == alone.subroot == alone.leaf and alone.proof_sha256 == h("")
