"""Toxicity scores on held-out labels, and the index against plain cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.helpers import ODD_TEXTS, table
from tidemark.llm import queries, toxicity


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_labels(spark, data_dir, size):
    scored = queries.toxic_documents(spark, f"{data_dir}/{size}")
    labels = spark.read.parquet(f"{data_dir}/{size}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted for r in toxic) >= (0.75 if size == "sf0.01" else 0.9) * len(toxic)
    assert sum(r.predicted for r in clean) <= max(1, 0.02 * len(clean))


def test_nearest_examples_are_exact():
    dice = np.random.default_rng(5)

    def vector() -> dict[int, float]:
        terms = dice.choice(40, dice.integers(1, 8), replace=False).tolist()
        weights = dice.random(len(terms)) + 0.1
        return dict(zip(terms, (weights / np.linalg.norm(weights)).tolist(), strict=True))

    examples = [vector() for _ in range(1000)] + [{}]
    index = toxicity.BlockMaxIndex(examples, 40)
    for _ in range(50):
        query = vector()
        plain = sorted((sum(w * e.get(t, 0) for t, w in query.items()) for e in examples), reverse=True)[:15]
        assert np.allclose(index.nearest(query, 15)[1], [s for s in plain if s > 0])
    assert len(index.nearest({}, 15)[0]) == 0


def test_odd_texts_and_missing_labels(spark):
    docs = table(spark, ODD_TEXTS)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, none)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(r.score == 0 and not r.evidence for r in scores)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit(docs.limit(0), none)).count() == 0
