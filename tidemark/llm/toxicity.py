"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over word beginnings that tell toxic from other examples.  A
block-max inverted index finds the exact nearest examples by cosine: examples lie in
blocks, and a block whose best possible similarity is below the nearest ones found so far
is skipped.  The neighbours vote by similarity, and votes on examples that were left out of
the index turn a vote into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_text, cut, map_arrow

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings; a shorter word counts with a mark at its end.
BEGINNINGS = (4, 5, 6, 8)
#: A beginning is frequent in a text if one word in so many, and more than one, has it.
FREQUENT = 400
#: Labelled examples of each class that the model learns from, at most.
MAX_EXAMPLES = 2500
#: Terms that the model uses, at most, and the least chi-square of a term with the label.
MAX_TERMS, LEAST_CHI_SQUARE = 4096, 20.0
NEIGHBOURS = 15
#: Examples in a block of the index, and how many blocks a search looks at before it skips any.
BLOCK, FIRST_BLOCKS = 64, 8


def word_beginnings(text: str, heads: set[str] | None = None) -> dict[str, int]:
    """How many words have each beginning; frequent ones are there once more, with a plus sign.

    With ``heads``, only beginnings that start with one of these shortest beginnings."""
    words = LETTERS.findall(text.lower())
    found: dict[str, int] = {}
    for word, n in Counter(words).items():
        marked = word + "$"
        if heads is not None and marked[: BEGINNINGS[0]] not in heads:
            continue
        for term in {marked[:size] for size in BEGINNINGS}:
            found[term] = found.get(term, 0) + n
    least = max(2, len(words) / FREQUENT)
    return found | {f"{term}+": n for term, n in found.items() if n >= least}


class BlockMaxIndex:
    """Examples' unit vectors in blocks, inverted: each block lists, by term, its examples' weights.

    Terms that mark toxic texts are common among the examples, so a list has a place for every
    example of its block rather than pairs of example and weight.
    """

    def __init__(self, vectors: list[dict[int, float]], n_terms: int) -> None:
        self.n, self.n_blocks = len(vectors), -(-len(vectors) // BLOCK)
        self.postings = np.zeros((self.n_blocks, n_terms, BLOCK), np.float32)
        for example, vector in enumerate(vectors):
            self.postings[example // BLOCK, list(vector), example % BLOCK] = list(vector.values())
        self.block_max = np.ascontiguousarray(self.postings.max(axis=2, initial=0).T)

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, of those that share a term."""
        if not vector or not self.n:
            return np.zeros(0, np.int64), np.zeros(0)
        terms, weights = np.array(list(vector)), np.array(list(vector.values()), np.float32)
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")
        # The most promising blocks set the similarity that any other block must be able to reach.
        n_first = FIRST_BLOCKS + k // BLOCK
        scores = np.zeros((self.n_blocks, BLOCK), np.float32)
        scores[order[:n_first]] = self._cosines(order[:n_first], terms, weights)
        least = np.sort(scores[order[:n_first]], axis=None)[-k:][0]
        rest = order[n_first:]
        rest = rest[(bounds[rest] > 0) & (bounds[rest] >= least - 1e-5)]
        scores[rest] = self._cosines(rest, terms, weights)
        flat = scores.ravel()
        able = np.flatnonzero(flat >= max(least, np.finfo(np.float32).tiny))
        best = able[np.lexsort((able, -flat[able]))[:k]]
        return best, flat[best].astype(float)

    def _cosines(self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Similarity of every example in ``blocks``."""
        return weights @ self.postings[blocks[:, None], terms]


@dataclass
class NeighbourModel:
    """Terms, the index over the examples and the calibration of votes."""

    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    labels: np.ndarray
    ids: list[int]
    rates: np.ndarray
    no_evidence: float

    def __post_init__(self) -> None:
        self.heads = {term.rstrip("+")[: BEGINNINGS[0]] for term in self.terms}

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        weights = {self.terms[t]: (1 + np.log(n)) * self.idf[self.terms[t]] for t, n in counts.items() if t in self.terms}
        norm = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / norm for t, w in weights.items()}

    def score(self, text: str) -> tuple[float, list[tuple[int, float, int]]]:
        """Probability that the text is toxic, and the nearest examples (id, similarity, label)."""
        near, similar = self.index.nearest(self.vector(word_beginnings(text, self.heads)), NEIGHBOURS)
        if not len(near):
            return self.no_evidence, []
        share = float(similar @ self.labels[near] / similar.sum())
        score = float(np.interp(share, np.linspace(0, 1, len(self.rates)), self.rates))
        return score, [(self.ids[e], float(s), int(self.labels[e])) for e, s in zip(near[:3].tolist(), similar[:3], strict=True)]


def _calibrated(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of toxic examples for votes of 0, 0.25, ... 1, never falling."""
    near = np.maximum(0, 1 - np.abs(votes[:, None] - np.linspace(0, 1, 5)) * 4) * weights[:, None]
    toxic, every = near.T @ labels, near.sum(axis=0)
    spread = np.linspace(0, 1, 5)  # where there are no examples, the vote itself
    groups = [[t + s, n + 1.0, 1] for t, n, s in zip(toxic, every, spread, strict=True)]
    merged: list[list[float]] = []
    for group in groups:
        merged.append(group)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), t / m) for t, m, n in merged])


def fit(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Learn from the documents in ``labels`` (doc_id, toxic).

    Takes up to ``MAX_EXAMPLES`` of each class, chosen by a hash of the id.  Rows without
    id or label are left out; of several labels for one id the highest counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = cut(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES) for label in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # at most 2 * MAX_EXAMPLES ids

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [list(word_beginnings(text).items()) for text in as_text(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "counts": pa.array(counts, pa.map_(pa.string(), pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    examples = cut(map_arrow(texts, count_terms, "doc_id long, toxic int, counts map<string,long>"))
    n = dict.fromkeys((0, 1), 0) | {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    with_term = examples.select("toxic", F.explode(F.map_keys("counts")).alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    total, (clean, toxic) = n[0] + n[1], (n[0], n[1])
    a, b = F.col("a"), F.col("b")
    chi_square = total * F.pow(a * clean - b * toxic, F.lit(2)) / ((a + b) * (total - a - b) * float(toxic) * clean)
    useful = with_term.where((a + b < total) & (a * clean > b * toxic)).withColumn("chi", chi_square).where(F.col("chi") >= LEAST_CHI_SQUARE)
    chosen_terms = useful.orderBy(F.desc("chi"), "term").limit(MAX_TERMS).collect() if toxic and clean else []
    terms = {r.term: i for i, r in enumerate(chosen_terms)}
    idf = np.array([np.log(1 + total / (r.a + r.b)) for r in chosen_terms])
    rows = _only_terms(examples, terms).orderBy("doc_id").collect()

    model = NeighbourModel(terms, idf, BlockMaxIndex([], 0), np.zeros(0), [], np.linspace(0, 1, 5), 0.0)
    # Examples with like terms share blocks, so that more blocks can be skipped.
    vectors = [model.vector(dict(r.counts)) for r in rows]
    order = sorted(range(len(rows)), key=lambda i: (min(vectors[i], default=-1), i))
    rows, vectors = [rows[i] for i in order], [vectors[i] for i in order]
    truth = np.array([r.toxic for r in rows], float)
    weight = np.array([sizes[r.toxic] / max(1, n[r.toxic]) for r in rows])

    half = np.array([zlib.crc32(str(r.doc_id).encode()) // 3 % 2 == 0 for r in rows], bool)
    votes = np.full(len(rows), -1.0)
    for inside in (half, ~half):
        inner = np.flatnonzero(inside)
        index = BlockMaxIndex([vectors[i] for i in inner], len(terms))
        for i in np.flatnonzero(~inside):
            near, similar = index.nearest(vectors[i], NEIGHBOURS)
            if len(near):
                votes[i] = similar @ truth[inner[near]] / similar.sum()
    seen = votes >= 0
    model.rates = _calibrated(votes[seen], truth[seen], weight[seen])
    model.no_evidence = float((truth[~seen] @ weight[~seen]) / (weight[~seen].sum() + 1))
    model.index, model.labels, model.ids = BlockMaxIndex(vectors, len(terms)), truth, [r.doc_id for r in rows]
    return model


def _only_terms(examples: DataFrame, terms: dict[str, int]) -> DataFrame:
    """The examples with the chosen terms' counts alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [[(t, n) for t, n in row if t in terms] for row in batch.column("counts").to_pylist()]
            yield batch.set_column(2, "counts", pa.array(counts, pa.map_(pa.string(), pa.int64())))

    return map_arrow(examples, run, examples.schema)


def score_toxicity(docs: DataFrame, model: NeighbourModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every text: doc_id, score (0 to 1) and evidence, the nearest examples.

    A text without any of the model's terms, empty and NULL ones too, gets the share of
    toxic texts among such examples and has no evidence.  One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_EXAMPLES and MAX_TERMS
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [shared.value.score(text) for text in as_text(batch.column(1))]
            evidence = [[dict(zip(("doc_id", "similarity", "toxic"), e, strict=True)) for e in found] for _, found in scored]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([s for s, _ in scored], pa.float64()), "evidence": pa.array(evidence, near)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, run, "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
