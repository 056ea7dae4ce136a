"""Phrases whose words belong together, from exact counts of all word runs.

Texts are written once as blocks of word numbers.  Runs of two to ``LONGEST`` words are then
counted length by length, and only where both runs one word shorter are frequent.  A block counts
its runs in a counting quotient filter:

* the word ids of a run are packed into 64-bit limbs, and an invertible permutation spreads them;
* the top bits, the quotient, choose the slice of the filter; the rest, the remainder, is stored
  in full and in order.  So nothing is lost or confused, and runs can be read back from a filter.

The slices of all blocks' filters with one quotient are merged in one task.  It also tells each
block which of its runs are frequent, so that no task ever needs a list of all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import as_bytes, cut, map_arrow
from tidemark.llm.storage import new_folder

LONGEST = 5
#: Words of a block, and entries of a slice over all blocks, about.
BLOCK_WORDS, SLICE_ENTRIES = 1 << 21, 1 << 21

#: A phrase does not go over these characters, which all become full stops.
_STOPS = b".,;:!?\n\v\f\r"
_TO_STOP = bytes.maketrans(_STOPS, b"." * len(_STOPS))
_FACTOR, _WRAP = 0x9E3779B97F4A7C15, 1 << 64
_INVERSE = pow(_FACTOR, -1, _WRAP)


def _mix(x: np.ndarray, factor: int = _FACTOR) -> np.ndarray:
    """An invertible scrambling of 64-bit values; with ``_INVERSE`` the way back."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _fold_rest(limbs: np.ndarray) -> np.ndarray:
    folded = np.zeros(limbs.shape[1], np.uint64)
    for limb in limbs[1:]:
        folded = _mix(folded ^ limb)
    return folded


def pack(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Runs of words as permuted limbs, one column each; ``words`` holds their first, second, ... ids."""
    per = 64 // bits
    limbs = np.zeros((-(-len(words) // per), len(words[0])), np.uint64)
    for number, ids in enumerate(words):
        limbs[number // per] |= ids << np.uint64(number % per * bits)
    limbs[0] = _mix(limbs[0] ^ _fold_rest(limbs))
    return limbs


def unpack(limbs: np.ndarray, n_words: int, bits: int) -> np.ndarray:
    """The word ids of packed runs, one row for each run."""
    limbs, per = limbs.copy(), 64 // bits
    limbs[0] = _mix(limbs[0], _INVERSE) ^ _fold_rest(limbs)
    ids = [limbs[k // per] >> np.uint64(k % per * bits) & np.uint64((1 << bits) - 1) for k in range(n_words)]
    return np.stack(ids, axis=1)


def _merge(limbs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different columns in order, their summed counts, and where each given column went."""
    order = np.lexsort(limbs[::-1])
    limbs = limbs[:, order]
    new = np.concatenate([[True], (limbs[:, 1:] != limbs[:, :-1]).any(axis=0)])[: len(order)]
    went = np.empty(len(order), np.int64)
    went[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return limbs[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts, went


def _among(limbs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which columns of ``limbs`` are among the ordered columns ``known``."""
    found, at = np.zeros(limbs.shape[1], bool), np.searchsorted(known[0], limbs[0])
    left = np.flatnonzero(at < known.shape[1])
    while len(left):
        there, wanted = known[:, at[left]], limbs[:, left]
        same = (there == wanted).all(axis=0)
        found[left[same]] = True
        # Different runs may share a first limb.
        left = left[(there[0] == wanted[0]) & ~same]
        at[left] += 1
        left = left[at[left] < known.shape[1]]
    return found


def _runs(ids: np.ndarray, length: int, bits: int, known: np.ndarray | None) -> np.ndarray:
    """Runs of ``length`` frequent words, packed; if ``known`` is given, only those whose shorter runs are in it."""
    full = np.lib.stride_tricks.sliding_window_view(ids > 0, length).all(axis=1) if len(ids) >= length else np.zeros(0, bool)
    if known is not None and len(full):
        shorter = np.lib.stride_tricks.sliding_window_view(ids > 0, length - 1).all(axis=1)
        places = np.flatnonzero(shorter)
        shorter[places] = _among(pack([ids[places + k] for k in range(length - 1)], bits), known)
        full &= shorter[:-1] & shorter[1:]
    places = np.flatnonzero(full)
    return pack([ids[places + k] for k in range(length)], bits)


def _stored(df: DataFrame) -> DataFrame:
    folder = new_folder(df.sparkSession, "phrases")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers: block, lang, n, the block's words and their counts, and tokens.

    ``n`` counts all words.  Word 0 is the stop between two pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[str, tuple[defaultdict[bytes, int], list[np.ndarray]]] = {}
        number = TaskContext.get().partitionId() << 32

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang, (words, parts) in open_blocks.items():
                tokens = np.concatenate(parts)
                counts = np.bincount(tokens, minlength=len(words))
                names = pa.array(list(words), pa.binary()).cast(pa.string())
                columns = [[number], [lang], [int(counts[1:].sum())], _as_lists(names, [len(names)]), _as_lists(pa.array(counts), [len(counts)]), [tokens.tobytes()]]
                yield pa.record_batch(columns, ["block", "lang", "n", "words", "counts", "tokens"])
                number += 1
            open_blocks.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                if lang not in open_blocks:
                    open_blocks[lang] = (defaultdict(count(1).__next__, {b".": 0}), [])
                words, parts = open_blocks[lang]
                found = text.lower().translate(_TO_STOP).replace(b".", b" . ").split()
                parts.append(np.array([words[word] for word in found] + [0], np.uint32))
                held += len(found)
            if held >= BLOCK_WORDS:
                yield from close()
                held = 0
        yield from close()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return _stored(map_arrow(rows, run, "block long, lang string, n long, words array<string>, counts array<long>, tokens binary"))


def _as_lists(values: pa.Array, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _named_words(blocks: DataFrame, slices: int, least: int) -> DataFrame:
    """Gives every frequent word an id: rows without a block have its name and count, those with one its places there.

    Each block deals its words out by their hash, and one task numbers the words of a slice.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, (block, lang) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                words, counts = batch.column(2)[number].values, batch.column(3)[number].values.to_numpy()
                hashes = np.array([crc32(word) for word in as_bytes(words)], np.int64) % slices
                order = 1 + np.argsort(hashes[1:], kind="stable")  # without the stop
                lengths = np.bincount(hashes[order], minlength=slices)
                used = np.flatnonzero(lengths)
                lists = [_as_lists(values, lengths[used]) for values in (words.take(pa.array(order)), pa.array(counts[order]), pa.array(order))]
                yield pa.record_batch([pa.array(used), [block] * len(used), [lang] * len(used), *lists], ["slice", "block", "lang", "words", "counts", "places"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows))
        numbered, last = 0, None
        for (number, lang), group in groupby(rows, key=lambda row: (row.column(0)[0].as_py(), row.column(2)[0].as_py())):
            group, numbered, last = list(group), numbered if number == last else 0, number
            lengths = [len(row.column(3)[0]) for row in group]
            words = pa.concat_arrays([row.column(3)[0].values for row in group]).dictionary_encode()
            which = words.indices.to_numpy()
            totals = np.zeros(len(words.dictionary), np.int64)
            np.add.at(totals, which, np.concatenate([row.column(4)[0].values.to_numpy() for row in group]))
            often = totals >= least
            ids = (np.cumsum(often) + numbered) * slices + number
            numbered += int(often.sum())
            yield row_of(None, lang, words.dictionary.filter(pa.array(often)), totals[often], ids[often])
            for row, end in zip(group, np.cumsum(lengths).tolist(), strict=True):
                here = which[end - len(row.column(3)[0]) : end]
                places = row.column(5)[0].values.to_numpy()
                if often[here].any():
                    yield row_of(row.column(1)[0].as_py(), None, None, places[often[here]], ids[here[often[here]]])

    def row_of(block: int | None, lang: str | None, words: pa.Array | None, values: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        names = pa.array([None], pa.list_(pa.string())) if words is None else _as_lists(words, [len(words)])
        columns = [pa.array([block], pa.int64()), pa.array([lang], pa.string()), names, *(_as_lists(pa.array(part, pa.int64()), [len(part)]) for part in (values, ids))]
        return pa.record_batch(columns, ["block", "lang", "words", "values", "ids"])

    dealt = map_arrow(blocks.select("block", "lang", "words", "counts"), deal, "slice long, block long, lang string, words array<string>, counts array<long>, places array<long>")
    dealt = dealt.repartition("slice").sortWithinPartitions("slice", "lang")
    return _stored(map_arrow(dealt, merge, "block long, lang string, words array<string>, values array<long>, ids array<long>"))


def _filters(blocks: DataFrame, length: int, bits: int, quotient_bits: int) -> DataFrame:
    """The slices of each block's filter: quotient, block, keys and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tokens, places, ids, known in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                names = np.zeros(max(places, default=0) + 1, np.uint64)
                names[places] = ids
                tokens = np.frombuffer(tokens, np.uint32)
                tokens = np.where(tokens < len(names), tokens, 0)
                if known is not None:
                    known = np.concatenate([_limbs(part, length - 1, bits) for part in known], axis=1)
                    known = known[:, np.lexsort(known[::-1])]
                limbs = _runs(names[tokens], length, bits, known)
                if not limbs.size:
                    continue
                limbs, counts, _ = _merge(limbs, np.ones(limbs.shape[1], np.int64))
                quotients = limbs[0] >> np.uint64(64 - quotient_bits) if quotient_bits else np.zeros(limbs.shape[1], np.uint64)
                starts = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1]])[: len(quotients)]).tolist()
                for start, end in zip(starts, [*starts[1:], len(quotients)], strict=True):
                    part = slice(start, end)
                    row = [[int(quotients[start])], [block], [limbs[:, part].tobytes()], [counts[part].astype(np.uint32).tobytes()]]
                    yield pa.record_batch(row, schema=schema)

    schema = pa.schema({"quotient": pa.int64(), "block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()})
    return map_arrow(blocks, run, "quotient long, block long, keys binary, counts binary")


def _limbs(keys: bytes, length: int, bits: int) -> np.ndarray:
    return np.frombuffer(keys, np.uint64).reshape(-(-length // (64 // bits)), -1)


def _frequent(filters: DataFrame, length: int, bits: int, least: int) -> DataFrame:
    """Merges the filters slice by slice: frequent runs with their counts, and (by block) those of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, numbers, keys, counts = zip(*group, strict=True)
            parts = [_limbs(part, length, bits) for part in keys]
            merged, totals, went = _merge(np.concatenate(parts, axis=1), np.concatenate([np.frombuffer(part, np.uint32) for part in counts]).astype(np.int64))
            often = totals >= least
            out = [(None, merged[:, often].tobytes(), totals[often].tobytes())] if often.any() else []
            start = 0
            for number, part in zip(numbers, parts, strict=True):
                here = often[went[start : start + part.shape[1]]]
                start += part.shape[1]
                if here.any():
                    out.append((number, part[:, here].tobytes(), None))
            for row in out:
                yield pa.record_batch([[value] for value in row], schema=schema)

    schema = pa.schema({"block": pa.int64(), "keys": pa.binary(), "totals": pa.binary()})
    return _stored(map_arrow(filters.repartition("quotient").sortWithinPartitions("quotient"), run, "block long, keys binary, totals binary"))


def _read_back(frequent: DataFrame, length: int, bits: int) -> DataFrame:
    """Frequent runs as arrays of word ids, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, totals in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = unpack(_limbs(keys, length, bits), length, bits).astype(np.int64)
                ids = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * length, ids.ravel())
                yield pa.record_batch([ids, np.frombuffer(totals, np.int64)], ["ids", "f"])

    return map_arrow(frequent.where("block IS NULL").select("keys", "totals"), run, "ids array<long>, f long")


def count_runs(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all runs of one to ``LONGEST`` words that occur ``least`` times or more in their language.

    Returns the words (id, lang, word, f and n, the words of the language) and the runs (ids, f),
    single words among them.  ``least`` must be at least 1.
    """
    blocks = _blocks(docs)
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    total, different = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    names = _named_words(blocks, different // SLICE_ENTRIES + 1, least)
    words = names.where("block IS NULL").select("lang", F.explode(F.arrays_zip("words", "values", "ids")).alias("of"))
    words = words.select(F.col("of.ids").alias("id"), "lang", F.col("of.words").alias("word"), F.col("of.values").alias("f"))
    bits = int(words.agg(F.max("id")).first()[0] or 1).bit_length()
    quotient_bits = (total // SLICE_ENTRIES).bit_length()

    named = names.where("block IS NOT NULL").groupBy("block").agg(F.flatten(F.collect_list("values")).alias("place"), F.flatten(F.collect_list("ids")).alias("id"))
    named = blocks.select("block", "tokens").join(named, "block")
    runs, known = words.select(F.array("id").alias("ids"), "f"), None
    for length in range(2, LONGEST + 1):
        to_count = named.withColumn("known", F.lit(None).cast("array<binary>")) if known is None else named.join(known, "block")
        frequent = _frequent(_filters(to_count, length, bits, quotient_bits), length, bits, least)
        known = frequent.where("block IS NOT NULL").groupBy("block").agg(F.collect_list("keys").alias("known"))
        runs = runs.unionByName(_read_back(frequent, length, bits))
    return words.join(sizes, "lang"), cut(runs)


def find_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Words are parted by spaces and tabs, A-Z lower-cased; phrases of 2 to ``LONGEST`` words do not
    go over punctuation or line breaks, and occur ``least`` times or more.  With a occurrences of
    a phrase, l and r of its two parts and n words in the language, the score is 1000 * a * n / (l * r),
    rounded down, for the cut where it is lowest (the first of equal ones).  A phrase that
    only occurs inside a longer one is left out.  NULL languages count as ``und``, NULL texts as
    empty; a language without such phrases, or an empty table, gives no rows.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    words, runs = count_runs(docs, least)
    phrases = runs.where(F.size("ids") > 1)
    parts = lambda k: F.struct(F.lit(k).alias("k"), F.slice("ids", 1, k).alias("head"), F.slice("ids", k + 1, LONGEST).alias("tail"))
    cuts = F.filter(F.array(*(parts(k) for k in range(1, LONGEST))), lambda part: part["k"] < F.size("ids"))
    of = lambda side, name: runs.select(F.col("ids").alias(side), F.col("f").alias(name))
    cuts = phrases.select("ids", F.col("f").alias("a"), F.explode(cuts).alias("cut")).select("ids", "a", "cut.*")
    cuts = cuts.join(of("head", "l"), "head").join(of("tail", "r"), "tail")
    first = words.select(F.col("id").alias("first"), "lang", "n")
    cuts = cuts.withColumn("first", F.col("ids")[0]).join(first, "first")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n"), wide("l") * wide("r"))
    scored = cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("ids") > 2).select(F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids))"))).alias("ids"), F.col("f").alias("around"))
    scored = scored.join(longer.groupBy("ids").agg(F.max("around").alias("around")), "ids", "left").where("around IS NULL OR around < a")

    spelt = scored.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id")
    spelt = spelt.groupBy("ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda part: part["word"]), " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(spelt, "ids").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
