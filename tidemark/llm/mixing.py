"""Mixing sources to target weights by drawing fixed-length blocks of their words.

The documents of a source, one after another, form a stream of words that is cut into
blocks of equal length.  A source's target is filled with whole passes over its blocks and
then with blocks in a pseudorandom order until the target is met to the word.  All slots of
the mix are dealt to output shards by one more pseudorandom permutation, so the counts of
each source in a shard are multinomial draws that add up to the targets.  Everything is a
formula of block numbers, so any part of the mix can be computed anew and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut, deal, unused

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
#: Rounds of a pseudorandom permutation; each swaps about half of the numbers with a partner.
ROUNDS = 12
#: Groups for each million words that documents are dealt to, to add up their sizes apart.
GROUPS_PER_MILLION = 64
#: Slots that one row stands for while they are spread over the tasks.
CHUNK = 1024


def permute(df: DataFrame, column: str, size: str, *key: Column, back: bool = False) -> DataFrame:
    """Replace ``column``, a number from 0 to below ``size``, by where a pseudorandom permutation puts it.

    A swap-or-not shuffle: each round pairs the numbers by a random sum and swaps a pair or
    leaves it.  ``key`` selects the permutation; ``back`` applies its inverse.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), F.col(size)) - x, F.col(size))
        return F.when(F.xxhash64(-turn, F.greatest(x, partner), *key) % 2 == 0, x).otherwise(partner)

    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return df.withColumn(column, F.aggregate(turns, F.col(column).cast("long"), swap))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words that each source gives to the mix: adds ``target`` to (source, source_size).

    Sources in code-point order, NULL last, have ``weights``, repeating.  Together they
    give ``share`` times all words, split by weight; no source gives more than ``most``
    times its size, and what is over goes to the others by weight.  One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    caps = sizes.withColumns({"weight": F.element_at(F.array(*map(F.lit, map(float, weights))), place), "cap": F.col("source_size") * float(most)})
    # Sources reach their cap in the order of cap / weight.  "level" is what a unit of weight
    # gets if exactly the sources before this one are capped; the highest level is the true one.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, behind = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    total, every = F.sum("source_size").over(Window.partitionBy()), Window.partitionBy()
    level = (total * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(behind)
    shared = caps.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return shared.select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def lay_out(docs: DataFrame) -> DataFrame:
    """Each document's place in its source's stream of words: adds ``offset`` and ``source_size``.

    Takes doc_id, source, size and mark, a hash that tells rows with one id apart.  Documents
    are dealt to groups by hash; offsets add up within a group and over the groups before it,
    so no source has to go through one task.
    """
    total = docs.agg(F.sum("size")).first()[0] or 0
    n_groups = 16 + total * GROUPS_PER_MILLION // 1_000_000
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(n_groups)))
    sums = grouped.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    # One row for each source and group: the groups of a source are many fewer than its documents.
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("group_offset", F.coalesce(F.sum("group_size").over(before), F.lit(0)))
    sums = sums.withColumn("source_size", F.sum("group_size").over(Window.partitionBy("source")))
    inside = Window.partitionBy("source", "group").orderBy("doc_id", "mark", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    sums = sums.select(F.col("source").alias("s"), F.col("group").alias("g"), "group_offset", "source_size")
    joined = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")))
    return joined.withColumn("offset", F.col("group_offset") + F.col("inside")).drop("s", "g", "group", "group_offset", "inside")


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The blocks that make up the mix: shard, position, source, pass_no, block and words.

    ``sources`` has source, source_size and target.  ``words`` counts from the start of the
    block; only the last slot of a source may take less than the whole block.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    s = sources.where("source_size > 0").withColumn("whole", F.least(F.round("target"), F.col("source_size") * MOST_REPEATS).cast("long"))
    s = s.withColumns({"n_blocks": F.ceil(F.col("source_size") / block_words), "full": F.floor(F.col("whole") / F.col("source_size"))})
    s = s.withColumns({"rest": F.col("whole") % F.col("source_size"), "last_size": F.col("source_size") - (F.col("n_blocks") - 1) * block_words})
    # The last block of a source is short; the slots behind it in a partial pass start earlier.
    s = permute(s.withColumn("last_rank", F.col("n_blocks") - 1), "last_rank", "n_blocks", F.col("full"), key, back=True)
    behind = F.col("last_rank") * block_words + F.col("last_size")
    n_rest = F.when(F.col("rest") < behind, F.ceil(F.col("rest") / block_words)).otherwise(F.col("last_rank") + 1 + F.ceil((F.col("rest") - behind) / block_words))
    s = s.withColumn("n_slots", F.col("full") * F.col("n_blocks") + n_rest)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumns({"first": F.coalesce(F.sum("n_slots").over(before), F.lit(0)), "all_slots": F.sum("n_slots").over(Window.partitionBy())})
    chunks = s.where("n_slots > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / CHUNK))))
    start = F.col("chunk") * CHUNK
    slots = deal(chunks, "source", "chunk").withColumn("slot", F.explode(F.sequence(start, F.least(start + CHUNK, F.col("n_slots")) - 1)))
    slots = slots.withColumns({"pass_no": F.floor(F.col("slot") / F.col("n_blocks")), "rank": F.col("slot") % F.col("n_blocks"), "dealt": F.col("first") + F.col("slot")})
    slots = permute(slots.withColumn("block", F.col("rank")), "block", "n_blocks", F.col("pass_no"), key)
    slots = permute(slots, "dealt", "all_slots", F.lit("shards"))
    length = F.when(F.col("block") == F.col("n_blocks") - 1, F.col("last_size")).otherwise(F.lit(block_words))
    starts = F.col("rank") * block_words - F.when(F.col("rank") > F.col("last_rank"), block_words - F.col("last_size")).otherwise(0)
    words = F.when(F.col("pass_no") < F.col("full"), length).otherwise(F.least(length, F.col("rest") - starts))
    return slots.select(F.floor(F.col("dealt") / SHARD_BLOCKS).alias("shard"), (F.col("dealt") % SHARD_BLOCKS).alias("position"), "source", "pass_no", "block", words.alias("words"))


def draw_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of every document.

    Columns: doc_id, source, mark (a hash of the text), size (words: runs of characters
    other than ASCII white space), source_size, target (of its source), taken (words, repeats
    counted) and parts: pass_no, first and n of each run of words, a pass over the source at a
    time, with the shard of the mix that it was dealt to and its position there.  NULL and empty texts have no words and give none.  A NULL source is a source of
    its own.  One row per row of ``docs``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"), F.xxhash64(text).alias("mark"))
    sized = cut(sized)
    targets = cut(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share))
    placed = lay_out(sized).join(targets.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    columns = ["doc_id", "source", "mark", "size", "source_size", "target"]
    empty = placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.array().cast("array<struct<pass_no:long,first:long,n:long,shard:long,position:long>>").alias("parts"))
    end = F.col("offset") + F.col("size")
    blocks = F.sequence(F.floor(F.col("offset") / block_words), F.floor((end - 1) / block_words))
    pieces = placed.where("size > 0").withColumn("block", F.explode(blocks))
    slots = draw_slots(targets, block_words).select(F.col("source").alias("s"), F.col("block").alias("b"), "pass_no", "words", "shard", "position")
    # There are as many slots as blocks, which Spark can't tell beforehand: no broadcast.
    drawn = pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
    start = F.greatest(F.col("block") * block_words, F.col("offset"))
    n = F.greatest(F.least(F.col("block") * block_words + F.coalesce("words", F.lit(0)), end) - start, F.lit(0))
    part = F.struct(F.col("pass_no").cast("long").alias("pass_no"), (start - F.col("offset")).alias("first"), n.alias("n"), "shard", "position")
    taken = drawn.groupBy(*columns, "offset").agg(F.sum(n).alias("taken"), F.sort_array(F.collect_list(F.when(n > 0, part))).alias("parts"))
    return taken.select(*columns, "taken", "parts").unionByName(empty)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents: the columns of ``docs``, a row for each pass that takes words of a document.

    A document that lies across taken and untaken blocks is cut to its taken words; white
    space between them stays.  Documents of which nothing is taken are gone.  Rows alike in
    id, source and text are drawn alike.

    A file of the result is one or more whole shards, and has its rows in the order in which the
    shards were dealt; a row stands where the first of its parts was put.  Each shard thus
    has its drawn share of every source, and reading on, a trainer meets them mixed.
    """
    drawn = draw_documents(docs, weights, share, id_col=id_col, text_col=text_col, source_col=source_col).where("taken > 0")
    drawn = drawn.groupBy("doc_id", "source", "mark", "size").agg(F.min("parts").alias("parts"))
    passes = drawn.withColumn("pass_no", F.explode(F.array_distinct(F.col("parts.pass_no"))))
    own = F.filter("parts", lambda part: part["pass_no"] == F.col("pass_no"))
    whole = F.aggregate(own, F.lit(0).cast("long"), lambda total, part: total + part["n"]) == F.col("size")
    of_name, parts_name, place_name = (unused(docs, name) for name in ("of", "parts", "place"))
    place = F.array_min(F.transform(own, lambda part: F.struct(part["shard"].alias("shard"), part["position"].alias("position"))))
    passes = passes.select(F.struct("doc_id", "source", "mark").alias(of_name), F.when(~whole, own).alias(parts_name), place.alias(place_name))
    text = F.coalesce(F.col(text_col), F.lit(""))
    of = F.struct(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text).alias("mark"))
    joined = docs.join(passes, of.eqNullSafe(F.col(of_name)))
    # Each piece is a word with the white space before it.
    words = F.split(text_col, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut_text = F.array_join(F.flatten(F.transform(parts_name, lambda part: F.slice(words, (part["first"] + 1).cast("int"), part["n"].cast("int")))), "")
    mixed = joined.withColumn(text_col, F.when(F.col(parts_name).isNull(), F.col(text_col)).otherwise(cut_text))
    return mixed.repartition(F.col(place_name)["shard"]).sortWithinPartitions(place_name).select(*docs.columns)
