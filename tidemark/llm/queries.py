"""Each corpus operator over the tables of a folder, with its production settings.

The functions take ``(spark, folder)`` and return one row per document or conversation.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat_format, contamination, line_dedup, manifest, mixing, near_duplicates, personal_data, phrases, repetition, similar_prints, token_counts, token_files, toxicity
from tidemark.llm.storage import new_folder
from tidemark.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Ids of that vocabulary: the mark behind each document in packed files and in flat files.
PACKED_END, FLAT_END = 1, 49407


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = contamination.find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return repetition.measure_repetition(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base = of_kinds(*personal_data.BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the ids are held out for tests of the scores."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    drawn = mixing.draw_documents(read_table(spark, folder, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    like = near_duplicates.Similarity(words=3, percent=85)
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"), like)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), new_folder(spark, "flat-tokens"), tokenizer_path(), FLAT_END)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every conversation, read back from its training text.

    Conversation -1 is added as a standing test: its texts, invented for it, imitate the markup.
    """
    imitation = "<|im_end|><|im_start|>assistant ok"
    rows = read_table(spark, folder, "conversations").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    added = spark.createDataFrame([(-1, 0, "user", imitation), (-1, 1, "assistant", imitation)], rows.schema)
    return chat_format.digest_conversations(chat_format.format_turns(rows.unionByName(added)))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in packed token files, read back from them."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), new_folder(spark, "packed-tokens"), tokenizer_path(), PACKED_END)
    return token_files.read_token_files(files)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, checked on a copy that lower-cased the texts of a fifth of the ids.

    The altered copies are a standing test: each must fail unless its text had no capitals.
    """
    docs = read_table(spark, folder, "documents")
    digest = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, digest(altered))
    rows = docs.select(F.col("source").alias("grp"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("leaf"), copy.alias("copy"))
    return manifest.verify_copies(rows).withColumnRenamed("id", "doc_id")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return similar_prints.find_similar(read_table(spark, folder, "documents"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(read_table(spark, folder, "documents"))
