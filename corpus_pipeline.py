"""From raw documents to token files: the corpus operators in a row.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, mixing, near_duplicates, queries, repetition, token_files
from tidemark.llm.storage import new_folder
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return repetition.keep_unrepetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark in ``folder``."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a mix by source weights takes, as documents."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files written."""
    files = token_files.write_token_files(docs, new_folder(spark, "corpus-tokens"), queries.tokenizer_path(), queries.PACKED_END)
    return token_files.read_token_files(files)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored and read again by the next."""
    docs, store = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
