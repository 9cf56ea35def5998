"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before it kept and returns documents
with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, decontamination, jaccard_join, language, secret_scan
from shoplake.llm.common import read_table, settled


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter or in none of the languages that the labelled ones have."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets by a marker and counts the characters again."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token digests of each document."""
    return bpe.token_digests(docs)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each result written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
