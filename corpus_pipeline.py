"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.decontaminate import without_leaks
from ferry.llm.exact_copies import without_exact_copies
from ferry.llm.language import in_known_languages, learn_languages
from ferry.llm.mixing import mixed_documents
from ferry.llm.near_copies import without_near_copies
from ferry.llm.tables import read_table, word_count, written


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that none of the learnt language models recognises."""
    return in_known_languages(docs, learn_languages(docs))


def no_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return without_near_copies(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents so that sources meet their weights; a repeated document is a repeated row."""
    return mixed_documents(docs, word_count(F.col("text")))


STAGES = [
    ("language", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("benchmark", no_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
