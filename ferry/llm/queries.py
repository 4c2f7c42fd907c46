"""Whole-table jobs of the training-data operators: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import decontaminate, exact_copies, language, mixing, near_copies, quality, repeats, secret_scan, suffix_tree
from ferry.llm.tables import id_bucket, read_table, word_count


def exact_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(read_table(spark, base_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 4-word shingles."""
    return near_copies.near_copies(read_table(spark, base_dir, "documents"), words=4)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units in it."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document by models learnt from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    models = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, models)
    return found.select("doc_id", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = quality.learn_quality_by_id(docs, labels.where(id_bucket(F.col("doc_id"), 4) != 2))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of every document so that sources meet weights of 1, 2, 3, repeating."""
    docs = read_table(spark, base_dir, "documents")
    taken, sources = mixing.mix_sources(docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources")))
    taken = taken.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return taken.withColumn("source", F.element_at("pattern", 1)).join(
        F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))
    ).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without strings of 50 bytes that an earlier document has."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents")).drop("kept_text")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree learnt from six sevenths of them."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    found = suffix_tree.score_texts(read_table(spark, base_dir, "documents").withColumn("learn", ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all secrets in every document, and a digest of those of known form."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KNOWN],
                        F.sha2(secret_scan.spans_text(of_kind(*secret_scan.KNOWN)), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("findings")).alias("spans"))
