"""Exact deduplication by merging sorted runs of text digests up a tree.

Every scan partition starts a run: one row per digest with its smallest document id. In each round
``fan_in`` neighbouring runs exchange their rows by digest and become one run, so a text with
millions of copies reaches a task as one row per run, never as one row per copy. A second,
independent hash and the text's length travel along and are compared at every merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text):
    """Text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def merge_digest_runs(rows: DataFrame, fan_in: int = 512, rounds: int = 2) -> DataFrame:
    """Merge rows of (run, digest, proof, doc_id, copies) into one row per digest.

    ``rounds`` levels join up to ``fan_in ** rounds`` runs into one; a last grouping closes the tree
    for any larger number. Returns digest, keep_id (smallest id, null only if all are) and group_size.
    Different proofs under one digest stop the job.
    """
    runs = rows
    for level in range(rounds + 1):
        run = F.floor(F.col("run") / fan_in).cast("int") if level < rounds else F.lit(0)
        runs = (
            runs.withColumn("run", run)
            .groupBy("run", "digest")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies"),
                 F.min("proof").alias("proof"), F.max("proof").alias("other"))
            .withColumn("proof", F.when(F.col("proof") == F.col("other"), F.col("proof"))
                        .otherwise(F.raise_error(F.lit("two texts share a digest")).cast(rows.schema["proof"].dataType)))
            .drop("other")
            .sortWithinPartitions("digest")
        )
    return runs.select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"), "proof")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white space is normalised; null equals the empty
    text. The row with the smallest id stays. Of rows that repeat both id and text exactly one stays.
    A null id stays only where no equal text has an id. An empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    digests = written(
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"),
                F.struct(F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes")).alias("proof"),
                F.spark_partition_id().alias("run")),
        "digests",
    )
    merged = merge_digest_runs(digests.withColumn("copies", F.lit(1).cast("long")))
    same_rows = digests.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("times"))
    return (
        same_rows.join(merged.drop("proof"), "digest")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("time"))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns. They travel as one column, so their names clash with nothing."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256")
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("digest"), F.struct("*").alias("row"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return rows.groupBy("doc_id", "digest").agg(F.first("row").alias("row")).select("row.*")
