"""Reading the corpus tables and writing intermediate results to the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"  # a word is a run of characters other than ASCII white space


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result once in the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    no more than the tasks it was running, and ids given to rows stay as they were.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PlacedTable:
    """``rows`` written once, until the table is dropped with its files.

    They are placed by a column, so that grouping by it does not move them again. Rows may be large: the writer
    looks at its memory after each.
    """

    def __init__(self, df: DataFrame, column: str):
        self.spark, self.name = df.sparkSession, f"ferry_{uuid.uuid4().hex}"
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sizes_looked_at = {f"parquet.{part}.size.row.check.min": 1 for part in ("page", "block")}
        empty = self.spark.createDataFrame([], df.schema)
        empty.write.options(compression="zstd", **sizes_looked_at).bucketBy(parts, column).saveAsTable(self.name)
        df.write.insertInto(self.name)  # apart from creating the table, so that its shuffle files can go at the end
        self.rows = self.spark.table(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a query go when it ends, not when the driver next clears its memory."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def id_bucket(doc_id, buckets: int):
    """crc32 of the id as text, modulo ``buckets``: the split between learning and held-out rows.

    A null id counts as empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def word_count(text):
    """Number of words of a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
