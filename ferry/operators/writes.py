"""Idempotent writes of a batch into a target, expressed as set operations on keys.

* insert-ignore: keys already in the target win, and a key repeated in the batch is written once;
* replace-range: the target becomes an exact mirror of the batch inside [lo, hi] (an empty
  batch empties the range); rows without a key lie in no range and stay;
* strict insert: the keys that would make a plain insert fail, listed before writing.
Each returns the resulting table; writing it as a new version is the caller's sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_ignore(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The target and one row for each new key: of repeated ones the smallest, column by column. A null key is never new."""
    others = [c for c in target.columns if c != key]
    once = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("_row")) if others else batch.select(key).distinct()
    new_rows = once.join(target.select(key), key, "left_anti").select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    return target.unionByName(new_rows.select(*target.columns))


def insert_ignore_counts(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keys inserted, and rows skipped because their key was there or had come before."""
    flagged = batch.select(key).join(target.select(key).distinct().withColumn("_hit", F.lit(True)), key, "left")
    inserted = F.count_distinct(F.when(F.col("_hit").isNull(), F.col(key)))
    return flagged.agg(inserted.alias("inserted"), (F.count(F.lit(1)) - inserted).alias("skipped"))


def replace_range(target: DataFrame, batch: DataFrame, key: str, lo, hi) -> DataFrame:
    keep = target.where(F.col(key).isNull() | ~F.col(key).between(lo, hi))
    inside = batch.where(F.col(key).between(lo, hi))
    return keep.unionByName(inside.select(*target.columns))


def strict_conflicts(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    per_key = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("batch_rows"))
    present = target.select(key).distinct().withColumn("in_target", F.lit(True))
    j = per_key.join(present, key, "left").withColumn("in_target", F.coalesce("in_target", F.lit(False)))
    return j.where((F.col("batch_rows") > 1) | F.col("in_target")).select(key, F.col("batch_rows").cast("bigint"), "in_target")
