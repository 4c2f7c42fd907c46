"""Per-group ordering helpers that stay distributed when one group is very large.

* ``top_k_per_group``: ``row_number() <= k`` — Spark inserts a partial per-group limit before
  the shuffle (WindowGroupLimit), so a hot group sends at most k rows per map task;
* ``latest_per_group``: one row per group by a grouped ``max(struct(order..., payload...))``,
  pre-aggregated map-side;
* ``running_mean_by_key``: a per-key running mean without funnelling a hot key into one task:
  rows are range-partitioned by (key, order), each partition accumulates locally, and the
  per-(partition, key) totals give every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import new_work_dir


def ordered_parts(df: DataFrame, *order) -> DataFrame:
    """Rows dealt to partitions by ranges of ``order``, with ``_pid`` ascending along it.

    The result is written once: every branch that later meets another on ``_pid`` then sees the same
    numbers, however Spark samples the ranges or merges partitions.
    """
    spark = df.sparkSession
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    path = new_work_dir(spark, "ordered-parts")
    parts.write.parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_per_group(df: DataFrame, group: list[str], order: list[str], payload: list[str]) -> DataFrame:
    best = df.groupBy(*group).agg(F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_b"))
    return best.select(*group, *[F.col(f"_b.{c}").alias(c) for c in order + payload])


def running_mean_by_key(df: DataFrame, key: str, order: list[str], value: str, prior_mean: float = 0.0,
                        prior_count: int = 0, out: str = "running_mean") -> DataFrame:
    """Mean of ``value`` over each key's rows up to the current one (with an optional prior).

    Adds ``_n`` (1-based position within the key) and ``out``.
    """
    sorted_df = ordered_parts(df, key, *order)
    w_local = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sorted_df.withColumns({"_lsum": F.sum(value).over(w_local), "_lcnt": F.count(F.lit(1)).over(w_local)})
    totals = local.groupBy("_pid", key).agg(F.sum(value).alias("_tsum"), F.count(F.lit(1)).alias("_tcnt"))
    w_prev = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", key, F.coalesce(F.sum("_tsum").over(w_prev), F.lit(0.0)).alias("_osum"),
                            F.coalesce(F.sum("_tcnt").over(w_prev), F.lit(0)).alias("_ocnt"))
    j = local.join(offsets, ["_pid", key])
    n = F.col("_ocnt") + F.col("_lcnt")
    mean = (F.lit(prior_mean * prior_count) + F.col("_osum") + F.col("_lsum")) / (F.lit(prior_count) + n)
    return j.withColumns({"_n": n.cast("bigint"), out: mean}).drop("_pid", "_lsum", "_lcnt", "_osum", "_ocnt")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out: str = "prefix_max") -> DataFrame:
    """Max of ``value_col`` over all rows strictly before each row in ``order_col`` order (null for the first).

    Distributed like ``running_mean_by_key``: range partitions, a local running max, and the
    max of every earlier partition as an offset (a table with one row per partition).
    """
    parts = ordered_parts(df, order_col)
    w_local = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_lmax", F.max(value_col).over(w_local))
    per_part = local.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
    w_prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.max("_pmax").over(w_prev).alias("_omax"))
    j = local.join(F.broadcast(offsets), "_pid")
    return j.withColumn(out, F.greatest("_lmax", "_omax")).drop("_pid", "_lmax", "_omax")


def next_in_key(df: DataFrame, key: str, order: list[str], value: str, out: str = "next_value",
                descending: bool = False) -> DataFrame:
    """``lead(value)`` within each key in ``order``, without sending a large key to one task.

    Rows are range-partitioned by (key, order); inside a partition the next row is local, and the
    last row of a key in one partition takes the first row of that key in the next partition
    (a small table with one row per partition and key). With ``descending`` the order is reversed,
    which gives ``lag`` in ascending order.
    """
    sort_cols = [F.col(key)] + [F.desc(c) if descending else F.asc(c) for c in order]
    parts = ordered_parts(df, *sort_cols)
    w_order = [F.desc(c) if descending else F.asc(c) for c in order]
    local = parts.withColumn("_lnext", F.lead(value).over(Window.partitionBy("_pid", key).orderBy(*w_order)))
    first_row = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    pick = F.max(first_row) if descending else F.min(first_row)
    firsts = local.groupBy("_pid", key).agg(pick.alias("_first"))
    nxt = firsts.select("_pid", key, F.lead(F.col("_first._v")).over(Window.partitionBy(key).orderBy("_pid")).alias("_nfirst"))
    j = local.join(nxt, ["_pid", key], "left")
    return j.withColumn(out, F.coalesce("_lnext", "_nfirst")).drop("_pid", "_lnext", "_nfirst")
