"""Key ranges: cutting a table into ranges for a parallel copy, and matching rows to ranges.

* equal width: ``floor((key - min) / size)``, one grouped count;
* by rank: a global, gap-free row number computed without a single-partition window — the
  keys are range-partitioned by a sort, each partition numbers its rows locally, and the small
  table of per-partition counts gives each partition its offset;
* balanced tiles: the same global row number dealt into n tiles (ntile semantics);
* approximate balance: n-1 quantile cut points of the key from a mergeable sketch;
* range membership (resume, skip, rollback): ranges are exploded into fixed-width key buckets
  and joined to rows on the bucket, then filtered by the bounds — an equi-join instead of a
  nested-loop range join, and nothing is broadcast that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.windows import ordered_parts


def equal_width_ranges(df: DataFrame, key: str, size: int) -> DataFrame:
    keys = df.select(key).where(F.col(key).isNotNull())
    lo = keys.agg(F.min(key).alias("_lo"))
    with_id = keys.crossJoin(lo).withColumn("range_id", F.expr(f"(`{key}` - _lo) div {int(size)}"))
    g = with_id.groupBy("range_id", "_lo").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
    start = F.col("_lo") + F.col("range_id") * F.lit(size)
    return g.select("range_id", start.cast("bigint").alias("pk_start"), (start + F.lit(size - 1)).cast("bigint").alias("pk_end"),
                    F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"))


def global_row_number(df: DataFrame, order_col: str, name: str = "row_number") -> DataFrame:
    """1-based position of each row in ``order_col`` order (ties in any order), fully distributed."""
    sorted_df = ordered_parts(df, order_col)
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    # One row per partition: small by construction (bounded by the partition count).
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_offset")


def row_number_ranges(df: DataFrame, key: str, size: int) -> DataFrame:
    """Distinct keys numbered in order and cut every ``size`` keys; rows per range counted too."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_row_number(keys, key, "_n").withColumn("range_id", F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint"))
    ranges = numbered.groupBy("range_id").agg(F.min(key).alias("pk_start"), F.max(key).alias("pk_end"),
                                              F.count(F.lit(1)).alias("keys"))
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    rows = numbered.join(per_key, key).groupBy("range_id").agg(F.sum("_rows").alias("rows"))
    return ranges.join(rows, "range_id").select("range_id", "pk_start", "pk_end", F.col("keys").cast("bigint"),
                                                F.col("rows").cast("bigint"))


def balanced_tiles(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows in key order dealt into n tiles whose sizes differ by at most one, larger first."""
    rows = df.select(key).where(F.col(key).isNotNull())
    numbered = global_row_number(rows, key, "_r")
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    q = F.floor(F.col("_total") / n)
    rem = F.col("_total") - q * n
    big = rem * (q + 1)
    tile = F.when(F.col("_r") <= big, F.floor((F.col("_r") - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((F.col("_r") - big - 1) / q) + 1)
    t = numbered.crossJoin(total).withColumn("tile", tile.cast("int"))
    return t.groupBy("tile").agg(F.min(key).alias("pk_start"), F.max(key).alias("pk_end"),
                                 F.count(F.lit(1)).cast("bigint").alias("rows"))


def approx_balanced_ranges(df: DataFrame, key: str, n: int, accuracy: int = 100_000) -> DataFrame:
    """n contiguous key ranges from approximate quantiles; rows counted exactly per range."""
    keys = df.select(key).where(F.col(key).isNotNull())
    probs = [i / n for i in range(1, n)]
    cuts = keys.agg(F.percentile_approx(key, probs, accuracy).alias("_cuts"), F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    bounds = cuts.select(F.posexplode(F.concat(F.array(F.col("_lo") - 1), F.col("_cuts"), F.array("_hi"))).alias("_i", "_b"))
    w = Window.orderBy("_i")
    ranges = bounds.withColumn("_prev", F.lag("_b").over(w)).where(F.col("_i") > 0).select(
        F.col("_i").cast("int").alias("range_id"), (F.col("_prev") + 1).cast("bigint").alias("pk_start"), F.col("_b").cast("bigint").alias("pk_end"))
    # Each row's range: 1 + number of inner cut points below the key (an expression over n-1 numbers).
    rid = (F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(key))) + 1).cast("int")
    counted = keys.crossJoin(cuts.select("_cuts")).groupBy(rid.alias("range_id")).agg(F.count(F.lit(1)).alias("rows"))
    return ranges.join(counted, "range_id", "left").select("range_id", "pk_start", "pk_end",
                                                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


MAX_BUCKETS_PER_RANGE = 1_000_000


def bucket_width(ranges: DataFrame, start: str, end: str) -> int:
    """Bucket width for range membership: the mean range width, but never so small that one range
    explodes into more than ``MAX_BUCKETS_PER_RANGE`` buckets (one aggregate, two numbers)."""
    r = ranges.agg(F.avg(F.col(end) - F.col(start) + 1).alias("mean"),
                   F.max(F.col(end) - F.col(start) + 1).alias("widest")).first()
    mean = int(r["mean"] or 1)
    widest = int(r["widest"] or 1)
    return max(1, mean, -(-widest // MAX_BUCKETS_PER_RANGE))


def match_ranges(df: DataFrame, key: str, ranges: DataFrame, start: str = "pk_start", end: str = "pk_end",
                 how: str = "left_semi", width: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key lies in some range (``left_semi``) or in none (``left_anti``)."""
    width = width or bucket_width(ranges, start, end)
    exploded = ranges.where(F.col(start) <= F.col(end)).select(
        F.col(start).alias("_s"), F.col(end).alias("_e"),
        F.explode(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))).alias("_bucket"))
    rows = df.withColumn("_bucket", F.floor(F.col(key) / width))
    cond = (rows["_bucket"] == exploded["_bucket"]) & (rows[key] >= exploded["_s"]) & (rows[key] <= exploded["_e"])
    return rows.join(exploded, cond, how).drop("_bucket")


def hash_buckets(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per hash bucket ``pmod(xxhash64(key), n)``: even work for uuid or sparse keys, no sort."""
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")
    return df.where(F.col(key).isNotNull()).groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(key).cast("bigint").alias("keys"))
