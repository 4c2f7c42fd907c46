"""Reconciliation of a source and a target: counts, order-independent checksums, row diffs.

Everything is an aggregate or a key join that Spark runs distributed: checksums are partial
aggregates (no row moves between stores), per-range checks group by a computed range id, and
the full diff is one outer join on the key. Samples are bounded top-k by a hash order and are
broadcast only because their size is the fixed sample size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ferry.functions.hashing import row_value, sample_rank_key, sum_checksum, xor_checksum
from ferry.functions.text import null_as_text


def row_count_compare(src: DataFrame, tgt: DataFrame, table_name: str) -> DataFrame:
    s = src.agg(F.count(F.lit(1)).alias("source_rows"))
    t = tgt.agg(F.count(F.lit(1)).alias("target_rows"))
    return s.crossJoin(t).select(
        F.lit(table_name).alias("table_name"), "source_rows", "target_rows",
        F.abs(F.col("source_rows") - F.col("target_rows")).alias("diff"),
        (F.col("source_rows") == F.col("target_rows")).alias("matched"),
    )


def chunk_id(key: Column, size: int, lo: int = 0) -> Column:
    offset = key - F.lit(lo)
    # Whole-number division: a double would round keys above 2^53 into a neighbouring range.
    return F.call_function("div", offset - F.pmod(offset, F.lit(size)), F.lit(size)).cast("bigint")


def chunk_counts(src: DataFrame, tgt: DataFrame, key: str, size: int) -> DataFrame:
    s = src.groupBy(chunk_id(F.col(key), size).alias("chunk_id")).agg(F.count(F.lit(1)).alias("source_rows"))
    t = tgt.groupBy(chunk_id(F.col(key), size).alias("chunk_id")).agg(F.count(F.lit(1)).alias("target_rows"))
    j = s.join(t, "chunk_id", "full_outer")
    return j.select(
        "chunk_id",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def table_checksums(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: rows, sum checksum and xor checksum of the listed columns."""
    v = row_value([F.col(c) for c in cols])
    return df.select(v.alias("_v")).agg(
        F.count(F.lit(1)).alias("rows"), sum_checksum(F.col("_v")).alias("checksum"),
        xor_checksum(F.col("_v")).alias("xor"),
    )


def compare_checksums(src: DataFrame, tgt: DataFrame, cols: Sequence[str], target_cols: Sequence[str] | None = None) -> DataFrame:
    """Both sides' checksums; ``target_cols`` pairs each source column with a differently named target column."""
    s = table_checksums(src, cols).select(F.col("checksum").alias("source_checksum"), F.col("xor").alias("source_xor"))
    t = table_checksums(tgt, target_cols or cols).select(F.col("checksum").alias("target_checksum"), F.col("xor").alias("target_xor"))
    return s.crossJoin(t)


def chunk_checksums(df: DataFrame, key: str, cols: Sequence[str], size: int) -> DataFrame:
    v = row_value([F.col(c) for c in cols])
    return df.select(chunk_id(F.col(key), size).alias("chunk_id"), v.alias("_v")).groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("rows"), sum_checksum(F.col("_v")).alias("checksum")
    )


def compare_chunk_checksums(src: DataFrame, tgt: DataFrame, key: str, cols: Sequence[str], size: int) -> DataFrame:
    """Per range on either side: counts, checksums and ``passed``."""
    s = chunk_checksums(src, key, cols, size).select(
        "chunk_id", F.col("rows").alias("source_rows"), F.col("checksum").alias("source_checksum"))
    t = chunk_checksums(tgt, key, cols, size).select(
        "chunk_id", F.col("rows").alias("target_rows"), F.col("checksum").alias("target_checksum"))
    j = s.join(t, "chunk_id", "full_outer")
    return j.select(
        "chunk_id",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        "source_checksum", "target_checksum",
    ).withColumn(
        "passed",
        (F.col("source_rows") == F.col("target_rows")) & F.coalesce(F.col("source_checksum") == F.col("target_checksum"), F.lit(False)),
    )


def observed(df: DataFrame, cols: Sequence[str], good: Column) -> tuple[DataFrame, Observation]:
    """``df`` with figures taken while it is written: rows, rejected rows, and the sum of the good rows' values.

    Read them from the observation once the write is done; the rows are not computed a second time for them.
    """
    figures = Observation()
    value = F.when(good, row_value([F.col(c) for c in cols])).cast("decimal(38,0)")
    return df.observe(figures, F.count(F.lit(1)).alias("rows"), F.count_if(~good).alias("rejected"), F.sum(value).alias("total")), figures


def written_ranges(target: DataFrame, key: str, cols: Sequence[str], size: int) -> DataFrame:
    """Per range of the written table its rows and the sum of their values."""
    value = row_value([F.col(c) for c in cols]).cast("decimal(38,0)")
    return target.groupBy(chunk_id(F.col(key), size).alias("chunk_id")).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))


def agrees(ranges: DataFrame, figures: dict) -> bool:
    """Whether the written ranges hold together as many rows, with the same sum, as were handed to the write."""
    found = ranges.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("total").alias("total")).first()
    return found["rows"] == figures["rows"] - figures["rejected"] and found["total"] == figures["total"]


def manifest_of_ranges(ranges: DataFrame) -> DataFrame:
    """The manifest of a write whose totals agree, in the columns of ``compare_chunk_checksums``."""
    checksum = F.md5(F.col("total").cast("string"))
    return ranges.select("chunk_id", F.col("rows").alias("source_rows"), F.col("rows").alias("target_rows"),
                         checksum.alias("source_checksum"), checksum.alias("target_checksum"), F.lit(True).alias("passed"))


def row_hash(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """md5 of all columns but ``exclude`` in column-name order, joined by '|', null as NULL."""
    cols = sorted(c for c in df.columns if c not in set(exclude))
    return F.md5(F.concat_ws("|", *[null_as_text(F.col(c)) for c in cols]))


def changed_columns(cols: Sequence[str], left: str = "s", right: str = "t") -> Column:
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in sorted(cols)]
    return F.array_compact(F.array(*flags))


def row_diff(src: DataFrame, tgt: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per differing key: kind missing / extra / changed with the changed column names."""
    s = src.select(key, *cols).alias("s")
    t = tgt.select(key, *cols).alias("t")
    j = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "full_outer")
    changed = changed_columns(cols)
    kind = (F.when(F.col(f"t.{key}").isNull(), F.lit("missing"))
            .when(F.col(f"s.{key}").isNull(), F.lit("extra"))
            .when(F.size(changed) > 0, F.lit("changed")))
    out = j.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        kind.alias("kind"),
        F.when(kind == "changed", changed).alias("changed_columns"),
    )
    return out.where(F.col("kind").isNotNull())


def sample_keys(src: DataFrame, key: str, n: int, seed: str) -> DataFrame:
    """The n keys with the smallest md5('key:seed'): reproducible, spread over the key space."""
    return (src.select(key).distinct().withColumn("_rank", sample_rank_key(F.col(key), seed))
            .orderBy("_rank", key).limit(n).select(key))


def field_mismatches(sample: DataFrame, tgt: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per sampled source row: a 'missing' row, or one 'mismatch' row per unequal column."""
    s = sample.alias("s")
    t = tgt.alias("t")
    j = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "left")
    entries = [
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")),
               F.struct(F.lit(c).alias("column_name"), null_as_text(F.col(f"s.{c}")).alias("source_value"),
                        null_as_text(F.col(f"t.{c}")).alias("target_value")))
        for c in cols
    ]
    missing = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                               F.lit(None).cast("string").alias("source_value"),
                               F.lit(None).cast("string").alias("target_value")))
    problems = F.when(F.col(f"t.{key}").isNull(), missing).otherwise(F.array_compact(F.array(*entries)))
    out = j.select(F.col(f"s.{key}").alias(key), F.col(f"t.{key}").isNull().alias("_missing"),
                   F.explode(problems).alias("p"))
    return out.select(
        key, F.when(F.col("_missing"), F.lit("missing")).otherwise(F.lit("mismatch")).alias("problem"),
        "p.column_name", "p.source_value", "p.target_value",
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: nulls over all rows, passed when none (one aggregate)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries))).withColumn("passed", F.col("nulls") == 0)


def rule_violations(df: DataFrame, rule: Column, key: str | None = None, lo=None, hi=None) -> DataFrame:
    """Rows where ``rule`` is false or unknown, optionally within an inclusive key range."""
    out = df
    if key is not None and lo is not None:
        out = out.where(F.col(key) >= lo)
    if key is not None and hi is not None:
        out = out.where(F.col(key) <= hi)
    return out.where(~F.coalesce(rule, F.lit(False)))


def multiset_difference(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between the sides, with side and surplus (one shuffle)."""
    cols = src.columns
    both = src.select(*cols, F.lit(1).alias("_d")).unionByName(tgt.select(*cols, F.lit(-1).alias("_d")))
    diff = both.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return diff.select(
        F.when(F.col("_net") > 0, F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        *cols, F.abs(F.col("_net")).cast("bigint").alias("surplus"),
    )
