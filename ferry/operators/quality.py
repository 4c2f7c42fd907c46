"""Data-quality checks driven by a small table spec.

A check result row is ``(table_name, check_type, column_name, severity, affected_count,
affected_pct)``; only checks that find something emit a row, and an empty table finds nothing.
All counting checks of one table share one aggregate; key uniqueness is a grouped count with
map-side combine; broken references are one anti join per foreign key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.dates import parse_date_multi

# Text damage: replacement character, byte-order mark, or a control character other than
# tab, line feed and carriage return.
ENCODING_DAMAGE = r"[\x{FFFD}\x{FEFF}\x00-\x08\x0B\x0C\x0E-\x1F]"
DIGEST_BYTES = 32  # of SHA-256; a text no longer than that is its own best key
SEVERITY_ORDER = {"error": 0, "warning": 1, "info": 2}
ISSUE_SCHEMA = ("table_name string, check_type string, column_name string, severity string, "
                "affected_count bigint, affected_pct decimal(6,3)")


@dataclass
class TableSpec:
    name: str
    pk: list[str]
    required: list[str] = field(default_factory=list)
    max_len: dict[str, int] = field(default_factory=dict)
    date_text: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    fks: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent table, parent column)
    # Check a composite key column by column (as a per-column scanner does) instead of as a whole.
    per_column_keys: bool = False


def severity_rank(c: Column) -> Column:
    expr = F.lit(len(SEVERITY_ORDER))
    for name, rank in reversed(list(SEVERITY_ORDER.items())):
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def invalid_date_text(c: Column) -> Column:
    """Non-empty text that is the zero date or matches none of the accepted date formats."""
    present = c.isNotNull() & (c != "")
    return present & ((c == "0000-00-00") | parse_date_multi(c).isNull())


def _issue(table: str, check: str, column: str, severity: Column | str, count: Column, rows: Column, pct: Column | None = None) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    pct_col = pct if pct is not None else F.round(F.try_divide(100.0 * count, rows), 3)
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_type"), F.lit(column).alias("column_name"),
                    sev.alias("severity"), count.cast("bigint").alias("affected_count"),
                    pct_col.cast("decimal(6,3)").alias("affected_pct"))


def scan_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """All checks of one table: one aggregate for counts, grouped counts for keys, anti joins for FKs."""
    parents = parents or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries: list[Column] = []
    rows = F.col("_rows")
    key = spec.pk
    if key and spec.per_column_keys and len(key) > 1:
        for i, k in enumerate(key):
            aggs.append(F.count_distinct(F.col(k)).alias(f"_dkc{i}"))
            aggs.append(F.count_if(F.col(k).isNull()).alias(f"_nkc{i}"))
            entries.append(_issue(spec.name, "duplicate_pk", k, "error", rows - F.col(f"_dkc{i}"), rows))
            entries.append(_issue(spec.name, "null_pk", k, "error", F.col(f"_nkc{i}"), rows))
    elif key:
        key_col = F.struct(*[F.col(k) for k in key]) if len(key) > 1 else F.col(key[0])
        all_present = F.lit(True)
        for k in key:
            all_present = all_present & F.col(k).isNotNull()
        aggs.append(F.count_distinct(F.when(all_present, key_col)).alias("_dk"))
        aggs.append(F.count_if(~all_present).alias("_nk"))
        label = ",".join(key)
        entries.append(_issue(spec.name, "duplicate_pk", label, "error", rows - F.col("_dk"), rows))
        entries.append(_issue(spec.name, "null_pk", label, "error", F.col("_nk"), rows))
    for i, c in enumerate(spec.required):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_req{i}"))
        entries.append(_issue(spec.name, "null_required", c, "error", F.col(f"_req{i}"), rows))
    for i, (c, n) in enumerate(spec.max_len.items()):
        aggs.append(F.count_if(F.char_length(F.col(c)) > n).alias(f"_len{i}"))
        entries.append(_issue(spec.name, "oversized_value", c, "error", F.col(f"_len{i}"), rows))
    for i, c in enumerate(spec.date_text):
        aggs.append(F.count_if(invalid_date_text(F.col(c))).alias(f"_dt{i}"))
        entries.append(_issue(spec.name, "invalid_date", c, "warning", F.col(f"_dt{i}"), rows))
    counts = df.agg(*aggs)
    for i, cols in enumerate(spec.unique):
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        dup_groups = (df.where(present).groupBy(*cols).count().where(F.col("count") > 1)
                      .agg(F.count(F.lit(1)).alias(f"_uq{i}")))
        counts = counts.crossJoin(dup_groups)
        entries.append(_issue(spec.name, "duplicate_unique", ",".join(cols), "error", F.col(f"_uq{i}"), rows,
                              pct=F.lit(0.0)))
    for i, (c, ptable, pcol) in enumerate(spec.fks):
        parent_keys = parents[ptable].select(F.col(pcol).alias(c)).distinct()
        orphans = (df.select(c).where(F.col(c).isNotNull()).join(parent_keys, c, "left_anti")
                   .agg(F.count(F.lit(1)).alias(f"_fk{i}")))
        counts = counts.crossJoin(orphans)
        sev = F.when(F.col(f"_fk{i}") > 0.01 * rows, F.lit("error")).otherwise(F.lit("warning"))
        entries.append(_issue(spec.name, "broken_fk", c, sev, F.col(f"_fk{i}"), rows))
    issues = counts.select(F.inline(F.array(*entries)))
    return issues.where(F.col("affected_count") > 0)


def quality_scan(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    out = None
    for spec in specs:
        part = scan_table(tables[spec.name], spec, tables)
        out = part if out is None else out.unionByName(part)
    return out.orderBy(severity_rank(F.col("severity")), F.desc("affected_count"), "table_name", "check_type", "column_name")


def bad_values(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Every value behind the table's failed checks with the number of rows that hold it.

    Rows are (table_name, check_type, column_name, value, rows). Missing values have no value to list, so the null checks
    give no rows. Values of a key or unique set with several columns are joined by commas, and sets with a null are left out.
    """
    found = [_repeated_values(df, spec.name, "duplicate_pk", spec.pk)] if spec.pk else []
    found += [_repeated_values(df, spec.name, "duplicate_unique", cols) for cols in spec.unique]
    for c, parent, parent_key in spec.fks:
        orphans = df.select(c).where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows")).join(
            parents[parent].select(F.col(parent_key).alias(c)), c, "left_anti")
        found.append(_values(orphans, spec.name, "broken_fk", c, F.col(c).cast("string")))
    for c, n in spec.max_len.items():
        found.append(_counted_texts(df.where(F.char_length(c) > n).select(F.col(c).alias("value")), spec.name, "oversized_value", c))
    for c in spec.date_text:
        found.append(_counted_texts(df.where(invalid_date_text(F.col(c))).select(F.col(c).alias("value")), spec.name, "invalid_date", c))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _values(counted: DataFrame, table: str, check: str, column: str, value: Column) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_type"), F.lit(column).alias("column_name"),
                          value.alias("value"), F.col("rows").cast("bigint").alias("rows"))


def _repeated_values(df: DataFrame, table: str, check: str, cols: list[str]) -> DataFrame:
    """Values held by more than one row. Whole numbers and short texts are counted as they are, long texts by digest."""
    column, rows, repeated = ",".join(cols), F.count(F.lit(1)).alias("rows"), F.col("rows") > 1
    keys = df.select(*[F.col(c).alias(f"key_{i}") for i, c in enumerate(cols)]).dropna("any")
    value = F.concat_ws(",", *keys.columns)
    if all(isinstance(f.dataType, T.IntegralType) for f in keys.schema.fields):
        return _values(keys.groupBy(*keys.columns).agg(rows).where(repeated), table, check, column, value)
    texts = keys.select(value.alias("value"))
    short = F.octet_length("value") <= DIGEST_BYTES
    counts = texts.where(short).groupBy("value").agg(rows).where(repeated)
    return _values(counts, table, check, column, F.col("value")).unionByName(
        _counted_texts(texts.where(~short), table, check, column, at_least=2))


def _counted_texts(texts: DataFrame, table: str, check: str, column: str, at_least: int = 1) -> DataFrame:
    """Number of rows per text, told apart by digest. Texts held by fewer than ``at_least`` rows are left out before the last step."""
    rows = F.count(F.lit(1)).alias("rows")
    keyed = texts.withColumn("digest", F.unhex(F.sha2("value", 256)))
    if at_least > 1:
        keyed = keyed.join(keyed.groupBy("digest").agg(rows).where(F.col("rows") >= at_least), "digest", "left_semi")
    return _values(keyed.groupBy("digest").agg(rows, F.first("value").alias("value")), table, check, column, F.col("value"))


def scan_summary(issues: DataFrame) -> DataFrame:
    """Error and warning counts and the proceed verdict (no error rows)."""
    return issues.agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    ).withColumn("can_proceed", F.col("errors") == 0)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row, with the row count and whether those rows are identical."""
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others]) if others else F.lit(1)
    g = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return g.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), F.col("rows").cast("bigint"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical_rows"))


def duplicate_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    """Composite-key groups (nulls group together) held by more than one row."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def encoding_damage(df: DataFrame, table_name: str) -> DataFrame:
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).rlike(ENCODING_DAMAGE)).alias(f"b{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"b{i}").cast("bigint").alias("bad_count"),
                        F.round(F.try_divide(100.0 * F.col(f"b{i}"), F.col("_rows")), 3).alias("affected_pct"))
               for i, c in enumerate(cols)]
    out = wide.select(F.inline(F.array(*entries))).where(F.col("bad_count") > 0)
    return out.withColumn("severity", F.lit("warning"))
