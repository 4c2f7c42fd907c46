"""Checks over every migrated table at once, and the catch-up copy of accounts before a cutover."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reconcile
from ferry.plans.accounts import (ACCOUNTS_COPY_CTE, MAPPED_SOURCE, TARGET_COLUMNS, TARGET_SCHEMA, latest_per_key, map_accounts,
                                  read_src_accounts)
from ferry.session import new_work_dir
from ferry.sources.sinks import read_written, write_split, write_table
from ferry.sources.tables import read_table

# Migrated table -> (source table, target table, columns that both sides hold unchanged).
MIGRATED = {
    "accounts": ("src_accounts", "tgt_accounts", ["account_id", "created_at"]),
    "payments": ("payments_src", "tgt_payments", ["payment_id", "account_id", "status", "paid_at"]),
}
# Business rules per migrated table: each query returns the number of rows that break the rule.
RULES = {
    "payments": {
        "negative": "SELECT COUNT(*) FROM tgt_payments WHERE amount < 0",
        "no_account": "SELECT COUNT(account_id) FROM tgt_payments p "
                      "WHERE NOT EXISTS (SELECT 1 FROM tgt_accounts a WHERE a.account_id = p.account_id)",
        "broken": "SELECT COUNT(*) FROM tgt_payments WHERE fee < 0",
    },
}
COUNTS_SCHEMA = "table_name string, source_rows bigint, target_rows bigint"
CHECK_SCHEMA = "table_name string, validation_type string, subject string, source_value bigint, target_value bigint, passed boolean"
UNREADABLE = (PySparkException, Py4JJavaError)


def count_rows(spark: SparkSession, base_dir: str, name: str) -> int | None:
    """All rows of a table, or None if it can't be read."""
    try:
        return read_table(spark, base_dir, name).count()
    except UNREADABLE:
        return None


def compare_counts(spark: SparkSession, base_dir: str, migrated: dict = MIGRATED) -> DataFrame:
    """One row per migrated table with both counts; a table that can't be read never matches."""
    counts = spark.createDataFrame(
        [(name, count_rows(spark, base_dir, src), count_rows(spark, base_dir, tgt)) for name, (src, tgt, *_) in migrated.items()],
        COUNTS_SCHEMA)
    rows = counts.withColumn("diff", F.abs(F.col("source_rows") - F.col("target_rows"))).withColumn(
        "matched", F.coalesce(F.col("diff") == 0, F.lit(False)))
    return rows.crossJoin(rows.agg(F.coalesce(F.bool_and("matched"), F.lit(False)).alias("all_matched")))


def complete_cutover(report: DataFrame, log_path: str) -> bool:
    """Record the report in the cutover log; the cutover is completed only if every table matched."""
    complete = report.where(~F.col("all_matched")).isEmpty() and not report.isEmpty()
    write_table(report.withColumn("outcome", F.lit("completed" if complete else "refused")).withColumn("checked_at", F.localtimestamp()),
                log_path, mode="append")
    return complete


def recon_cutover_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every migrated table with one verdict, recorded in the cutover log."""
    log = os.path.join(new_work_dir(spark, "recon_cutover"), "cutover_log")
    complete_cutover(compare_counts(spark, base_dir), log)
    return spark.read.parquet(log).drop("outcome", "checked_at")


def broken_rows(spark: SparkSession, sql: str) -> int | None:
    """The number that a rule's query returns, or None if it can't run."""
    try:
        return int(spark.sql(sql).first()[0])
    except UNREADABLE:
        return None


def validate_tables(spark: SparkSession, base_dir: str, migrated: dict = MIGRATED, rules: dict = RULES) -> DataFrame:
    """Row counts, equal rows, nulls per target column and business rules: one row per check.

    Rules are SQL texts over the migrated tables. They run in a session of their own, so the
    views they need never meet those of the caller.
    """
    own = spark.newSession()
    for src, tgt, _ in migrated.values():
        for name in (src, tgt):
            read_table(own, base_dir, name).createOrReplaceTempView(name)
    checks = []
    for name, (src_name, tgt_name, same) in migrated.items():
        src, tgt = read_table(spark, base_dir, src_name), read_table(spark, base_dir, tgt_name)
        counts = (src.count(), tgt.count())
        checks.append((name, "row_count", "*", *counts, counts[0] == counts[1]))
        equal = reconcile.multiset_difference(src.select(*same), tgt.select(*same)).isEmpty()
        checks.append((name, "checksum", "*", None, None, equal))
        nulls = reconcile.null_counts(tgt, [c for c in tgt.columns if c != "migrated_at"]).collect()
        checks += [(name, "null_check", r["column_name"], 0, r["nulls"], r["passed"]) for r in nulls]
        for rule, sql in rules.get(name, {}).items():
            found = broken_rows(own, sql)
            checks.append((name, "business_rule", rule, 0, found, found == 0))
    return spark.createDataFrame(checks, CHECK_SCHEMA)


def validate_migration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check after the load, saved and returned."""
    path = os.path.join(new_work_dir(spark, "validate_migration"), "results")
    return spark.read.parquet(write_table(validate_tables(spark, base_dir), path))


def sync_changed_accounts(spark: SparkSession, src: DataFrame, tgt: DataFrame, out: str, since: str | None = None) -> DataFrame:
    """Update the target with source rows changed at or after ``since`` (None: all); writes into ``out``.

    A changed row replaces its key's target row or is added. Changed rows whose balance doesn't parse
    go to quarantine and leave the target as it was. ``out/position`` holds the time from which the
    next run starts.
    """
    changed = src if since is None else src.where(F.col("updated_at") >= F.lit(since).cast("timestamp_ntz"))
    # The latest row of a key is a changed one if any is, so older rows are left out before the shuffle.
    mapped = map_accounts(latest_per_key(changed, keep=MAPPED_SOURCE))
    good, _ = write_split(mapped, F.col("_reject_reason").isNotNull(), os.path.join(out, "changed"))
    new = read_written(spark, good, TARGET_SCHEMA).select(*TARGET_COLUMNS)
    kept = tgt.select(*TARGET_COLUMNS).distinct().join(new.select("account_id"), "account_id", "left_anti")
    write_table(kept.unionByName(new), os.path.join(out, "target"))
    write_table(changed.agg(F.coalesce(F.max("updated_at"), F.lit(since).cast("timestamp_ntz")).alias("next_since")), os.path.join(out, "position"))
    return spark.read.parquet(os.path.join(out, "target"))


def sync_changed_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the target up to date with the source since its first rows were copied."""
    tgt = read_table(spark, base_dir, "tgt_accounts")
    since = tgt.agg(F.min("migrated_at").cast("string")).first()[0]
    return sync_changed_accounts(spark, read_src_accounts(spark, base_dir), tgt, new_work_dir(spark, "sync_changed_accounts"), since)


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

RECON_CUTOVER_SQL = """
WITH c AS (
  SELECT 'accounts' AS table_name, (SELECT count(*) FROM src_accounts) AS source_rows, (SELECT count(*) FROM tgt_accounts) AS target_rows
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments_src), (SELECT count(*) FROM tgt_payments))
SELECT *, abs(source_rows - target_rows) AS diff, source_rows = target_rows AS matched,
       bool_and(source_rows = target_rows) OVER () AS all_matched FROM c
"""


def _null_checks_sql(name: str, table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}', 'null_check', '{c}', 0, (SELECT count(*) FROM {table} WHERE {c} IS NULL)" for c in columns)


VALIDATE_MIGRATION_SQL = f"""
WITH v(table_name, validation_type, subject, source_value, target_value) AS (
  SELECT 'accounts', 'row_count', '*', (SELECT count(*) FROM src_accounts), (SELECT count(*) FROM tgt_accounts)
  UNION ALL SELECT 'payments', 'row_count', '*', (SELECT count(*) FROM payments_src), (SELECT count(*) FROM tgt_payments)
  UNION ALL {_null_checks_sql("accounts", "tgt_accounts", TARGET_COLUMNS)}
  UNION ALL {_null_checks_sql("payments", "tgt_payments", ["payment_id", "account_id", "amount", "currency", "method", "status", "paid_at"])}
  UNION ALL SELECT 'payments', 'business_rule', 'negative', 0, ({RULES["payments"]["negative"]})
  UNION ALL SELECT 'payments', 'business_rule', 'no_account', 0, ({RULES["payments"]["no_account"]})
  UNION ALL SELECT 'payments', 'business_rule', 'broken', 0, NULL),
a AS (SELECT account_id, created_at, 1 AS d FROM src_accounts UNION ALL SELECT account_id, created_at, -1 FROM tgt_accounts),
p AS (SELECT payment_id, account_id, status, paid_at, 1 AS d FROM payments_src
      UNION ALL SELECT payment_id, account_id, status, paid_at, -1 FROM tgt_payments)
SELECT *, coalesce(source_value = target_value, false) AS passed FROM v
UNION ALL SELECT 'accounts', 'checksum', '*', NULL, NULL,
  NOT EXISTS (SELECT 1 FROM a GROUP BY account_id, created_at HAVING sum(d) <> 0)
UNION ALL SELECT 'payments', 'checksum', '*', NULL, NULL,
  NOT EXISTS (SELECT 1 FROM p GROUP BY payment_id, account_id, status, paid_at HAVING sum(d) <> 0)
"""

SYNC_CHANGED_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
s AS (SELECT min(migrated_at) AS since FROM tgt_accounts),
changed AS (SELECT c.* FROM copied c JOIN dedup d USING (account_id) CROSS JOIN s WHERE s.since IS NULL OR d.updated_at >= s.since)
SELECT * FROM changed
UNION ALL SELECT DISTINCT {", ".join(TARGET_COLUMNS)} FROM tgt_accounts t
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.account_id = t.account_id)
"""
