"""Quality jobs: the pre-copy scan of accounts and payments, saved-result search, duplicate keys,
composite-key groups, encoding damage and referral cycles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators import graph, quality
from ferry.operators.quality import TableSpec
from ferry.session import new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import columns_of, read_declared, read_table

ACCOUNT_SPECS = [
    TableSpec("src_accounts", pk=["account_id"], required=["full_name"],
              max_len={"email": 255, "notes": 65535}, date_text=["birth_date"], unique=[["email"]]),
    TableSpec("payments_src", pk=["payment_id"], required=["amount"],
              fks=[("account_id", "src_accounts", "account_id")]),
]
SEARCH_TABLE = "src_accounts"
SEARCH_SEVERITY = None
SEARCH_LIMIT = 200


def quality_scan_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {t: read_declared(spark, base_dir, t) for t in ["src_accounts", "payments_src"]}
    return quality.quality_scan(tables, ACCOUNT_SPECS)


def quality_scan_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan, save the issues with the scan time and the proceed verdict, return the saved issues."""
    out = new_work_dir(spark, "quality_scan_accounts")
    issues = quality_scan_accounts(spark, base_dir)
    write_table(issues.withColumn("scanned_at", F.localtimestamp()), os.path.join(out, "quality_results"))
    saved = spark.read.parquet(os.path.join(out, "quality_results"))
    write_table(quality.scan_summary(saved), os.path.join(out, "summary"))
    return saved.drop("scanned_at").orderBy(quality.severity_rank(F.col("severity")), F.desc("affected_count"))


def quality_bad_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values to clean in the source before a copy, for the checks of the quality scan."""
    tables = {t: read_declared(spark, base_dir, t) for t in ["src_accounts", "payments_src"]}
    parts = [quality.bad_values(tables[spec.name], spec, tables) for spec in ACCOUNT_SPECS]
    return parts[0].unionByName(parts[1])


def dq_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error and warning counts of the scan and whether the copy may proceed."""
    return quality.scan_summary(quality_scan_accounts(spark, base_dir))


def search_results(saved: DataFrame, table_name: str | None, severity: str | None, limit: int) -> DataFrame:
    scope = saved if table_name is None else saved.where(F.col("table_name") == table_name)
    verdict = scope.agg((F.count_if(F.col("severity") == "error") == 0).alias("can_proceed"))
    hits = scope if severity is None else scope.where(F.col("severity") == severity)
    w = Window.orderBy(quality.severity_rank(F.col("severity")), F.desc("affected_count"), "check_type", "column_name")
    top = hits.orderBy(quality.severity_rank(F.col("severity")), F.desc("affected_count"), "check_type", "column_name").limit(limit)
    ranked = top.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.crossJoin(verdict).select("position", "table_name", "check_type", "column_name", "severity",
                                            "affected_count", "can_proceed")


def dq_results_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    saved = quality_scan_accounts_job(spark, base_dir)
    return search_results(saved, SEARCH_TABLE, SEARCH_SEVERITY, SEARCH_LIMIT)


def dq_duplicate_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for t in ["src_accounts", "payments_src", "tgt_accounts"]:
        df = read_declared(spark, base_dir, t)
        part = quality.duplicate_keys(df, t, df.columns[0])
        out = part if out is None else out.unionByName(part)
    return out


def dq_composite_key_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    chunks = read_table(spark, base_dir, "chunk_runs", ["job_id", "table_name", "pk_start"])
    return quality.duplicate_groups(chunks, ["job_id", "table_name", "pk_start"]).select(
        "job_id", "table_name", "pk_start", F.col("rows").cast("bigint"))


def dq_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.encoding_damage(read_declared(spark, base_dir, "src_accounts"), "src_accounts").unionByName(
        quality.encoding_damage(read_declared(spark, base_dir, "landed_records"), "landed_records"))


def dq_cycles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "referrer_id"])
    members = graph.cycle_members(graph.reference_edges(src, "account_id", "referrer_id"))
    return members.select(F.col("node").alias("account_id"), "cycle_length", "cycle_min_id")


def join_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose non-null account has no account row (left anti join; duplicates kept)."""
    pay = read_table(spark, base_dir, "payments_src", ["payment_id", "account_id"])
    acc = read_table(spark, base_dir, "src_accounts", ["account_id"])
    return pay.where(F.col("account_id").isNotNull()).join(acc, "account_id", "left_anti").select("payment_id", "account_id")


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

_DATE_OK = ("coalesce(try_strptime(birth_date, '%Y-%m-%d'), try_strptime(birth_date, '%d/%m/%Y'), "
            "try_strptime(birth_date, '%m/%d/%Y'), try_strptime(birth_date, '%Y%m%d'))")

QUALITY_SCAN_ACCOUNTS_SQL = f"""
WITH a AS (SELECT count(*) AS n FROM src_accounts), p AS (SELECT count(*) AS n FROM payments_src),
issues AS (
  SELECT 'src_accounts' AS table_name, 'duplicate_pk' AS check_type, 'account_id' AS column_name, 'error' AS severity,
         (SELECT n FROM a) - (SELECT count(DISTINCT account_id) FROM src_accounts) AS affected_count, (SELECT n FROM a) AS rows
  UNION ALL SELECT 'src_accounts', 'null_pk', 'account_id', 'error', (SELECT count(*) FROM src_accounts WHERE account_id IS NULL), (SELECT n FROM a)
  UNION ALL SELECT 'src_accounts', 'null_required', 'full_name', 'error', (SELECT count(*) FROM src_accounts WHERE full_name IS NULL), (SELECT n FROM a)
  UNION ALL SELECT 'src_accounts', 'oversized_value', 'email', 'error', (SELECT count(*) FROM src_accounts WHERE length(email) > 255), (SELECT n FROM a)
  UNION ALL SELECT 'src_accounts', 'oversized_value', 'notes', 'error', (SELECT count(*) FROM src_accounts WHERE length(notes) > 65535), (SELECT n FROM a)
  UNION ALL SELECT 'src_accounts', 'invalid_date', 'birth_date', 'warning',
         (SELECT count(*) FROM src_accounts WHERE birth_date IS NOT NULL AND birth_date <> '' AND (birth_date = '0000-00-00' OR {_DATE_OK} IS NULL)), (SELECT n FROM a)
  UNION ALL SELECT 'src_accounts', 'duplicate_unique', 'email', 'error',
         (SELECT count(*) FROM (SELECT email FROM src_accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), NULL
  UNION ALL SELECT 'payments_src', 'duplicate_pk', 'payment_id', 'error',
         (SELECT n FROM p) - (SELECT count(DISTINCT payment_id) FROM payments_src), (SELECT n FROM p)
  UNION ALL SELECT 'payments_src', 'null_pk', 'payment_id', 'error', (SELECT count(*) FROM payments_src WHERE payment_id IS NULL), (SELECT n FROM p)
  UNION ALL SELECT 'payments_src', 'null_required', 'amount', 'error', (SELECT count(*) FROM payments_src WHERE amount IS NULL), (SELECT n FROM p)
  UNION ALL SELECT 'payments_src', 'broken_fk', 'account_id',
         CASE WHEN (SELECT count(*) FROM payments_src WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM src_accounts)) > 0.01 * (SELECT n FROM p) THEN 'error' ELSE 'warning' END,
         (SELECT count(*) FROM payments_src WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM src_accounts)), (SELECT n FROM p))
SELECT table_name, check_type, column_name, severity, affected_count,
       CASE WHEN rows IS NULL THEN 0 ELSE round(100.0 * affected_count / rows, 3) END::DECIMAL(6,3) AS affected_pct
FROM issues WHERE affected_count > 0
"""

QUALITY_BAD_VALUES_SQL = f"""
WITH v AS (
  SELECT 'src_accounts' AS table_name, 'duplicate_pk' AS check_type, 'account_id' AS column_name, account_id::VARCHAR AS value, count(*) AS rows
  FROM src_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'payments_src', 'duplicate_pk', 'payment_id', payment_id::VARCHAR, count(*)
  FROM payments_src WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
  UNION ALL SELECT 'src_accounts', 'duplicate_unique', 'email', email, count(*) FROM src_accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'src_accounts', 'oversized_value', 'email', email, count(*) FROM src_accounts WHERE length(email) > 255 GROUP BY email
  UNION ALL SELECT 'src_accounts', 'oversized_value', 'notes', notes, count(*) FROM src_accounts WHERE length(notes) > 65535 GROUP BY notes
  UNION ALL SELECT 'src_accounts', 'invalid_date', 'birth_date', birth_date, count(*) FROM src_accounts
  WHERE birth_date <> '' AND (birth_date = '0000-00-00' OR {_DATE_OK} IS NULL) GROUP BY birth_date
  UNION ALL SELECT 'payments_src', 'broken_fk', 'account_id', account_id::VARCHAR, count(*) FROM payments_src p
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_accounts a WHERE a.account_id = p.account_id) GROUP BY account_id)
SELECT * FROM v
"""

DQ_RESULTS_SEARCH_SQL = f"""
WITH saved AS ({QUALITY_SCAN_ACCOUNTS_SQL}),
scope AS (SELECT * FROM saved WHERE table_name = '{SEARCH_TABLE}')
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'error' THEN 0 WHEN 'warning' THEN 1 WHEN 'info' THEN 2 ELSE 3 END,
                          affected_count DESC, check_type, column_name)::INTEGER AS position,
       table_name, check_type, column_name, severity, affected_count,
       (SELECT count(*) FILTER (WHERE severity = 'error') = 0 FROM scope) AS can_proceed
FROM scope QUALIFY position <= {SEARCH_LIMIT}
"""


def _dup_keys_sql(table: str) -> str:
    key = columns_of(table)[0][0]
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows, count(DISTINCT t) = 1 AS identical_rows "
            f"FROM (SELECT {key}, t FROM {table} t) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(_dup_keys_sql(t) for t in ["src_accounts", "payments_src", "tgt_accounts"])

DQ_COMPOSITE_KEY_DUPLICATES_SQL = """
SELECT job_id, table_name, pk_start, count(*) AS rows FROM chunk_runs GROUP BY job_id, table_name, pk_start HAVING count(*) > 1
"""

_BAD = "[\\x{FFFD}\\x{FEFF}\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"


def _encoding_sql(table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE regexp_matches({c}, '{_BAD}')) AS bad_count, "
        f"round(100.0 * count(*) FILTER (WHERE regexp_matches({c}, '{_BAD}')) / count(*), 3) AS affected_pct FROM {table}"
        for c, t in columns_of(table) if t == "string")


DQ_ENCODING_SQL = ("SELECT *, 'warning' AS severity FROM (" + _encoding_sql("src_accounts") + "\nUNION ALL " +
                   _encoding_sql("landed_records") + ") WHERE bad_count > 0")

DQ_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT account_id AS a, referrer_id AS r FROM src_accounts
  WHERE referrer_id IS NOT NULL AND referrer_id IN (SELECT account_id FROM src_accounts)),
p(start, cur, len, mn, path) AS (
  SELECT a, r, 1, least(a, r), [a] FROM e
  UNION ALL
  SELECT p.start, e.r, p.len + 1, least(p.mn, e.r), list_append(p.path, p.cur) FROM p JOIN e ON e.a = p.cur
  WHERE p.cur <> p.start AND NOT list_contains(p.path, p.cur))
SELECT start AS account_id, min(len)::INTEGER AS cycle_length, arg_min(mn, len * 1e12 + mn)::BIGINT AS cycle_min_id
FROM p WHERE cur = start GROUP BY start
"""

JOIN_ORPHANS_SQL = """
SELECT payment_id, account_id FROM payments_src p
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_accounts a WHERE a.account_id = p.account_id)
"""

DQ_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE severity = 'error') AS errors, count(*) FILTER (WHERE severity = 'warning') AS warnings,
       count(*) FILTER (WHERE severity = 'error') = 0 AS can_proceed
FROM ({QUALITY_SCAN_ACCOUNTS_SQL})
"""
