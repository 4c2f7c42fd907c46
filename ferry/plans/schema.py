"""Type-change evidence, column matching, foreign-key discovery and the snapshot changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import matching
from ferry.operators.conversion import PlannedCast, cast_evidence
from ferry.plans.accounts import latest_per_key, read_src_accounts
from ferry.sources.tables import read_declared

FK_TABLES = ["payments_src", "src_accounts", "chunk_runs", "migration_jobs", "tgt_accounts"]
CHANGELOG_COLUMNS = ["account_id", "full_name", "email", "country_code", "status", "created_at"]


def account_casts() -> list[PlannedCast]:
    bd = F.col("birth_date")
    as_date = F.try_to_timestamp(bd, F.lit("yyyy-MM-dd")).cast("date")
    return [
        PlannedCast("credit_limit", "int"),
        PlannedCast("balance_text", "decimal(18,2)"),
        PlannedCast("birth_date", "date", convert=as_date, back=F.date_format(as_date, "yyyy-MM-dd")),
        PlannedCast("full_name", "varchar(20)", varchar_len=20),
    ]


def cast_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cast_evidence(read_declared(spark, base_dir, "src_accounts"), account_casts())


def cast_audit_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of the same-name mapping (plus balance_text -> balance) with a verdict per column."""
    src = read_declared(spark, base_dir, "src_accounts")
    tgt = read_declared(spark, base_dir, "tgt_accounts")
    mapping = {f.name: f.dataType.simpleString() for f in tgt.schema.fields if f.name in src.columns}
    mapping["balance_text"] = tgt.schema["balance"].dataType.simpleString()
    casts = [PlannedCast(c, t) for c, t in mapping.items()]
    ev = cast_evidence(src, casts).select("column_name", "target_type", "failed", "changed", "label")
    unmapped = [c for c in src.columns if c not in mapping]
    extra = spark.createDataFrame([(c, None, None, None, "unmapped") for c in unmapped],
                                  "column_name string, target_type string, failed bigint, changed bigint, label string")
    return ev.unionByName(extra).withColumn("needs_manual", F.col("label").isin("unsafe", "unmapped"))


def match_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.match_columns(read_declared(spark, base_dir, "src_accounts"), read_declared(spark, base_dir, "tgt_accounts"))


def discover_fks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.discover_foreign_keys({t: read_declared(spark, base_dir, t) for t in FK_TABLES})


def snapshot_changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_src_accounts(spark, base_dir)
    new = read_declared(spark, base_dir, "tgt_accounts").distinct()
    return matching.snapshot_changelog(latest_per_key(src, keep=CHANGELOG_COLUMNS), new, "account_id", CHANGELOG_COLUMNS, src.columns)


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

CAST_AUDIT_SQL = """
WITH c AS (SELECT credit_limit, TRY_CAST(credit_limit AS INTEGER) AS cl, balance_text, TRY_CAST(balance_text AS DECIMAL(18,2)) AS bt,
                  birth_date, try_strptime(birth_date, '%Y-%m-%d')::DATE AS bd, full_name FROM src_accounts),
a AS (
  SELECT 'credit_limit' AS column_name, 'int' AS target_type, count(credit_limit) AS non_null,
         count(*) FILTER (WHERE credit_limit IS NOT NULL AND cl IS NULL) AS failed,
         count(*) FILTER (WHERE cl IS NOT NULL AND cl::BIGINT IS DISTINCT FROM credit_limit) AS changed FROM c
  UNION ALL SELECT 'balance_text', 'decimal(18,2)', count(balance_text), count(*) FILTER (WHERE balance_text IS NOT NULL AND bt IS NULL),
         count(*) FILTER (WHERE bt IS NOT NULL AND bt::VARCHAR IS DISTINCT FROM balance_text) FROM c
  UNION ALL SELECT 'birth_date', 'date', count(birth_date), count(*) FILTER (WHERE birth_date IS NOT NULL AND bd IS NULL),
         count(*) FILTER (WHERE bd IS NOT NULL AND strftime(bd, '%Y-%m-%d') IS DISTINCT FROM birth_date) FROM c
  UNION ALL SELECT 'full_name', 'varchar(20)', count(full_name), count(*) FILTER (WHERE length(full_name) > 20), 0 FROM c)
SELECT *, round(100.0 * (non_null - failed) / nullif(non_null, 0), 2) AS pass_pct,
       CASE WHEN failed > 0 THEN 'unsafe' WHEN changed > 0 THEN 'lossy' ELSE 'safe' END AS label FROM a
"""

CAST_AUDIT_ALL_SQL = """
WITH a AS (
  SELECT 'account_id' AS column_name, 'bigint' AS target_type, 0 AS failed, 0 AS changed
  UNION ALL SELECT 'full_name', 'string', 0, 0
  UNION ALL SELECT 'email', 'string', 0, 0
  UNION ALL SELECT 'country_code', 'string', 0, 0
  UNION ALL SELECT 'status', 'string', 0, 0
  UNION ALL SELECT 'created_at', 'timestamp_ntz', 0, 0
  UNION ALL SELECT 'balance_text', 'decimal(18,2)',
         (SELECT count(*) FROM src_accounts WHERE balance_text IS NOT NULL AND TRY_CAST(balance_text AS DECIMAL(18,2)) IS NULL),
         (SELECT count(*) FROM src_accounts WHERE TRY_CAST(balance_text AS DECIMAL(18,2)) IS NOT NULL
            AND TRY_CAST(balance_text AS DECIMAL(18,2))::VARCHAR <> balance_text)),
m AS (SELECT column_name, target_type, failed, changed,
             CASE WHEN failed > 0 THEN 'unsafe' WHEN changed > 0 THEN 'lossy' ELSE 'safe' END AS label FROM a
      UNION ALL SELECT c, NULL, NULL, NULL, 'unmapped' FROM (VALUES ('phone'), ('ssn'), ('gender'), ('birth_date'), ('credit_limit'),
                                                                  ('referrer_id'), ('notes'), ('updated_at')) v(c))
SELECT *, label IN ('unsafe', 'unmapped') AS needs_manual FROM m
"""

DISCOVER_FKS_SQL = """
WITH p AS (SELECT DISTINCT 'payments_src.payment_id' AS parent, payment_id AS v FROM payments_src WHERE payment_id IS NOT NULL
           UNION SELECT DISTINCT 'src_accounts.account_id', account_id FROM src_accounts WHERE account_id IS NOT NULL
           UNION SELECT DISTINCT 'chunk_runs.chunk_id', chunk_id FROM chunk_runs WHERE chunk_id IS NOT NULL
           UNION SELECT DISTINCT 'migration_jobs.job_id', job_id FROM migration_jobs WHERE job_id IS NOT NULL
           UNION SELECT DISTINCT 'tgt_accounts.account_id', account_id FROM tgt_accounts WHERE account_id IS NOT NULL),
c AS (SELECT DISTINCT 'payments_src.account_id' AS child, account_id AS v FROM payments_src WHERE account_id IS NOT NULL
      UNION SELECT DISTINCT 'src_accounts.credit_limit', credit_limit FROM src_accounts WHERE credit_limit IS NOT NULL
      UNION SELECT DISTINCT 'src_accounts.referrer_id', referrer_id FROM src_accounts WHERE referrer_id IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.job_id', job_id FROM chunk_runs WHERE job_id IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.pk_start', pk_start FROM chunk_runs WHERE pk_start IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.pk_end', pk_end FROM chunk_runs WHERE pk_end IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.rows_processed', rows_processed FROM chunk_runs WHERE rows_processed IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.duration_ms', duration_ms FROM chunk_runs WHERE duration_ms IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.source_row_count', source_row_count FROM chunk_runs WHERE source_row_count IS NOT NULL
      UNION SELECT DISTINCT 'chunk_runs.target_row_count', target_row_count FROM chunk_runs WHERE target_row_count IS NOT NULL
      UNION SELECT DISTINCT 'migration_jobs.tenant_id', tenant_id FROM migration_jobs WHERE tenant_id IS NOT NULL
      UNION SELECT DISTINCT 'migration_jobs.total_rows', total_rows FROM migration_jobs WHERE total_rows IS NOT NULL),
n AS (SELECT child, count(*) AS d FROM c GROUP BY child),
s AS (SELECT child, parent, count(*) AS shared FROM c JOIN p USING (v) GROUP BY child, parent)
SELECT child, parent, round(shared / d, 4) AS containment FROM s JOIN n USING (child) WHERE shared / d >= 0.95 AND shared > 0
"""

SNAPSHOT_CHANGELOG_SQL = """
WITH dedup AS (SELECT * FROM src_accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC,
                 (full_name IS NULL) DESC, full_name DESC, email DESC NULLS LAST, phone DESC NULLS LAST, ssn DESC NULLS LAST,
                 gender DESC NULLS LAST, birth_date DESC NULLS LAST, country_code DESC NULLS LAST, balance_text DESC NULLS LAST,
                 credit_limit DESC NULLS LAST, status DESC NULLS LAST, referrer_id DESC NULLS LAST, notes DESC NULLS LAST,
                 created_at DESC NULLS LAST) = 1),
t AS (SELECT DISTINCT * FROM tgt_accounts),
j AS (SELECT o.account_id AS o_id, n.account_id AS n_id,
             o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email OR o.country_code IS DISTINCT FROM n.country_code
             OR o.status IS DISTINCT FROM n.status OR o.created_at IS DISTINCT FROM n.created_at AS ch
      FROM dedup o FULL OUTER JOIN t n ON o.account_id = n.account_id)
SELECT CASE WHEN n_id IS NULL THEN 'row_removed' WHEN o_id IS NULL THEN 'row_added' ELSE 'row_changed' END AS kind,
       cast(coalesce(o_id, n_id) AS VARCHAR) AS item
FROM j WHERE n_id IS NULL OR o_id IS NULL OR ch
UNION ALL SELECT 'column_added', c FROM (VALUES ('balance'), ('migrated_at')) v(c)
UNION ALL SELECT 'column_dropped', c FROM (VALUES ('phone'), ('ssn'), ('gender'), ('birth_date'), ('balance_text'), ('credit_limit'),
                                                  ('referrer_id'), ('notes'), ('updated_at')) v(c)
"""
