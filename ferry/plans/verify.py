"""Verification jobs of the accounts copy: does the target hold what the source says it should?

The source side is always the unmasked accounts copy (``accounts.accounts_target``); the
target side is the table found in the target store. Each job is one distributed aggregate or
one key join; none brings rows to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import strip_ws
from ferry.operators import reconcile
from ferry.plans.accounts import ACCOUNTS_COPY_CTE, CHECKSUM_COLUMNS, accounts_target, read_src_accounts
from ferry.session import checkpoint_root, new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import read_table

CHUNK_CHECK_SIZE = 10_000     # key range width of the per-range checksum check
CHUNK_COUNT_SIZE = 100_000    # key range width of the per-range count check
SAMPLE_SIZE = 1000
SAMPLE_SEED = "42"
FIRST_N = 1000
FIRST_N_LO, FIRST_N_HI = 1_500, 5_000_000
RULE_LO, RULE_HI = 1_500, 5_000_000
RERUN_JOB_ID = 1
COMPARE_COLUMNS = ["full_name", "email", "country_code", "balance", "status"]
DIFF_COLUMNS = ["full_name", "email", "country_code", "balance", "status", "created_at"]
TARGET_COLUMNS = ["account_id", "full_name", "email", "country_code", "balance", "status", "created_at"]


def _sides(spark: SparkSession, base_dir: str):
    src = accounts_target(read_src_accounts(spark, base_dir))
    tgt = read_table(spark, base_dir, "tgt_accounts")
    return src, tgt


def recon_row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id"])
    tgt = read_table(spark, base_dir, "tgt_accounts", ["account_id"])
    return reconcile.row_count_compare(src, tgt, "accounts")


def recon_chunk_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src, tgt = _sides(spark, base_dir)
    return reconcile.chunk_counts(src, tgt.drop("migrated_at").distinct(), "account_id", CHUNK_COUNT_SIZE)


def recon_checksum_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src, tgt = _sides(spark, base_dir)
    c = reconcile.compare_checksums(src, tgt, CHECKSUM_COLUMNS)
    return c.select("source_checksum", "target_checksum", (F.col("source_checksum") == F.col("target_checksum")).alias("equal"))


def recon_checksum_xor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src, tgt = _sides(spark, base_dir)
    c = reconcile.compare_checksums(src, tgt, CHECKSUM_COLUMNS)
    return c.select("source_xor", "target_xor", (F.col("source_xor") == F.col("target_xor")).alias("equal"))


def recon_chunk_checksum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-range verdicts, written to the run manifest and returned from it."""
    src, tgt = _sides(spark, base_dir)
    verdicts = reconcile.compare_chunk_checksums(src, tgt, "account_id", CHECKSUM_COLUMNS, CHUNK_CHECK_SIZE)
    path = write_table(verdicts, os.path.join(new_work_dir(spark, "recon_chunk_checksum"), "manifest"))
    return spark.read.parquet(path)


def recon_row_hash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tgt = read_table(spark, base_dir, "tgt_accounts")
    return tgt.select("account_id", reconcile.row_hash(tgt, exclude=["migrated_at"]).alias("row_hash"))


def recon_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src, tgt = _sides(spark, base_dir)
    keys = reconcile.sample_keys(src, "account_id", SAMPLE_SIZE, SAMPLE_SEED)
    # The sample is at most SAMPLE_SIZE rows, so it is safe to broadcast into the source scan.
    sample = src.join(F.broadcast(keys), "account_id", "left_semi")
    tgt_once = tgt.drop("migrated_at").join(F.broadcast(keys), "account_id", "left_semi").distinct()
    return reconcile.field_mismatches(sample, tgt_once, "account_id", COMPARE_COLUMNS)


def recon_first_n_job(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    src, tgt = _sides(spark, base_dir)
    first = (src.where(F.col("account_id").between(FIRST_N_LO, FIRST_N_HI))
             .orderBy("account_id").limit(FIRST_N)).checkpoint()
    # ``first`` holds at most FIRST_N rows: broadcast it, so that only their rows of the target are deduplicated and joined.
    tgt_once = tgt.drop("migrated_at").join(F.broadcast(first.select("account_id")), "account_id", "left_semi").distinct()
    j = first.alias("s").join(tgt_once.alias("t"), F.col("s.account_id") == F.col("t.account_id"), "left")
    unequal = F.size(reconcile.changed_columns(COMPARE_COLUMNS)) > 0
    problem = F.when(F.col("t.account_id").isNull(), F.lit("missing")).when(unequal, F.lit("mismatch"))
    bad = j.select(F.col("s.account_id").alias("account_id"), problem.alias("problem")).where(F.col("problem").isNotNull())
    return bad.orderBy("account_id").limit(5)


def recon_null_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tgt = read_table(spark, base_dir, "tgt_accounts")
    return reconcile.null_counts(tgt, ["account_id", "full_name", "email", "balance", "status"])


def recon_business_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tgt = read_table(spark, base_dir, "tgt_accounts", ["account_id", "status", "balance"])
    rule = F.col("status").isin("active", "closed", "suspended") & (
        F.col("balance").isNull() | (F.col("balance") >= F.lit(-1_000_000)))
    return reconcile.rule_violations(tgt, rule, "account_id", RULE_LO, RULE_HI)


def recon_except_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src, tgt = _sides(spark, base_dir)
    return reconcile.multiset_difference(src.select(*TARGET_COLUMNS), tgt.select(*TARGET_COLUMNS))


def reconcile_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full diff; written to a diff table with matched/missing/extra/changed counts observed."""
    src, tgt = _sides(spark, base_dir)
    diff = reconcile.row_diff(src, tgt.drop("migrated_at").distinct(), "account_id", DIFF_COLUMNS)
    out = new_work_dir(spark, "reconcile_accounts")
    write_table(diff, os.path.join(out, "diff"))
    written = spark.read.parquet(os.path.join(out, "diff"))
    counts = written.groupBy("kind").count()
    in_source = written.where(F.col("kind").isin("missing", "changed")).count()
    matched = src.select(F.lit("matched").alias("kind")).groupBy("kind").agg((F.count(F.lit(1)) - in_source).alias("count"))
    counts = counts.unionByName(matched)
    write_table(counts, os.path.join(out, "counts"))
    return written


def rerun_selection(chunks: DataFrame, job_id: int, table_name: str | None = None) -> DataFrame:
    sel = chunks.where((F.col("job_id") == job_id) & (F.lower("status") == "completed"))
    if table_name is not None:
        sel = sel.where(F.col("table_name") == table_name)
    return sel.select("chunk_id", "table_name", "pk_start", "pk_end",
                      F.lit("pending").alias("status"), F.lit("pending").alias("validation_status"))


def recon_rerun_subset_job(spark: SparkSession, base_dir: str, job_id: int = RERUN_JOB_ID,
                           table_name: str | None = None) -> DataFrame:
    """Reset a job's completed chunks to pending in a new manifest version, with an audit row."""
    chunks = read_table(spark, base_dir, "chunk_runs")
    selected = rerun_selection(chunks, job_id, table_name)
    out = new_work_dir(spark, "recon_rerun_subset")
    sel_keys = selected.select("chunk_id", F.lit(True).alias("_reset"))
    updated = (chunks.join(sel_keys, "chunk_id", "left")
               .withColumn("status", F.when(F.col("_reset"), F.lit("pending")).otherwise(F.col("status")))
               .withColumn("validation_status", F.when(F.col("_reset"), F.lit("pending")).otherwise(F.col("validation_status")))
               .drop("_reset"))
    write_table(updated, os.path.join(out, "chunk_manifest"))
    audit = selected.agg(F.count(F.lit(1)).alias("chunks")).select(
        F.lit("chunk.revalidate").alias("action"), F.lit(str(job_id)).alias("resource_id"),
        F.to_json(F.struct("chunks")).alias("new_value"), F.current_timestamp().alias("created_at"))
    write_table(audit, os.path.join(out, "audit"))
    return spark.read.parquet(os.path.join(out, "chunk_manifest")).join(
        selected.select("chunk_id"), "chunk_id", "left_semi").select(
        "chunk_id", "table_name", "pk_start", "pk_end", "status", "validation_status")


# ---- Expected results as DuckDB SQL (views named after the tables) ---------------------------

_ROW_VALUE = ("('0x' || substr(md5(concat_ws('|', coalesce(cast(account_id AS VARCHAR), 'NULL'), "
              "coalesce(full_name, 'NULL'), coalesce(email, 'NULL'), coalesce(country_code, 'NULL'), "
              "coalesce(cast(balance AS VARCHAR), 'NULL'), coalesce(status, 'NULL'))), 1, 8))::BIGINT")

RECON_ROW_COUNT_SQL = """
SELECT 'accounts' AS table_name, s.n AS source_rows, t.n AS target_rows, abs(s.n - t.n) AS diff, s.n = t.n AS matched
FROM (SELECT count(*) AS n FROM src_accounts) s, (SELECT count(*) AS n FROM tgt_accounts) t
"""

RECON_CHUNK_COUNTS_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
s AS (SELECT floor(account_id / {CHUNK_COUNT_SIZE})::BIGINT AS chunk_id, count(*) AS n FROM copied GROUP BY 1),
t AS (SELECT floor(account_id / {CHUNK_COUNT_SIZE})::BIGINT AS chunk_id, count(*) AS n
      FROM (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts) GROUP BY 1)
SELECT coalesce(s.chunk_id, t.chunk_id) AS chunk_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.n, 0) = coalesce(t.n, 0) AS matched
FROM s FULL OUTER JOIN t ON s.chunk_id = t.chunk_id
"""

RECON_CHECKSUM_SUM_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
s AS (SELECT CASE WHEN count(*) = 0 THEN 'empty' ELSE md5(cast(sum({_ROW_VALUE}::DECIMAL(38,0)) AS VARCHAR)) END AS c FROM copied),
t AS (SELECT CASE WHEN count(*) = 0 THEN 'empty' ELSE md5(cast(sum({_ROW_VALUE}::DECIMAL(38,0)) AS VARCHAR)) END AS c FROM tgt_accounts)
SELECT s.c AS source_checksum, t.c AS target_checksum, s.c = t.c AS equal FROM s, t
"""

RECON_CHECKSUM_XOR_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
s AS (SELECT coalesce(bit_xor({_ROW_VALUE}), 0) AS c FROM copied),
t AS (SELECT coalesce(bit_xor({_ROW_VALUE}), 0) AS c FROM tgt_accounts)
SELECT s.c AS source_xor, t.c AS target_xor, s.c = t.c AS equal FROM s, t
"""

RECON_CHUNK_CHECKSUM_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
s AS (SELECT floor(account_id / {CHUNK_CHECK_SIZE})::BIGINT AS chunk_id, count(*) AS n,
             md5(cast(sum({_ROW_VALUE}::DECIMAL(38,0)) AS VARCHAR)) AS c FROM copied GROUP BY 1),
t AS (SELECT floor(account_id / {CHUNK_CHECK_SIZE})::BIGINT AS chunk_id, count(*) AS n,
             md5(cast(sum({_ROW_VALUE}::DECIMAL(38,0)) AS VARCHAR)) AS c FROM tgt_accounts GROUP BY 1)
SELECT coalesce(s.chunk_id, t.chunk_id) AS chunk_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       s.c AS source_checksum, t.c AS target_checksum,
       coalesce(s.n, 0) = coalesce(t.n, 0) AND coalesce(s.c = t.c, false) AS passed
FROM s FULL OUTER JOIN t ON s.chunk_id = t.chunk_id
"""

RECON_ROW_HASH_SQL = """
SELECT account_id, md5(concat_ws('|', coalesce(cast(account_id AS VARCHAR), 'NULL'), coalesce(cast(balance AS VARCHAR), 'NULL'),
  coalesce(country_code, 'NULL'), coalesce(cast(created_at AS VARCHAR), 'NULL'), coalesce(email, 'NULL'),
  coalesce(full_name, 'NULL'), coalesce(status, 'NULL'))) AS row_hash
FROM tgt_accounts
"""

RECON_SAMPLE_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
sample AS (SELECT * FROM copied ORDER BY md5(cast(account_id AS VARCHAR) || ':' || '{SAMPLE_SEED}'), account_id LIMIT {SAMPLE_SIZE}),
t AS (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts),
j AS (SELECT s.account_id, t.account_id AS t_id,
        s.full_name AS s_full_name, t.full_name AS t_full_name, s.email AS s_email, t.email AS t_email,
        s.country_code AS s_country_code, t.country_code AS t_country_code,
        cast(s.balance AS VARCHAR) AS s_balance, cast(t.balance AS VARCHAR) AS t_balance, s.status AS s_status, t.status AS t_status
      FROM sample s LEFT JOIN t ON s.account_id = t.account_id)
SELECT account_id, 'missing' AS problem, NULL::VARCHAR AS column_name, NULL::VARCHAR AS source_value, NULL::VARCHAR AS target_value FROM j WHERE t_id IS NULL
UNION ALL SELECT account_id, 'mismatch', 'full_name', coalesce(s_full_name, 'NULL'), coalesce(t_full_name, 'NULL') FROM j WHERE t_id IS NOT NULL AND s_full_name IS DISTINCT FROM t_full_name
UNION ALL SELECT account_id, 'mismatch', 'email', coalesce(s_email, 'NULL'), coalesce(t_email, 'NULL') FROM j WHERE t_id IS NOT NULL AND s_email IS DISTINCT FROM t_email
UNION ALL SELECT account_id, 'mismatch', 'country_code', coalesce(s_country_code, 'NULL'), coalesce(t_country_code, 'NULL') FROM j WHERE t_id IS NOT NULL AND s_country_code IS DISTINCT FROM t_country_code
UNION ALL SELECT account_id, 'mismatch', 'balance', coalesce(s_balance, 'NULL'), coalesce(t_balance, 'NULL') FROM j WHERE t_id IS NOT NULL AND s_balance IS DISTINCT FROM t_balance
UNION ALL SELECT account_id, 'mismatch', 'status', coalesce(s_status, 'NULL'), coalesce(t_status, 'NULL') FROM j WHERE t_id IS NOT NULL AND s_status IS DISTINCT FROM t_status
"""

RECON_FIRST_N_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
first AS (SELECT * FROM copied WHERE account_id BETWEEN {FIRST_N_LO} AND {FIRST_N_HI} ORDER BY account_id LIMIT {FIRST_N}),
t AS (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts)
SELECT f.account_id, CASE WHEN t.account_id IS NULL THEN 'missing' ELSE 'mismatch' END AS problem
FROM first f LEFT JOIN t ON f.account_id = t.account_id
WHERE t.account_id IS NULL OR f.full_name IS DISTINCT FROM t.full_name OR f.email IS DISTINCT FROM t.email
   OR f.country_code IS DISTINCT FROM t.country_code OR f.balance IS DISTINCT FROM t.balance OR f.status IS DISTINCT FROM t.status
ORDER BY f.account_id LIMIT 5
"""

RECON_NULL_CHECK_SQL = """
SELECT column_name, nulls, nulls = 0 AS passed FROM (
  SELECT 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS nulls FROM tgt_accounts
  UNION ALL SELECT 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM tgt_accounts
  UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM tgt_accounts
  UNION ALL SELECT 'balance', count(*) FILTER (WHERE balance IS NULL) FROM tgt_accounts
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM tgt_accounts)
"""

RECON_BUSINESS_RULE_SQL = f"""
SELECT account_id, status, balance FROM tgt_accounts
WHERE account_id BETWEEN {RULE_LO} AND {RULE_HI}
  AND NOT coalesce(status IN ('active', 'closed', 'suspended') AND (balance IS NULL OR balance >= -1000000), false)
"""

RECON_EXCEPT_ALL_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
u AS (SELECT account_id, full_name, email, country_code, balance, status, created_at, 1 AS d FROM copied
      UNION ALL SELECT account_id, full_name, email, country_code, balance, status, created_at, -1 FROM tgt_accounts),
g AS (SELECT account_id, full_name, email, country_code, balance, status, created_at, sum(d) AS net FROM u
      GROUP BY ALL HAVING sum(d) <> 0)
SELECT CASE WHEN net > 0 THEN 'source_only' ELSE 'target_only' END AS side, account_id, full_name, email, country_code,
       balance, status, created_at, abs(net)::BIGINT AS surplus FROM g
"""

RECONCILE_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
t AS (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts),
j AS (SELECT coalesce(s.account_id, t.account_id) AS account_id, s.account_id AS s_id, t.account_id AS t_id,
        list_filter([
          CASE WHEN s.balance IS DISTINCT FROM t.balance THEN 'balance' END,
          CASE WHEN s.country_code IS DISTINCT FROM t.country_code THEN 'country_code' END,
          CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
          CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
          CASE WHEN s.full_name IS DISTINCT FROM t.full_name THEN 'full_name' END,
          CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END], lambda x: x IS NOT NULL) AS ch
      FROM copied s FULL OUTER JOIN t ON s.account_id = t.account_id)
SELECT account_id,
       CASE WHEN t_id IS NULL THEN 'missing' WHEN s_id IS NULL THEN 'extra' ELSE 'changed' END AS kind,
       CASE WHEN t_id IS NOT NULL AND s_id IS NOT NULL THEN ch END AS changed_columns
FROM j WHERE t_id IS NULL OR s_id IS NULL OR len(ch) > 0
"""

RECON_RERUN_SUBSET_SQL = f"""
SELECT chunk_id, table_name, pk_start, pk_end, 'pending' AS status, 'pending' AS validation_status
FROM chunk_runs WHERE job_id = {RERUN_JOB_ID} AND lower(status) = 'completed'
"""
