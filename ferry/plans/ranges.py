"""Range jobs: planning ranges for a parallel copy, resuming, skipping and rolling back ranges,
scanning one key range, and the idempotent batch writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators import ranges, writes
from ferry.operators.reconcile import chunk_id
from ferry.plans.accounts import ACCOUNTS_COPY_CTE, accounts_target, read_src_accounts
from ferry.session import new_work_dir
from ferry.sources.sinks import read_written, write_table
from ferry.sources.tables import read_table

EQUAL_WIDTH = 100_000
RANK_SIZE = 10_000
TILES = 64
JOB_ID = 1
TABLE = "accounts"
MANIFEST_SCHEMA = "job_id bigint, table_name string, pk_start bigint, pk_end bigint, rows_processed bigint, status string, folder string"
SKIP_REASON = "range keeps failing validation"
SCAN_LO, SCAN_HI = 1_500, 1_000_000
SCAN_COLUMNS = ["account_id", "full_name", "email", "updated_at"]
REPLACE_LO, REPLACE_HI = 1_500, 1_000_000
TARGET_COLUMNS = ["account_id", "full_name", "email", "country_code", "balance", "status", "created_at"]


def scan_pk_range(df: DataFrame, key: str, lo, hi, columns: list[str]) -> DataFrame:
    """Rows with lo <= key <= hi and only the listed columns; the bounds reach the Parquet scan."""
    return df.where((F.col(key) >= lo) & (F.col(key) <= hi)).select(*columns)


def scan_pk_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_pk_range(read_table(spark, base_dir, "src_accounts"), "account_id", SCAN_LO, SCAN_HI, SCAN_COLUMNS)


def ranges_equal_width_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.equal_width_ranges(read_table(spark, base_dir, "src_accounts", ["account_id"]), "account_id", EQUAL_WIDTH)


def ranges_row_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.row_number_ranges(read_table(spark, base_dir, "src_accounts", ["account_id"]), "account_id", RANK_SIZE)


def ranges_balanced_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.balanced_tiles(read_table(spark, base_dir, "payments_src", ["payment_id"]), "payment_id", TILES)


def ranges_balanced_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.approx_balanced_ranges(read_table(spark, base_dir, "payments_src", ["payment_id"]), "payment_id", TILES)


def _job_chunks(spark: SparkSession, base_dir: str, status: str, job_id: int, table: str) -> DataFrame:
    chunks = read_table(spark, base_dir, "chunk_runs")
    return chunks.where((F.col("job_id") == job_id) & (F.col("table_name") == table) & (F.lower("status") == status))


def resume_pending_job(spark: SparkSession, base_dir: str, job_id: int = JOB_ID, table: str = TABLE) -> DataFrame:
    """Copy the source rows outside every completed range; returns the rows that were still missing."""
    done = _job_chunks(spark, base_dir, "completed", job_id, table).select("pk_start", "pk_end")
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "updated_at"])
    out = new_work_dir(spark, "resume_pending")
    resume_copy(src, "account_id", done, out, job_id, table)
    return copied_rows(spark, out, src.schema)


def resume_copy(src: DataFrame, key: str, done: DataFrame, out: str, job_id: int, table: str, width: int = EQUAL_WIDTH, steps: int = 4) -> None:
    """Copy the rows outside all completed ranges, those of earlier runs over ``out`` included.

    The ranges are dealt to ``steps`` writes. When one is finished and counted, its ranges join the manifest as completed,
    with the folder that holds their rows; a folder that the manifest does not name comes from a write that was stopped.
    """
    spark = src.sparkSession
    manifest = os.path.join(out, "manifest")
    finished = done.unionByName(read_written(spark, manifest, MANIFEST_SCHEMA).select("pk_start", "pk_end"))
    pending = ranges.match_ranges(src, key, finished.checkpoint(), how="left_anti").withColumn("_range", chunk_id(F.col(key), width))
    for step in range(steps):
        part = os.path.join(out, "copied", uuid.uuid4().hex)
        write_table(pending.where(F.pmod("_range", F.lit(steps)) == step), part)
        written = spark.read.schema(pending.schema).parquet(part).groupBy("_range").agg(F.count(F.lit(1)).alias("rows_processed"))
        write_table(written.select(
            F.lit(job_id).cast("bigint").alias("job_id"), F.lit(table).alias("table_name"), (F.col("_range") * width).alias("pk_start"),
            (F.col("_range") * width + width - 1).alias("pk_end"), "rows_processed", F.lit("completed").alias("status"), F.lit(part).alias("folder")),
            manifest, mode="append")


def copied_rows(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished writes."""
    folders = [r.folder for r in read_written(spark, os.path.join(out, "manifest"), MANIFEST_SCHEMA).select("folder").distinct().collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def skip_ranges_job(spark: SparkSession, base_dir: str, job_id: int = JOB_ID, table: str = TABLE,
                    reason: str = SKIP_REASON) -> DataFrame:
    """Exclude failed ranges from the copy; mark them skipped with the reason and an audit row."""
    if reason is None or not str(reason).strip():
        raise ValueError("skipping ranges needs a reason")
    failed = _job_chunks(spark, base_dir, "failed", job_id, table)
    out = new_work_dir(spark, "skip_ranges")
    marked = failed.select("chunk_id", "job_id", "table_name", "pk_start", "pk_end", F.lit("skipped").alias("status"),
                           F.lit(reason).alias("skip_reason"))
    write_table(marked, os.path.join(out, "chunk_manifest_updates"))
    write_table(marked.agg(F.count(F.lit(1)).alias("chunks")).select(
        F.lit("chunk.skip").alias("action"), F.lit(str(job_id)).alias("resource_id"),
        F.to_json(F.struct("chunks", F.lit(reason).alias("reason"))).alias("new_value"),
        F.current_timestamp().alias("created_at")), os.path.join(out, "audit"))
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "updated_at"])
    return ranges.match_ranges(src, "account_id", failed, how="left_anti")


def rollback_ranges_job(spark: SparkSession, base_dir: str, job_id: int = JOB_ID, table: str = TABLE,
                        had_data: bool = True) -> DataFrame:
    """Undo a job's load: the target without the rows of its completed ranges, or empty if it was empty before the job."""
    tgt = read_table(spark, base_dir, "tgt_accounts")
    done = _job_chunks(spark, base_dir, "completed", job_id, table)
    return roll_back(tgt, "account_id", done, new_work_dir(spark, "rollback_ranges"), had_data)


def roll_back(tgt: DataFrame, key: str, done: DataFrame, out: str, had_data: bool = True) -> DataFrame:
    """``tgt``, read from files, without the rows in the ranges ``done``.

    Only files that hold such rows are written again, without them; all others stay part of the table as they are. The
    manifest in ``out`` lists the ranges, and ``replaced_files`` the files whose rows now stand in ``rewritten``.
    """
    spark = tgt.sparkSession
    write_table(done.select("chunk_id", "pk_start", "pk_end", F.lit("rolled_back").alias("status")), os.path.join(out, "manifest"))
    if not had_data:
        return tgt.limit(0)
    located = tgt.withColumn("_file", F.col("_metadata.file_path"))
    hit = ranges.match_ranges(located.select(key, "_file"), key, done).select("_file").distinct()
    write_table(hit, os.path.join(out, "replaced_files"))
    replaced = spark.read.parquet(os.path.join(out, "replaced_files"))
    left = ranges.match_ranges(located.join(replaced, "_file", "left_semi"), key, done, how="left_anti").select(*tgt.columns)
    write_table(left, os.path.join(out, "rewritten"))
    return located.join(replaced, "_file", "left_anti").select(*tgt.columns).unionByName(
        spark.read.schema(tgt.schema).parquet(os.path.join(out, "rewritten")))


def write_insert_ignore_job(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = accounts_target(read_src_accounts(spark, base_dir))
    target = read_table(spark, base_dir, "tgt_accounts").drop("migrated_at").distinct()
    out = new_work_dir(spark, "write_insert_ignore")
    write_table(writes.insert_ignore_counts(target, batch, "account_id"), os.path.join(out, "counts"))
    return writes.insert_ignore(target, batch, "account_id")


def write_replace_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = accounts_target(read_src_accounts(spark, base_dir))
    target = read_table(spark, base_dir, "tgt_accounts").drop("migrated_at").distinct()
    return writes.replace_range(target, batch, "account_id", REPLACE_LO, REPLACE_HI)


def write_strict_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = read_table(spark, base_dir, "src_accounts", ["account_id"])
    target = read_table(spark, base_dir, "tgt_accounts", ["account_id"])
    return writes.strict_conflicts(batch, target, "account_id")


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

SCAN_PK_RANGE_SQL = f"SELECT account_id, full_name, email, updated_at FROM src_accounts WHERE account_id BETWEEN {SCAN_LO} AND {SCAN_HI}"

RANGES_EQUAL_WIDTH_SQL = f"""
WITH lo AS (SELECT min(account_id) AS lo FROM src_accounts)
SELECT floor((account_id - lo) / {EQUAL_WIDTH})::BIGINT AS range_id,
       (lo + floor((account_id - lo) / {EQUAL_WIDTH}) * {EQUAL_WIDTH})::BIGINT AS pk_start,
       (lo + floor((account_id - lo) / {EQUAL_WIDTH}) * {EQUAL_WIDTH} + {EQUAL_WIDTH - 1})::BIGINT AS pk_end,
       count(*) AS rows, count(DISTINCT account_id) AS distinct_keys
FROM src_accounts, lo WHERE account_id IS NOT NULL GROUP BY ALL
"""

RANGES_ROW_NUMBER_SQL = f"""
WITH k AS (SELECT account_id, floor((row_number() OVER (ORDER BY account_id) - 1) / {RANK_SIZE})::BIGINT AS range_id
           FROM (SELECT DISTINCT account_id FROM src_accounts WHERE account_id IS NOT NULL))
SELECT range_id, min(k.account_id) AS pk_start, max(k.account_id) AS pk_end, count(DISTINCT k.account_id) AS keys, count(*) AS rows
FROM k JOIN src_accounts s ON s.account_id = k.account_id GROUP BY range_id
"""

RANGES_BALANCED_SQL = f"""
SELECT tile::INTEGER AS tile, min(payment_id) AS pk_start, max(payment_id) AS pk_end, count(*) AS rows
FROM (SELECT payment_id, ntile({TILES}) OVER (ORDER BY payment_id) AS tile FROM payments_src WHERE payment_id IS NOT NULL)
GROUP BY tile
"""

RESUME_PENDING_SQL = f"""
SELECT account_id, updated_at FROM src_accounts s WHERE NOT EXISTS (
  SELECT 1 FROM chunk_runs c WHERE c.job_id = {JOB_ID} AND c.table_name = '{TABLE}' AND lower(c.status) = 'completed'
    AND s.account_id BETWEEN c.pk_start AND c.pk_end)
"""

SKIP_RANGES_SQL = f"""
SELECT account_id, updated_at FROM src_accounts s WHERE NOT EXISTS (
  SELECT 1 FROM chunk_runs c WHERE c.job_id = {JOB_ID} AND c.table_name = '{TABLE}' AND lower(c.status) = 'failed'
    AND s.account_id BETWEEN c.pk_start AND c.pk_end)
"""

ROLLBACK_RANGES_SQL = f"""
SELECT * FROM tgt_accounts t WHERE NOT EXISTS (
  SELECT 1 FROM chunk_runs c WHERE c.job_id = {JOB_ID} AND c.table_name = '{TABLE}' AND lower(c.status) = 'completed'
    AND t.account_id BETWEEN c.pk_start AND c.pk_end)
"""

WRITE_INSERT_IGNORE_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
t AS (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts)
SELECT * FROM t UNION ALL SELECT * FROM copied WHERE account_id NOT IN (SELECT account_id FROM t)
"""

WRITE_REPLACE_RANGE_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
t AS (SELECT DISTINCT * EXCLUDE (migrated_at) FROM tgt_accounts)
SELECT * FROM t WHERE NOT (account_id BETWEEN {REPLACE_LO} AND {REPLACE_HI})
UNION ALL SELECT * FROM copied WHERE account_id BETWEEN {REPLACE_LO} AND {REPLACE_HI}
"""

WRITE_STRICT_CONFLICTS_SQL = """
SELECT account_id, count(*) AS batch_rows, account_id IN (SELECT account_id FROM tgt_accounts) AS in_target
FROM src_accounts WHERE account_id IS NOT NULL GROUP BY account_id
HAVING count(*) > 1 OR account_id IN (SELECT account_id FROM tgt_accounts)
"""
