"""Before a copy: copying whole lists of tables with a report, and the policies that must pass first."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.table_copy import TableCopy, copy_tables
from ferry.plans.privacy import PII_UNMASKED_SQL, pii_unmasked_job
from ferry.plans.quality import QUALITY_SCAN_ACCOUNTS_SQL, quality_scan_accounts
from ferry.plans.schema import CAST_AUDIT_ALL_SQL, cast_audit_all_job
from ferry.session import new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import MIGRATION_TABLES, read_declared

AUDIT_LAYOUT = "audit_id bigint, action string, created_on date"


class PolicyRefused(RuntimeError):
    """A copy was not started because a policy found something."""


def copy_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy accounts, payments and the audit trail; returns what became of each table."""
    def planned(source: str, target: str, layout: str, **options) -> TableCopy:
        return TableCopy(target, T.StructType.fromDDL(layout), partial(read_declared, spark, base_dir, source), **options)

    out = new_work_dir(spark, "copy_tables")
    report = copy_tables(spark, [
        planned("src_accounts", "accounts", MIGRATION_TABLES["tgt_accounts"], renames={"balance": "balance_text"}),
        planned("payments_src", "payments", MIGRATION_TABLES["tgt_payments"]),
        planned("audit_trail", "audit_copy", AUDIT_LAYOUT, renames={"created_on": "created_at"}, confirm_lossy=True),
    ], out)
    write_table(report, os.path.join(out, "report"))
    return spark.read.schema(report.schema).parquet(os.path.join(out, "report")).drop("error")


def policy_gate(findings: dict[str, DataFrame]) -> DataFrame:
    """One row per policy with the number of its findings; ``can_proceed`` is true only if no policy has any."""
    counts = [found.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(policy).alias("policy"), "findings") for policy, found in findings.items()]
    gate = reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("findings") == 0)
    return gate.withColumn("can_proceed", F.min("passed").over(Window.partitionBy(F.lit(0))))


def start_if_allowed(gate: DataFrame, copy: Callable[[], DataFrame]) -> DataFrame:
    """Run ``copy`` only if every policy passed; otherwise name the policies that did not."""
    refused = [f"{r.policy} ({r.findings})" for r in gate.where(~F.col("passed")).orderBy("policy").collect()]
    if refused:
        raise PolicyRefused("copy not started: " + ", ".join(refused))
    return copy()


def preflight_gate_job(spark: SparkSession, base_dir: str, block_lossy: bool = False) -> DataFrame:
    """Whether policy allows the accounts copy: source quality, type changes and unmasked personal data."""
    refused_labels = ["unsafe", "lossy"] if block_lossy else ["unsafe"]
    return policy_gate({
        "data_quality": quality_scan_accounts(spark, base_dir).where(F.col("severity") == "error"),
        "forbidden_lossy_conversion": cast_audit_all_job(spark, base_dir).where(F.col("label").isin(refused_labels)),
        "require_masking_for_pii": pii_unmasked_job(spark, base_dir),
    })


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

PREFLIGHT_GATE_SQL = f"""
WITH gate AS (
  SELECT 'data_quality' AS policy, count(*) AS findings FROM ({QUALITY_SCAN_ACCOUNTS_SQL}) WHERE severity = 'error'
  UNION ALL SELECT 'forbidden_lossy_conversion', count(*) FROM ({CAST_AUDIT_ALL_SQL}) WHERE label = 'unsafe'
  UNION ALL SELECT 'require_masking_for_pii', count(*) FROM ({PII_UNMASKED_SQL}))
SELECT policy, findings, findings = 0 AS passed, (SELECT sum(findings) = 0 FROM gate) AS can_proceed FROM gate
"""

COPY_TABLES_SQL = """
WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE balance_text IS NOT NULL AND TRY_CAST(balance_text AS DECIMAL(18,2)) IS NULL) AS bad,
                  count(*) FILTER (WHERE TRY_CAST(balance_text AS DECIMAL(18,2))::VARCHAR <> balance_text) AS changed FROM src_accounts),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(18,2)) IS NULL) AS bad,
             count(*) FILTER (WHERE TRY_CAST(amount AS DECIMAL(18,2))::DOUBLE <> amount) AS changed FROM payments_src),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE created_at::DATE::TIMESTAMP <> created_at) AS changed FROM audit_trail),
r AS (
  SELECT 'accounts' AS target_table, n, bad > 0 OR changed > 0 AS refused, CASE WHEN bad > 0 THEN ['balance'] ELSE [] END AS unsafe_columns,
         CASE WHEN bad = 0 AND changed > 0 THEN ['balance'] ELSE [] END AS lossy_columns, ['migrated_at'] AS new_columns FROM a
  UNION ALL SELECT 'payments', n, bad > 0 OR changed > 0, CASE WHEN bad > 0 THEN ['amount'] ELSE [] END,
         CASE WHEN bad = 0 AND changed > 0 THEN ['amount'] ELSE [] END, ['migrated_at'] FROM p
  UNION ALL SELECT 'audit_copy', n, false, [], CASE WHEN changed > 0 THEN ['created_on'] ELSE [] END, [] FROM t)
SELECT target_table, CASE WHEN refused THEN 'refused' ELSE 'copied' END AS status, n AS rows_read, CASE WHEN refused THEN 0 ELSE n END AS rows_written,
       unsafe_columns, lossy_columns, new_columns FROM r
"""
