"""The payments copy: normalise, mask card numbers, report broken account references, write,
and verify per key range."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import strip_ws
from ferry.operators import masking, reconcile
from ferry.operators.masking import MaskRule
from ferry.session import new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import read_declared

CARD_RULE = [MaskRule("card_number", "partial", {"keep_start": 0, "keep_end": 4, "mask_char": "X"})]
COLUMNS = ["payment_id", "account_id", "amount", "currency", "paid_at", "method", "card_number", "memo", "status"]
RANGE_SIZE = 100_000


def map_payments(payments: DataFrame) -> DataFrame:
    rows = payments.distinct()
    return rows.select("payment_id", "account_id", "amount", F.upper(strip_ws(F.col("currency"))).alias("currency"),
                       "paid_at", F.lower("method").alias("method"), "card_number", "memo", "status")


def broken_references(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orphan and null account references of the copied rows (reported, never removed)."""
    keys = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    orphans = payments.where(F.col("account_id").isNotNull()).join(keys, "account_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("account_id").alias("orphan_keys"))
    nulls = payments.agg(F.count_if(F.col("account_id").isNull()).alias("null_rows"), F.count(F.lit(1)).alias("rows"))
    return orphans.crossJoin(nulls)


def copy_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    payments = read_declared(spark, base_dir, "payments_src")
    accounts = read_declared(spark, base_dir, "src_accounts")
    mapped = map_payments(payments)
    masked = masking.apply_rules(mapped, CARD_RULE)
    out = new_work_dir(spark, "copy_payments")
    write_table(masked, os.path.join(out, "target"))
    target = spark.read.parquet(os.path.join(out, "target"))
    write_table(broken_references(mapped, accounts), os.path.join(out, "fk_report"))
    write_table(masking.masking_log(mapped, CARD_RULE), os.path.join(out, "masking_log"))
    checks = reconcile.compare_chunk_checksums(masked, target, "payment_id", COLUMNS, RANGE_SIZE)
    write_table(checks.withColumn("table_name", F.lit("payments")), os.path.join(out, "manifest"))
    return target


COPY_PAYMENTS_SQL = r"""
SELECT payment_id, account_id, amount, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, paid_at,
       lower(method) AS method,
       CASE WHEN card_number IS NULL THEN NULL WHEN length(card_number) <= 4 THEN repeat('X', length(card_number))
            ELSE repeat('X', length(card_number) - 4) || right(card_number, 4) END AS card_number, memo, status
FROM (SELECT DISTINCT * FROM payments_src)
"""
