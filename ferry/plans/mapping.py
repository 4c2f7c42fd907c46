"""Mapping jobs over the source tables: rename and cast, expressions, named transforms, date
text, lookups, cast rules, reject splitting, split and merge copies, and the pre-write check."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.dates import parse_date_multi, reformat_date_text
from ferry.operators import mapping
from ferry.operators.mapping import ColumnMap
from ferry.plans.accounts import ACCOUNTS_COPY_CTE, accounts_target, copy_accounts_frame, latest_per_key, read_src_accounts
from ferry.operators.masking import rules_from_table
from ferry.session import new_work_dir
from ferry.sources.sinks import write_split, write_table
from ferry.sources.tables import read_table

GENDER_LABELS = {"M": "Male", "F": "Female", "U": "Unknown"}

PAYMENTS_RENAME_CAST = [
    ColumnMap("id", "payment_id", cast="bigint"),
    ColumnMap("customer_id", "account_id", cast="bigint"),
    ColumnMap("amount", kind="expression", expression="round(amount, 2)", cast="decimal(18,2)"),
    ColumnMap("paid_on", "paid_at", cast="date"),
    ColumnMap("status", "status", cast="string"),
    ColumnMap("source_system", kind="constant", value="legacy"),
]

PAYMENTS_EXPRESSIONS = [
    ColumnMap("payment_id", "payment_id"),
    ColumnMap("amount_cents", kind="expression", expression="TRY_CAST(round(amount * 100) AS BIGINT)"),
    ColumnMap("is_refund", kind="expression", expression="amount < 0"),
    ColumnMap("paid_hour", kind="expression", expression="hour(paid_at)"),
]

PAYMENTS_NAMED = [
    ColumnMap("payment_id", "payment_id"),
    ColumnMap("currency", "currency", transforms=[("strip", {}), ("upper", {})]),
    ColumnMap("method", "method", transforms=[("coalesce", {"default": "unknown"}), ("lower", {})]),
    ColumnMap("memo", "memo", transforms=[("truncate", {"max_length": 20})]),
    ColumnMap("amount", "amount", transforms=[("abs", {}), ("round", {"decimals": 2})]),
]


def map_rename_cast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mapping.apply_mapping(read_table(spark, base_dir, "payments_src"), PAYMENTS_RENAME_CAST)


def map_expression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mapping.apply_mapping(read_table(spark, base_dir, "payments_src"), PAYMENTS_EXPRESSIONS)


def map_named_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mapping.apply_mapping(read_table(spark, base_dir, "payments_src"), PAYMENTS_NAMED)


def map_date_reformat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "birth_date"])
    return src.select("account_id", "birth_date", reformat_date_text(F.col("birth_date")).alias("birth_date_iso"))


def map_lookup_static_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "gender"])
    return mapping.apply_mapping(src, [
        ColumnMap("account_id", "account_id"), ColumnMap("gender", "gender"),
        ColumnMap("gender_label", "gender", kind="lookup", lookup=GENDER_LABELS, default=None),
    ])


def lookup_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left join of a deduplicated dimension; rows of the fact never multiply or drop.

    No broadcast hint: Spark broadcasts the dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with AQE splitting a hot key.
    """
    return fact.join(dim.select(key, *columns), key, "left")


def map_lookup_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    payments = read_table(spark, base_dir, "payments_src", ["payment_id", "account_id"])
    dim = latest_per_key(read_src_accounts(spark, base_dir), keep=["country_code"]).select("account_id", "country_code")
    return lookup_dimension(payments, dim, "account_id", ["country_code"]).select("payment_id", "account_id", "country_code")


def map_cast_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "balance_text", "status", "credit_limit"])
    return src.select(
        "account_id",
        mapping.cast_to_family(F.col("balance_text"), "int").alias("balance_int"),
        mapping.cast_to_family(F.col("balance_text"), "decimal", type="decimal(18,4)").alias("balance_dec"),
        mapping.to_bool(F.col("status"), mapping.TRUE_WORDS + ["active"]).alias("active_flag"),
        F.col("credit_limit").try_cast("int").alias("credit_limit_int"),
    )


def accounts_conversions() -> dict:
    return {
        "balance": ("balance_text", mapping.number_text(F.col("balance_text")).try_cast("decimal(18,2)")),
        "credit_limit": ("credit_limit", F.col("credit_limit").try_cast("int")),
        "birth_date": ("birth_date", parse_date_multi(F.col("birth_date"))),
    }


def map_with_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert in one pass; good and rejected rows land in one partitioned write, counts kept."""
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "balance_text", "credit_limit", "birth_date"])
    converted = mapping.with_rejects(src, accounts_conversions(), keep=["account_id"])
    out = new_work_dir(spark, "map_with_rejects")
    write_split(converted, F.size("errors") > 0, os.path.join(out, "rows"))
    written = spark.read.parquet(os.path.join(out, "rows"))
    write_table(written.groupBy("_outcome").count(), os.path.join(out, "counts"))
    return written.select("account_id", "balance", "credit_limit", "birth_date", "errors")


SPLIT_TARGETS = {
    "contacts": [ColumnMap("account_id", "account_id"), ColumnMap("email", "email"), ColumnMap("phone", "phone")],
    "profiles": [ColumnMap("account_id", "account_id"), ColumnMap("gender", "gender"),
                 ColumnMap("country_code", "country_code")],
}


def copy_split_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target table written with its own columns, then all read back together."""
    out = new_work_dir(spark, "copy_split_accounts")
    written = []
    for name, rows in mapping.split_table(read_table(spark, base_dir, "src_accounts"), SPLIT_TARGETS).items():
        path = write_table(rows, os.path.join(out, name))
        written.append(spark.read.schema(rows.schema).parquet(path).withColumn("target_table", F.lit(name)))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written)
    return both.select("target_table", "account_id", "email", "phone", "gender", "country_code")


def copy_merge_payments_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    payments = read_table(spark, base_dir, "payments_src", ["payment_id", "account_id", "amount", "paid_at"])
    accounts = latest_per_key(read_src_accounts(spark, base_dir), keep=["country_code"]).select("account_id", "full_name", "country_code")
    return mapping.merge_tables(
        {"payments_src": payments, "src_accounts": accounts},
        [("src_accounts", "account_id", "inner")],
        {"payments_src.payment_id": "payment_id", "payments_src.amount": "amount", "payments_src.paid_at": "paid_at",
         "src_accounts.full_name": "account_name", "src_accounts.country_code": "country"},
    )


def prewrite_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_src_accounts(spark, base_dir)
    rules = rules_from_table(read_table(spark, base_dir, "mask_rules"), "src_accounts")
    out = copy_accounts_frame(src, rules).where(F.col("_reject_reason").isNull())
    return mapping.prewrite_check(src, out, "account_id")


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

MAP_RENAME_CAST_SQL = """
SELECT payment_id AS id, account_id AS customer_id, try_cast(round(amount, 2) AS DECIMAL(18,2)) AS amount,
       cast(paid_at AS DATE) AS paid_on, status, 'legacy' AS source_system
FROM payments_src
"""

MAP_EXPRESSION_SQL = """
SELECT payment_id, try_cast(round(amount * 100) AS BIGINT) AS amount_cents, amount < 0 AS is_refund,
       cast(hour(paid_at) AS INTEGER) AS paid_hour
FROM payments_src
"""

MAP_NAMED_FUNCTIONS_SQL = r"""
SELECT payment_id, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       lower(coalesce(method, 'unknown')) AS method, left(memo, 20) AS memo, round(abs(amount), 2) AS amount
FROM payments_src
"""

_DATE_PARSE = ("coalesce(try_strptime(birth_date, '%Y-%m-%d'), try_strptime(birth_date, '%d/%m/%Y'), "
               "try_strptime(birth_date, '%m/%d/%Y'), try_strptime(birth_date, '%Y%m%d'))")

MAP_DATE_REFORMAT_SQL = f"""
SELECT account_id, birth_date, coalesce(strftime({_DATE_PARSE}, '%Y-%m-%d'), birth_date) AS birth_date_iso
FROM src_accounts
"""

MAP_LOOKUP_STATIC_SQL = """
SELECT account_id, gender,
       CASE lower(gender) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' WHEN 'u' THEN 'Unknown' END AS gender_label
FROM src_accounts
"""

MAP_LOOKUP_TABLE_SQL = f"""
WITH {ACCOUNTS_COPY_CTE}
SELECT p.payment_id, p.account_id, d.country_code FROM payments_src p LEFT JOIN dedup d ON p.account_id = d.account_id
"""

MAP_CAST_RULES_SQL = """
SELECT account_id,
       try_cast(trunc(try_cast(replace(balance_text, ',', '') AS DOUBLE)) AS BIGINT) AS balance_int,
       try_cast(replace(balance_text, ',', '') AS DECIMAL(18,4)) AS balance_dec,
       CASE WHEN status IS NULL THEN NULL ELSE lower(trim(status)) IN ('true', 'yes', '1', 'y', 'active') END AS active_flag,
       try_cast(credit_limit AS INTEGER) AS credit_limit_int
FROM src_accounts
"""

MAP_WITH_REJECTS_SQL = f"""
WITH c AS (
  SELECT account_id, balance_text, credit_limit AS cl, birth_date AS bd,
         try_cast(replace(balance_text, ',', '') AS DECIMAL(18,2)) AS balance,
         try_cast(credit_limit AS INTEGER) AS credit_limit,
         cast({_DATE_PARSE} AS DATE) AS birth_date
  FROM src_accounts)
SELECT account_id, balance, credit_limit, birth_date,
       list_sort(list_filter([CASE WHEN balance_text IS NOT NULL AND balance IS NULL THEN 'balance' END,
                  CASE WHEN cl IS NOT NULL AND credit_limit IS NULL THEN 'credit_limit' END,
                  CASE WHEN bd IS NOT NULL AND birth_date IS NULL THEN 'birth_date' END], lambda x: x IS NOT NULL)) AS errors
FROM c
"""

COPY_SPLIT_ACCOUNTS_SQL = """
SELECT 'contacts' AS target_table, account_id, email, phone, NULL::VARCHAR AS gender, NULL::VARCHAR AS country_code
FROM (SELECT DISTINCT account_id, email, phone FROM src_accounts)
UNION ALL
SELECT 'profiles', account_id, NULL, NULL, gender, country_code FROM (SELECT DISTINCT account_id, gender, country_code FROM src_accounts)
"""

COPY_MERGE_PAYMENTS_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS_COPY_CTE}
SELECT p.payment_id, p.amount, p.paid_at, d.full_name AS account_name, d.country_code AS country
FROM payments_src p JOIN dedup d ON p.account_id = d.account_id
"""

PREWRITE_CHECK_SQL = f"""
WITH {ACCOUNTS_COPY_CTE}
SELECT (SELECT count(*) FROM src_accounts) AS rows_in, (SELECT count(*) FROM copied) AS rows_out,
       (SELECT count(*) FILTER (WHERE account_id IS NULL) FROM copied) AS null_keys,
       (SELECT count(*) FILTER (WHERE account_id IS NULL) FROM copied) = 0
         AND (SELECT count(*) FROM copied) <= (SELECT count(*) FROM src_accounts) AS passed
"""
