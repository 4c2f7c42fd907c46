"""A test copy of accounts and payments: no personal data, and every payment still joins its account."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import synthetic
from ferry.operators import masking
from ferry.operators.masking import MaskRule
from ferry.plans.payments import CARD_RULE
from ferry.session import new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import read_declared

# Environment variable holding the base64 key that the replacement ids depend on. Copies made with one key fit together.
ID_KEY_ENV = "FERRY_ID_KEY"

_OF_ACCOUNT = {"seed_column": "account_id"}
ACCOUNT_RULES = [
    MaskRule("account_id", "permute"),
    MaskRule("referrer_id", "permute"),
    MaskRule("full_name", "fake_name", _OF_ACCOUNT),
    MaskRule("email", "fake_email", _OF_ACCOUNT),
    MaskRule("phone", "fake_phone", _OF_ACCOUNT),
    MaskRule("ssn", "fake_ssn", _OF_ACCOUNT),
    MaskRule("birth_date", "fake_dob", _OF_ACCOUNT),
    MaskRule("gender", "nullify"),
    MaskRule("notes", "nullify"),
]
PAYMENT_RULES = [MaskRule("account_id", "permute"), *CARD_RULE]
PAYMENT_COLUMNS = ["payment_id", "account_id", "account_name", "account_email", "amount", "currency", "method", "card_number", "status", "paid_at"]


def masked_test_copy(accounts: DataFrame, payments: DataFrame, id_key_b64: str, out_dir: str) -> dict[str, str]:
    """Write both test tables and their masking logs; returns the folders.

    All rules are checked before the first write, so a rule that can't be applied leaves nothing behind. Names and emails
    depend on the source id alone and are taken from the test accounts by the replaced id.
    """
    spark = accounts.sparkSession
    # Memos are free text and stay out; rows that differ in the memo only are still different payments.
    rows = payments.distinct().drop("memo")
    test_accounts = masking.apply_rules(accounts, ACCOUNT_RULES, id_key_b64)
    test_payments = masking.apply_rules(rows, PAYMENT_RULES, id_key_b64)
    paths = {name: os.path.join(out_dir, name) for name in ("accounts", "payments", "masking_log")}
    write_table(test_accounts, paths["accounts"])
    people = spark.read.parquet(paths["accounts"]).groupBy("account_id").agg(
        F.min("full_name").alias("account_name"), F.min("email").alias("account_email"))
    write_table(test_payments.join(people, "account_id", "left").select(*PAYMENT_COLUMNS), paths["payments"])
    log = masking.masking_log(accounts, ACCOUNT_RULES).withColumn("table_name", F.lit("accounts")).unionByName(
        masking.masking_log(rows, PAYMENT_RULES).withColumn("table_name", F.lit("payments")))
    write_table(log, paths["masking_log"])
    return paths


def masked_test_copy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The test payments, each with its test account."""
    key = os.environ.get(ID_KEY_ENV)
    if not key:
        raise ValueError(f"set {ID_KEY_ENV} to a base64 key; copies with the same key have the same ids")
    paths = masked_test_copy(read_declared(spark, base_dir, "src_accounts"), read_declared(spark, base_dir, "payments_src"),
                             key, new_work_dir(spark, "masked_test_copy"))
    return spark.read.parquet(paths["payments"])


# ---- Expected results as DuckDB SQL: all columns but the replaced id, which depends on the key ----------

MASKED_TEST_COPY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments_src)
SELECT payment_id,
       CASE WHEN a.account_id IS NOT NULL THEN {synthetic.fake_name_sql(synthetic.seed_sql("p.account_id"))} END AS account_name,
       amount, currency, method,
       CASE WHEN length(card_number) <= 4 THEN repeat('X', length(card_number))
            ELSE repeat('X', length(card_number) - 4) || right(card_number, 4) END AS card_number, status, paid_at
FROM p LEFT JOIN (SELECT DISTINCT account_id FROM src_accounts) a ON a.account_id = p.account_id
"""
