"""Privacy jobs: masking strategies over the source tables, the rule-driven masking pass and its
log and preview, seeded pseudonyms that stay consistent across tables, and personal-data
discovery by column name and by the values themselves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import synthetic
from ferry.functions.hashing import pseudo_seed
from ferry.operators import masking
from ferry.operators.pii import FREE_TEXT_PATTERNS, PII_COLUMN_NAMES, PII_LIKE_PATTERNS, VALUE_PATTERNS
from ferry.operators import pii
from ferry.plans.accounts import ACCOUNTS_COPY_CTE, latest_per_key, read_src_accounts
from ferry.session import new_work_dir
from ferry.sources.sinks import write_table
from ferry.sources.tables import read_table

# Environment variable holding the base64 AES key for reversible masking (16, 24 or 32 bytes).
ENCRYPTION_KEY_ENV = "FERRY_ENCRYPTION_KEY"
PREVIEW_ROWS = 20
PREVIEW_COLUMNS = ["email", "phone", "ssn", "notes", "balance_text"]
PII_TABLES = ["src_accounts", "tgt_accounts", "payments_src", "audit_trail"]


def encryption_key() -> str:
    """Key from the environment; without one the job stops, as nobody could decrypt its result."""
    key = os.environ.get(ENCRYPTION_KEY_ENV)
    if not key:
        raise ValueError(f"set {ENCRYPTION_KEY_ENV} to a base64 key of 16, 24 or 32 bytes")
    return key


def mask_hash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "email"])
    return src.select("account_id", masking.mask_hash(F.col("email"), "sha256", 16, "").alias("email_masked"))


def mask_redact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "notes", "balance_text"])
    return src.select("account_id", masking.mask_redact(F.col("notes"), "[REDACTED]").alias("notes_masked"),
                      masking.mask_fixed(F.col("balance_text"), "0.00").alias("balance_masked"))


def mask_partial_job(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = read_table(spark, base_dir, "src_accounts", ["account_id", "phone"]).select(
        F.lit("src_accounts").alias("table_name"), F.col("account_id").alias("row_id"),
        masking.mask_partial(F.col("phone"), 2, 4, "*").alias("masked"))
    pay = read_table(spark, base_dir, "payments_src", ["payment_id", "card_number"]).select(
        F.lit("payments_src").alias("table_name"), F.col("payment_id").alias("row_id"),
        masking.mask_partial(F.col("card_number"), 0, 4, "X").alias("masked"))
    return acc.unionByName(pay)


def mask_encrypt_job(spark: SparkSession, base_dir: str, key_b64: str | None = None) -> DataFrame:
    pay = read_table(spark, base_dir, "payments_src", ["payment_id", "memo"])
    return pay.select("payment_id", masking.mask_encrypt(F.col("memo"), key_b64 or encryption_key()).alias("memo_enc"))


def mask_nullify_format_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id", "gender", "ssn"])
    return src.select("account_id", masking.mask_nullify(F.col("gender")).alias("gender_masked"),
                      masking.mask_format_preserve(F.col("ssn"), "X", "X").alias("ssn_masked"))


def _account_rules(spark: SparkSession, base_dir: str) -> list[masking.MaskRule]:
    return masking.rules_from_table(read_table(spark, base_dir, "mask_rules"), "src_accounts")


def mask_rule_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the rules, mask the whole table in one pass, write it and its masking log."""
    src = read_src_accounts(spark, base_dir)
    rules = _account_rules(spark, base_dir)
    masked = masking.apply_rules(src, rules, encryption_key())  # raises before anything is written
    out = new_work_dir(spark, "mask_rule_set")
    write_table(masked, os.path.join(out, "masked"))
    write_table(masking.masking_log(src, rules), os.path.join(out, "masking_log"))
    return spark.read.parquet(os.path.join(out, "masked"))


def mask_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return masking.masking_log(read_src_accounts(spark, base_dir), _account_rules(spark, base_dir))


def mask_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_src_accounts(spark, base_dir)
    # The keys are chosen first, so only their rows are deduplicated with all their columns.
    keys = src.select("account_id").distinct().orderBy("account_id").limit(PREVIEW_ROWS)
    first = latest_per_key(src.join(F.broadcast(keys), "account_id", "left_semi"))
    masked = masking.apply_rules(first, _account_rules(spark, base_dir), encryption_key())
    pairs = first.select("account_id", *[F.col(c).cast("string").alias(f"o_{c}") for c in PREVIEW_COLUMNS]).join(
        masked.select("account_id", *[F.col(c).cast("string").alias(f"m_{c}") for c in PREVIEW_COLUMNS]), "account_id")
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("original"), F.col(f"m_{c}").alias("masked"))
               for c in PREVIEW_COLUMNS]
    out = pairs.select("account_id", F.inline(F.array(*entries)))
    return out.withColumn("changed", ~F.col("original").eqNullSafe(F.col("masked")))


def pseudo_seed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id"])
    return src.select("account_id", pseudo_seed(F.col("account_id")).alias("seed"))


def pseudo_join_consistency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table is pseudonymised on its own; the join afterwards shows the names still line up."""
    rule = [masking.MaskRule("full_name", "fake_name", {"seed_column": "account_id"})]
    s = masking.apply_rules(read_table(spark, base_dir, "src_accounts", ["account_id", "full_name"]), rule)
    t = masking.apply_rules(read_table(spark, base_dir, "tgt_accounts", ["account_id", "full_name"]), rule)
    s1 = s.groupBy("account_id").agg(F.min("full_name").alias("src_fake"))
    t1 = t.groupBy("account_id").agg(F.min("full_name").alias("tgt_fake"))
    return s1.join(t1, "account_id").withColumn("equal", F.col("src_fake") == F.col("tgt_fake"))


def pseudo_generators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_table(spark, base_dir, "src_accounts", ["account_id"])
    seed = pseudo_seed(F.col("account_id"))
    return src.select(
        "account_id",
        synthetic.fake_integer(seed, 1, 999999).alias("fake_integer"),
        synthetic.fake_credit_card(seed).alias("fake_card"),
        synthetic.fake_email(seed).alias("fake_email"),
        synthetic.fake_dob(seed).alias("fake_dob"),
    )


def pii_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = {t: read_table(spark, base_dir, t) for t in ["src_accounts", "payments_src", "audit_trail"]}
    return pii.pii_columns(frames, threshold_pct=50.0)


def pii_free_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    notes = read_table(spark, base_dir, "src_accounts", ["notes"])
    memo = read_table(spark, base_dir, "payments_src", ["memo"])
    return pii.free_text_hits(notes, "src_accounts", "notes").unionByName(pii.free_text_hits(memo, "payments_src", "memo"))


def pii_unmasked_job(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = {t: read_table(spark, base_dir, t) for t in PII_TABLES}
    return pii.unmasked_pii_columns(frames, read_table(spark, base_dir, "mask_rules"))


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

_SEED = synthetic.seed_sql("account_id")


def _partial_sql(col: str, ks: int, ke: int, ch: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN length({col}) <= {ks + ke} THEN repeat('{ch}', length({col})) "
            f"ELSE left({col}, {ks}) || repeat('{ch}', length({col}) - {ks + ke}) || right({col}, {ke}) END")


_FORMAT_SSN = "regexp_replace(regexp_replace(ssn, '\\p{L}', 'X', 'g'), '\\p{Nd}', 'X', 'g')"

MASK_HASH_SQL = """
SELECT account_id, CASE WHEN email IS NULL THEN NULL ELSE '' || substr(sha256(email), 1, 16) END AS email_masked FROM src_accounts
"""

MASK_REDACT_SQL = """
SELECT account_id, CASE WHEN notes IS NOT NULL THEN '[REDACTED]' END AS notes_masked,
       CASE WHEN balance_text IS NOT NULL THEN '0.00' END AS balance_masked FROM src_accounts
"""

MASK_PARTIAL_SQL = f"""
SELECT 'src_accounts' AS table_name, account_id AS row_id, {_partial_sql('phone', 2, 4, '*')} AS masked FROM src_accounts
UNION ALL
SELECT 'payments_src', payment_id, {_partial_sql('card_number', 0, 4, 'X')} FROM payments_src
"""

MASK_NULLIFY_FORMAT_SQL = f"""
SELECT account_id, NULL::VARCHAR AS gender_masked, {_FORMAT_SSN} AS ssn_masked FROM src_accounts
"""

MASK_RULE_SET_SQL = f"""
SELECT account_id, {synthetic.fake_name_sql(_SEED)} AS full_name,
       CASE WHEN email IS NULL THEN NULL ELSE substr(sha256(email), 1, 16) END AS email,
       {_partial_sql('phone', 2, 4, '*')} AS phone, {_FORMAT_SSN} AS ssn, gender,
       strftime({synthetic.fake_date_sql(_SEED)}, '%Y-%m-%d') AS birth_date, country_code,
       CASE WHEN balance_text IS NOT NULL THEN '0.00' END AS balance_text, credit_limit, status, referrer_id,
       CASE WHEN notes IS NOT NULL THEN '[REDACTED]' END AS notes, created_at, updated_at
FROM src_accounts
"""

MASK_LOG_SQL = """
SELECT * FROM (VALUES ('email', 'hash'), ('full_name', 'fake_name'), ('ssn', 'format_preserve'), ('phone', 'partial'),
                      ('birth_date', 'fake_date'), ('notes', 'redact'), ('balance_text', 'fixed_value')) r(column_name, strategy)
JOIN (
  SELECT 'email' AS c, count(email) AS masked, count(*) - count(email) AS skipped FROM src_accounts
  UNION ALL SELECT 'full_name', count(*), 0 FROM src_accounts
  UNION ALL SELECT 'ssn', count(ssn), count(*) - count(ssn) FROM src_accounts
  UNION ALL SELECT 'phone', count(phone), count(*) - count(phone) FROM src_accounts
  UNION ALL SELECT 'birth_date', count(*), 0 FROM src_accounts
  UNION ALL SELECT 'notes', count(notes), count(*) - count(notes) FROM src_accounts
  UNION ALL SELECT 'balance_text', count(balance_text), count(*) - count(balance_text) FROM src_accounts
) n ON n.c = r.column_name
"""

MASK_PREVIEW_SQL = f"""
WITH {ACCOUNTS_COPY_CTE},
f AS (SELECT * FROM dedup ORDER BY account_id LIMIT {PREVIEW_ROWS}),
m AS (SELECT account_id,
        email AS o_email, CASE WHEN email IS NULL THEN NULL ELSE substr(sha256(email), 1, 16) END AS m_email,
        phone AS o_phone, {_partial_sql('phone', 2, 4, '*')} AS m_phone,
        ssn AS o_ssn, {_FORMAT_SSN} AS m_ssn,
        notes AS o_notes, CASE WHEN notes IS NOT NULL THEN '[REDACTED]' END AS m_notes,
        balance_text AS o_bal, CASE WHEN balance_text IS NOT NULL THEN '0.00' END AS m_bal FROM f)
SELECT account_id, column_name, original, masked, original IS DISTINCT FROM masked AS changed FROM (
  SELECT account_id, 'email' AS column_name, o_email AS original, m_email AS masked FROM m
  UNION ALL SELECT account_id, 'phone', o_phone, m_phone FROM m
  UNION ALL SELECT account_id, 'ssn', o_ssn, m_ssn FROM m
  UNION ALL SELECT account_id, 'notes', o_notes, m_notes FROM m
  UNION ALL SELECT account_id, 'balance_text', o_bal, m_bal FROM m)
"""

PSEUDO_SEED_SQL = f"SELECT account_id, {_SEED} AS seed FROM src_accounts"

PSEUDO_JOIN_CONSISTENCY_SQL = f"""
SELECT account_id, {synthetic.fake_name_sql(_SEED)} AS src_fake, {synthetic.fake_name_sql(_SEED)} AS tgt_fake, true AS equal
FROM (SELECT DISTINCT account_id FROM src_accounts WHERE account_id IN (SELECT account_id FROM tgt_accounts))
"""


def _value_pattern_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        for kind, pat in VALUE_PATTERNS.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS kind, "
                f"round(100.0 * count(*) FILTER (WHERE regexp_full_match({c}, '{pat}')) / nullif(count({c}), 0), 2) AS match_pct "
                f"FROM {table}")
    return "\nUNION ALL ".join(parts)


_STRING_COLUMNS = {
    "src_accounts": ["full_name", "email", "phone", "ssn", "gender", "birth_date", "country_code", "balance_text", "status", "notes"],
    "payments_src": ["currency", "method", "card_number", "memo", "status"],
    "audit_trail": ["action", "resource_type", "resource_id", "old_value", "new_value", "ip_address", "user_agent", "status", "error_msg"],
}
_ALL_COLUMNS = {
    "src_accounts": ["account_id", "full_name", "email", "phone", "ssn", "gender", "birth_date", "country_code", "balance_text",
                     "credit_limit", "status", "referrer_id", "notes", "created_at", "updated_at"],
    "payments_src": ["payment_id", "account_id", "amount", "currency", "paid_at", "method", "card_number", "memo", "status"],
    "audit_trail": ["audit_id", "tenant_id", "user_id", "action", "resource_type", "resource_id", "old_value", "new_value",
                    "ip_address", "user_agent", "status", "error_msg", "created_at"],
}
_NAME_ROWS = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', 'name', NULL::DOUBLE" for t, cols in _ALL_COLUMNS.items() for c in cols if c.lower() in PII_COLUMN_NAMES)

PII_COLUMNS_SQL = f"""
SELECT * FROM ({' UNION ALL '.join('(' + _value_pattern_sql(t, c) + ')' for t, c in _STRING_COLUMNS.items())}) WHERE match_pct >= 50
UNION ALL {_NAME_ROWS}
"""


def _free_text_sql(table: str, col: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{kind}' AS kind, "
        f"count(*) FILTER (WHERE len(regexp_extract_all({col}, '{pat}')) > 0) AS rows_with_hit, "
        f"coalesce(sum(len(regexp_extract_all({col}, '{pat}'))), 0)::BIGINT AS matches FROM {table}"
        for kind, pat in FREE_TEXT_PATTERNS.items())


PII_FREE_TEXT_SQL = f"{_free_text_sql('src_accounts', 'notes')} UNION ALL {_free_text_sql('payments_src', 'memo')}"

_UNMASKED_ALL = {**_ALL_COLUMNS, "tgt_accounts": ["account_id", "full_name", "email", "country_code", "balance", "status",
                                                   "created_at", "migrated_at"]}
_LIKE_ANY = " OR ".join(f"lower(column_name) LIKE '{p}'" for p in PII_LIKE_PATTERNS)
PII_UNMASKED_SQL = f"""
WITH cols AS (SELECT * FROM (VALUES {', '.join(f"('{t}', '{c}')" for t in PII_TABLES for c in _UNMASKED_ALL[t])}) v(table_name, column_name)),
pii AS (SELECT * FROM cols WHERE {_LIKE_ANY}),
covered AS (SELECT table_name, column_name FROM mask_rules WHERE is_active AND
  (strategy IN ('hash', 'redact', 'partial', 'encrypt', 'nullify', 'fixed_value', 'format_preserve') OR strategy LIKE 'fake\\_%' ESCAPE '\\'))
SELECT table_name, column_name FROM pii ANTI JOIN covered USING (table_name, column_name)
"""
