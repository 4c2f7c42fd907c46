"""The accounts copy: deduplicate, map, mask, quarantine, write and verify per key range.

Mapping rules of the accounts target layout:

* one row per ``account_id``: the latest ``updated_at`` wins; remaining ties prefer a null
  ``full_name``, then the greatest ``full_name`` (then the greatest remaining values, so the
  choice is deterministic). Done with ``max(struct(...))`` per key, which Spark pre-aggregates
  map-side instead of shuffling every row into a window.
* ``full_name`` stripped of outer white space, ``email`` lower case, ``country_code`` upper case,
  ``status`` stripped and lower case, ``balance`` = ``balance_text`` without commas as
  decimal(18,2) rounded half-up, ``created_at`` copied.
* a row whose ``balance_text`` is present but does not parse goes to quarantine with a reason.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import synthetic
from ferry.functions.text import strip_ws
from ferry.operators import masking, reconcile
from ferry.operators.conversion import check_mapping_types
from ferry.session import new_work_dir
from ferry.sources.sinks import read_written, write_split, write_table
from ferry.sources.tables import read_table, table_path

SRC_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("balance_text", T.StringType()),
    T.StructField("credit_limit", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("referrer_id", T.LongType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

TARGET_COLUMNS = ["account_id", "full_name", "email", "country_code", "balance", "status", "created_at"]
TARGET_SCHEMA = (
    "account_id bigint, full_name string, email string, country_code string, "
    "balance decimal(18,2), status string, created_at timestamp_ntz"
)
# Source column -> (target column, target type) of the accounts mapping.
ACCOUNTS_MAPPING = {
    "account_id": ("account_id", "bigint"),
    "full_name": ("full_name", "string"),
    "email": ("email", "string"),
    "country_code": ("country_code", "string"),
    "balance_text": ("balance", "decimal(18,2)"),
    "status": ("status", "string"),
    "created_at": ("created_at", "timestamp_ntz"),
}
CHECKSUM_COLUMNS = ["account_id", "full_name", "email", "country_code", "balance", "status"]


def read_src_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source extract with its declared schema (a file that disagrees fails the read)."""
    return spark.read.schema(SRC_ACCOUNTS_SCHEMA).parquet(table_path(base_dir, "src_accounts"))


def latest_per_key(df: DataFrame, key: str = "account_id", order_first: str = "updated_at",
                   null_preferred: str = "full_name", keep: list[str] | None = None) -> DataFrame:
    """One row per key by max(struct(order..., remaining columns)); see the module docstring.

    With ``keep``, only those columns (besides the key and ordering columns) are carried, so the
    scan reads nothing else — long text columns stay on disk when a lookup needs one code column.
    """
    if keep is not None:
        df = df.select(key, order_first, null_preferred, *[c for c in keep if c not in (key, order_first, null_preferred)])
    rest = [c for c in df.columns if c not in (key, order_first, null_preferred)]
    ordering = F.struct(
        F.col(order_first).alias("_o1"),
        F.col(null_preferred).isNull().alias("_o2"),
        F.col(null_preferred).alias("_o3"),
        *[F.col(c).alias(f"_r_{c}") for c in rest],
    )
    best = df.groupBy(key).agg(F.max(ordering).alias("_best"))
    cols = [F.col(key)]
    for c in df.columns:
        if c == key:
            continue
        src = {order_first: "_o1", null_preferred: "_o3"}.get(c, f"_r_{c}")
        cols.append(F.col(f"_best.{src}").alias(c))
    return best.select(*cols)


# Source columns that the target needs; long ones such as notes stay out of the deduplication.
MAPPED_SOURCE = ["email", "country_code", "balance_text", "status", "created_at"]


def parse_balance(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("decimal(18,2)")


def map_accounts(deduped: DataFrame) -> DataFrame:
    """Target layout plus ``_reject_reason`` (null for good rows)."""
    balance = parse_balance(F.col("balance_text"))
    return deduped.select(
        "account_id",
        strip_ws(F.col("full_name")).alias("full_name"),
        F.lower("email").alias("email"),
        F.upper("country_code").alias("country_code"),
        balance.alias("balance"),
        F.lower(strip_ws(F.col("status"))).alias("status"),
        "created_at",
        F.when(F.col("balance_text").isNotNull() & balance.isNull(),
               F.concat(F.lit("balance_text not a decimal(18,2): "), F.col("balance_text")))
        .alias("_reject_reason"),
    )


def accounts_target(src: DataFrame) -> DataFrame:
    """Deduplicated, mapped, unmasked good rows (the source side of every accounts check)."""
    return map_accounts(latest_per_key(src, keep=MAPPED_SOURCE)).where(F.col("_reject_reason").isNull()).select(*TARGET_COLUMNS)


def copy_accounts_frame(src: DataFrame, rules: list[masking.MaskRule], encrypt_key_b64: str | None = None) -> DataFrame:
    """Mapped and masked rows with ``_reject_reason``; raises before any write if a rule is unusable."""
    mapped = map_accounts(latest_per_key(src, keep=MAPPED_SOURCE))
    return masking.apply_rules(mapped, rules, encrypt_key_b64)


def copy_accounts(spark: SparkSession, src: DataFrame, rules: list[masking.MaskRule], out_dir: str,
                  chunk_size: int = 10_000, confirm_lossy: bool = False) -> dict[str, str]:
    """Run the whole copy into ``out_dir``: target, quarantine and per-range manifest folders."""
    check_mapping_types(src.schema, ACCOUNTS_MAPPING, confirm_lossy=confirm_lossy)
    staged, figures = reconcile.observed(copy_accounts_frame(src, rules), CHECKSUM_COLUMNS, F.col("_reject_reason").isNull())
    good, reject = write_split(staged, F.col("_reject_reason").isNotNull(), os.path.join(out_dir, "staged"))
    target = read_written(spark, good, TARGET_SCHEMA + ", _reject_reason string").select(*TARGET_COLUMNS)
    manifest = verify_copy(spark, target, figures.get, lambda: copy_accounts_frame(src, rules), out_dir, chunk_size)
    write_table(manifest.withColumn("table_name", F.lit("accounts")), os.path.join(out_dir, "manifest"))
    return {"target": good, "quarantine": reject, "manifest": os.path.join(out_dir, "manifest")}


def verify_copy(spark: SparkSession, target: DataFrame, figures: dict, remap: Callable[[], DataFrame], out_dir: str, chunk_size: int) -> DataFrame:
    """One row per key range of the written target with its check.

    The figures of the write prove the whole table. Only if they disagree with it is the source mapped again, to find the
    ranges at fault.
    """
    path = os.path.join(out_dir, "ranges")
    write_table(reconcile.written_ranges(target, "account_id", CHECKSUM_COLUMNS, chunk_size), path)
    ranges = spark.read.parquet(path)
    if reconcile.agrees(ranges, figures):
        return reconcile.manifest_of_ranges(ranges)
    expected = remap().where(F.col("_reject_reason").isNull())
    return reconcile.compare_chunk_checksums(expected, target, "account_id", CHECKSUM_COLUMNS, chunk_size)


def copy_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy src_accounts into the target layout with the table's active mask rules; returns the target."""
    src = read_src_accounts(spark, base_dir)
    rules = masking.rules_from_table(read_table(spark, base_dir, "mask_rules"), "src_accounts")
    paths = copy_accounts(spark, src, rules, new_work_dir(spark, "copy_accounts"))
    return read_written(spark, paths["target"], TARGET_SCHEMA + ", _reject_reason string").select(*TARGET_COLUMNS)


# The unmasked copy as DuckDB SQL (views named after the tables); other SQL checks build on it.
ACCOUNTS_COPY_CTE = r"""
dedup AS (
  SELECT * FROM src_accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, (full_name IS NULL) DESC,
    full_name DESC, email DESC NULLS LAST, phone DESC NULLS LAST, ssn DESC NULLS LAST, gender DESC NULLS LAST,
    birth_date DESC NULLS LAST, country_code DESC NULLS LAST, balance_text DESC NULLS LAST,
    credit_limit DESC NULLS LAST, status DESC NULLS LAST, referrer_id DESC NULLS LAST, notes DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
copied AS (
  SELECT account_id,
         regexp_replace(full_name, '^\s+|\s+$', '', 'g') AS full_name,
         lower(email) AS email,
         upper(country_code) AS country_code,
         try_cast(replace(balance_text, ',', '') AS DECIMAL(18,2)) AS balance,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
         created_at
  FROM dedup
  WHERE NOT (balance_text IS NOT NULL AND try_cast(replace(balance_text, ',', '') AS DECIMAL(18,2)) IS NULL)
)"""

COPY_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS_COPY_CTE}
SELECT account_id,
       {synthetic.fake_name_sql(synthetic.seed_sql("account_id"))} AS full_name,
       CASE WHEN email IS NULL THEN NULL ELSE substr(sha256(email), 1, 16) END AS email,
       country_code, balance, status, created_at
FROM copied
"""
