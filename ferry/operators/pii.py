"""Personal-data discovery over whole tables.

A column is flagged by its name, or by the share of its non-null values that look like
personal data (a full-value pattern). Free text is scanned with unanchored patterns, counting
rows with a hit and all non-overlapping matches. Every check is one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import round_half_up

# Whole-value patterns of personal data (ASCII digits).
VALUE_PATTERNS = {
    "email": r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$",
    "phone": r"^\+?[0-9\s\-()]{7,20}$",
    "ssn": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "credit_card": r"^[0-9]{4}[\s-]?[0-9]{4}[\s-]?[0-9]{4}[\s-]?[0-9]{4}$",
    "ip_address": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$",
}

# Column names that mark personal data by themselves (compared lower case, '-' read as '_').
PII_COLUMN_NAMES = {
    "email", "email_address", "mail", "e_mail",
    "phone", "phone_number", "mobile", "tel", "telephone",
    "ssn", "social_security", "sin", "tax_id",
    "credit_card", "card_number", "ccn", "cvv", "cvc",
    "password", "passwd", "pwd", "secret", "token",
    "dob", "date_of_birth", "birthdate", "birth_date",
    "address", "street", "city", "zip", "postal",
    "ip_address", "ip", "user_ip",
    "salary", "income", "wage",
    "passport", "license", "national_id",
}

# Name patterns (SQL LIKE, case-insensitive) a copy gate treats as personal data.
PII_LIKE_PATTERNS = ["%email%", "%phone%", "%ssn%", "%password%", "%credit%",
                     "%dob%", "%birth%", "%address%", "%passport%", "%license%"]

# Unanchored patterns for personal data inside free text.
FREE_TEXT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ip": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
    "card": r"[0-9]{4}([ -]?[0-9]{4}){3}",
    "phone": r"\+?[0-9][0-9 ()-]{6,18}[0-9]",
}

KNOWN_MASK_STRATEGIES = ["hash", "redact", "partial", "encrypt", "nullify", "fixed_value", "format_preserve"]


def _whole_value(pattern: str) -> str:
    inner = pattern[1:] if pattern.startswith("^") else pattern
    inner = inner[:-1] if inner.endswith("$") else inner
    return r"^(?:" + inner + r")\z"


def value_pattern_shares(df: DataFrame, table_name: str) -> DataFrame:
    """Per (string column, pattern kind): match_pct over non-null values, in one aggregate."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    schema = "table_name string, column_name string, kind string, match_pct double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs, entries = [], []
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        for j, (kind, pat) in enumerate(VALUE_PATTERNS.items()):
            aggs.append(F.count_if(F.col(c).rlike(_whole_value(pat))).alias(f"m{i}_{j}"))
            entries.append(F.struct(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                round_half_up(F.try_divide(100.0 * F.col(f"m{i}_{j}"), F.col(f"n{i}")), 2).alias("match_pct")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def name_flags(frames: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(frames.values())).sparkSession
    rows = [(t, c, "name", None) for t, df in frames.items() for c in df.columns
            if c.lower().replace("-", "_") in PII_COLUMN_NAMES]
    return spark.createDataFrame(rows, "table_name string, column_name string, kind string, match_pct double")


def pii_columns(frames: dict[str, DataFrame], threshold_pct: float = 50.0) -> DataFrame:
    out = name_flags(frames)
    for t, df in frames.items():
        out = out.unionByName(value_pattern_shares(df, t).where(F.col("match_pct") >= threshold_pct))
    return out


def free_text_hits(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Per pattern kind: rows with at least one hit and the total number of matches."""
    aggs, entries = [], []
    for j, (kind, pat) in enumerate(FREE_TEXT_PATTERNS.items()):
        n = F.size(F.regexp_extract_all(F.col(column), F.lit(pat), F.lit(0)))
        aggs += [F.count_if(n > 0).alias(f"r{j}"), F.coalesce(F.sum(F.when(F.col(column).isNotNull(), n)), F.lit(0)).alias(f"m{j}")]
        entries.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
                                F.col(f"r{j}").cast("bigint").alias("rows_with_hit"), F.col(f"m{j}").cast("bigint").alias("matches")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def unmasked_pii_columns(frames: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """PII-named columns that no active rule with a known strategy covers; empty lets a copy proceed."""
    spark = rules.sparkSession
    cols = spark.createDataFrame([(t, c) for t, df in frames.items() for c in df.columns],
                                 "table_name string, column_name string")
    likes = None
    for p in PII_LIKE_PATTERNS:
        cond = F.lower("column_name").like(p)
        likes = cond if likes is None else likes | cond
    covered = rules.where(F.col("is_active") & (F.col("strategy").isin(*KNOWN_MASK_STRATEGIES)
                                                | F.col("strategy").startswith("fake_"))).select("table_name", "column_name")
    return cols.where(likes).join(covered, ["table_name", "column_name"], "left_anti")
