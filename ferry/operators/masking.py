"""Masking and pseudonymisation of personal columns, as one ``select`` over the whole table.

Rules are data: ``(column_name, strategy, config)``. Strategies:

* ``hash``            prefix + first ``length`` hex chars of sha256 / sha1 / md5 of the text
* ``redact``          a fixed text where the value is not null
* ``fixed_value``     a fixed text where the value is not null
* ``partial``         keep ``keep_start`` first and ``keep_end`` last characters, mask the middle
* ``encrypt``         AES-GCM with a key given at run time, base64 text; reversible
* ``nullify``         always null
* ``format_preserve`` every letter -> ``letter_char``, every digit -> ``digit_char`` (single pass)
* ``permute``         another id for each id, by a key given at run time; joins on masked ids still hold
* ``fake_*``          a synthetic value seeded by ``seed_column`` (see ``functions.synthetic``)

Deviations from a per-row masker, on purpose: an unknown strategy fails the job at plan time
instead of passing the value through unmasked, and a rule that cannot be applied never lets
unmasked rows reach the target (fail closed).
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import synthetic
from ferry.functions.hashing import permuted_id, pseudo_seed

KNOWN_STRATEGIES = {"hash", "redact", "partial", "encrypt", "nullify", "fixed_value", "format_preserve", "permute"}

# Private-use code points used as placeholders so the letter and digit passes never see each
# other's replacement characters.
_LETTER_MARK = "\ue000"
_DIGIT_MARK = "\ue001"


class MaskingError(ValueError):
    """A rule set that cannot be applied safely."""


@dataclass
class MaskRule:
    column: str
    strategy: str
    config: dict = field(default_factory=dict)

    @property
    def synthetic(self) -> bool:
        return self.strategy.startswith("fake_")


def is_known_strategy(strategy: str) -> bool:
    return strategy in KNOWN_STRATEGIES or strategy.startswith("fake_")


def mask_hash(c: Column, algorithm: str = "sha256", length: int = 16, prefix: str = "") -> Column:
    text = c.cast("string")
    if algorithm == "sha256":
        digest = F.sha2(text, 256)
    elif algorithm == "sha1":
        digest = F.sha1(text)
    elif algorithm == "md5":
        digest = F.md5(text)
    else:
        raise MaskingError(f"unknown hash algorithm {algorithm!r}")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(prefix), F.substring(digest, 1, int(length)))
    )


def mask_redact(c: Column, value: str = "[REDACTED]") -> Column:
    return F.when(c.isNotNull(), F.lit(value))


def mask_fixed(c: Column, value: str = "MASKED") -> Column:
    return F.when(c.isNotNull(), F.lit(str(value)))


def mask_partial(c: Column, keep_start: int = 2, keep_end: int = 4, mask_char: str = "*") -> Column:
    text = c.cast("string")
    n = F.char_length(text)
    keep = keep_start + keep_end
    middle = F.concat(
        F.left(text, F.lit(keep_start)),
        F.repeat(F.lit(mask_char), n - F.lit(keep)),
        F.right(text, F.lit(keep_end)),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).when(n <= keep, F.repeat(F.lit(mask_char), n)).otherwise(middle)


def mask_format_preserve(c: Column, letter_char: str = "X", digit_char: str = "9") -> Column:
    text = c.cast("string")
    marked = F.regexp_replace(F.regexp_replace(text, r"\p{Nd}", _DIGIT_MARK), r"\p{L}", _LETTER_MARK)
    return F.regexp_replace(F.regexp_replace(marked, _LETTER_MARK, letter_char), _DIGIT_MARK, digit_char)


def mask_nullify(c: Column, data_type: str = "string") -> Column:
    return F.lit(None).cast(data_type)


def key_column(key_b64: str) -> Column:
    """The key (base64) as binary, read from a table of one row, so that no query plan or log of plans shows it."""
    keys = SparkSession.active().createDataFrame([(bytearray(base64.b64decode(key_b64)),)], "secret binary")
    return keys.scalar()


def mask_encrypt(c: Column, key_b64: str) -> Column:
    """AES-GCM (random IV) of the text, base64; the key is 16/24/32 bytes given as base64."""
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.base64(F.aes_encrypt(c.cast("string"), key_column(key_b64), F.lit("GCM")))
    )


def unmask_encrypt(c: Column, key_b64: str) -> Column:
    return F.aes_decrypt(F.unbase64(c), key_column(key_b64), F.lit("GCM")).cast("string")


def mask_synthetic(df: DataFrame, rule: MaskRule) -> Column:
    seed_col = rule.config.get("seed_column") or rule.column
    if seed_col not in df.columns:
        raise MaskingError(f"seed column {seed_col!r} of rule on {rule.column!r} is missing")
    value = synthetic.generate(rule.strategy, pseudo_seed(F.col(seed_col)), rule.config)
    target_type = df.schema[rule.column].dataType.simpleString()
    if target_type == "string":
        return value.cast("string")
    return value.cast("string").try_cast(target_type)


def rule_expression(df: DataFrame, rule: MaskRule, encrypt_key_b64: str | None = None) -> Column:
    """Column expression replacing ``rule.column``; raises for unknown or unusable rules."""
    c = F.col(rule.column)
    cfg = rule.config
    s = rule.strategy
    if s == "hash":
        return mask_hash(c, cfg.get("algorithm", "sha256"), int(cfg.get("length", 16)), cfg.get("prefix", ""))
    if s == "redact":
        return mask_redact(c, cfg.get("value", "[REDACTED]"))
    if s == "fixed_value":
        return mask_fixed(c, cfg.get("value", "MASKED"))
    if s == "partial":
        return mask_partial(c, int(cfg.get("keep_start", 2)), int(cfg.get("keep_end", 4)), cfg.get("mask_char", "*"))
    if s == "format_preserve":
        return mask_format_preserve(c, cfg.get("letter_char", "X"), cfg.get("digit_char", "9"))
    if s == "nullify":
        return mask_nullify(c, df.schema[rule.column].dataType.simpleString())
    if s in ("encrypt", "permute"):
        if not encrypt_key_b64:
            raise MaskingError(f"rule on {rule.column!r} needs a key at run time")
        return mask_encrypt(c, encrypt_key_b64) if s == "encrypt" else permuted_id(c.cast("bigint"), key_column(encrypt_key_b64))
    if s.startswith("fake_"):
        return mask_synthetic(df, rule)
    raise MaskingError(f"unknown masking strategy {s!r} for column {rule.column!r}")


def validate_rules(df: DataFrame, rules: list[MaskRule]) -> list[MaskRule]:
    """Rules that apply to ``df``: those for absent columns are dropped, unknown strategies raise."""
    usable = []
    for rule in rules:
        if rule.column not in df.columns:
            continue
        if not is_known_strategy(rule.strategy):
            raise MaskingError(f"unknown masking strategy {rule.strategy!r} for column {rule.column!r}")
        usable.append(rule)
    return usable


def apply_rules(df: DataFrame, rules: list[MaskRule], encrypt_key_b64: str | None = None) -> DataFrame:
    """Mask rules first, then synthetic rules, all in one projection over the table."""
    usable = validate_rules(df, rules)
    ordered = [r for r in usable if not r.synthetic] + [r for r in usable if r.synthetic]
    replacements = {r.column: rule_expression(df, r, encrypt_key_b64) for r in ordered}
    if not replacements:
        return df
    return df.withColumns(replacements)


def rules_from_table(rules_df: DataFrame, table_name: str) -> list[MaskRule]:
    """Active rules of one table, read from a rules table (a few rows of configuration)."""
    rows = (
        rules_df.where((F.col("table_name") == table_name) & F.col("is_active"))
        .select("rule_id", "column_name", "strategy", "strategy_config")
        .orderBy("rule_id")
        .collect()
    )
    out = []
    for r in rows:
        try:
            cfg = json.loads(r["strategy_config"] or "{}")
        except json.JSONDecodeError as exc:
            raise MaskingError(f"rule {r['rule_id']} has a config that is not JSON") from exc
        out.append(MaskRule(r["column_name"], r["strategy"], cfg if isinstance(cfg, dict) else {}))
    return out


def masking_log(df: DataFrame, rules: list[MaskRule]) -> DataFrame:
    """Per (column, strategy): values masked and values skipped as null, in one aggregate.

    Synthetic strategies replace every row, nulls included, so all rows count as masked.
    """
    usable = validate_rules(df, rules)
    spark = df.sparkSession
    if not usable:
        return spark.createDataFrame([], "column_name string, strategy string, masked bigint, skipped bigint")
    aggs = []
    for i, r in enumerate(usable):
        if r.synthetic:
            aggs += [F.count(F.lit(1)).alias(f"m{i}"), F.lit(0).cast("bigint").alias(f"s{i}")]
        else:
            aggs += [F.count(F.col(r.column)).alias(f"m{i}"), F.count_if(F.col(r.column).isNull()).alias(f"s{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.strategy).alias("strategy"),
                 F.col(f"m{i}").cast("bigint").alias("masked"), F.col(f"s{i}").cast("bigint").alias("skipped"))
        for i, r in enumerate(usable)
    ]
    return wide.select(F.inline(F.array(*entries)))


def changed_columns(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Sorted names whose two sides differ (nulls equal), as an array."""
    flags = [F.when(~a.eqNullSafe(b), F.lit(name)) for name, a, b in pairs]
    return F.array_sort(F.array_compact(F.array(*flags)))
