"""Type-change evidence: what a planned cast really does to the data.

Name-only rules (``bigint -> int is lossy``) guess; here one aggregate over the data counts, per
planned cast, the non-null values that the target cannot hold (``failed``) and the values that do
not survive the round trip back unchanged (``changed``). The label follows the evidence:
``unsafe`` if anything fails, else ``lossy`` if anything changes, else ``safe``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import round_half_up

_INTEGRAL_RANK = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}


class CastRefused(ValueError):
    """A mapping holds a cast that is unsafe, or lossy without confirmation."""


def _family(type_name: str) -> str:
    t = type_name.lower()
    if t in _INTEGRAL_RANK:
        return "int"
    if t in ("float", "double"):
        return "float"
    if t.startswith("decimal"):
        return "decimal"
    if t.startswith("varchar") or t.startswith("char") or t == "string":
        return "string"
    if t in ("date", "timestamp", "timestamp_ntz"):
        return "datetime"
    if t == "boolean":
        return "bool"
    if t == "binary":
        return "binary"
    return "complex"


def classify_type_change(source: str, target: str) -> str:
    """Static class of a cast by type names: safe, lossy, checked (parse; rejects quarantined) or unsafe."""
    s, t = source.lower(), target.lower()
    if s == t:
        return "safe"
    fs, ft = _family(s), _family(t)
    if "complex" in (fs, ft):
        return "unsafe"
    if fs == "string":
        if ft == "string":
            return "lossy" if t.startswith("varchar") or t.startswith("char") else "safe"
        return "checked"
    if ft == "string":
        return "safe"
    if fs == ft == "int":
        return "safe" if _INTEGRAL_RANK[t] >= _INTEGRAL_RANK[s] else "lossy"
    if fs == "int" and ft in ("float", "decimal"):
        return "safe" if ft == "decimal" or s != "bigint" else "lossy"
    if fs in ("float", "decimal") and ft in ("int", "float", "decimal"):
        return "lossy"
    if fs == ft == "datetime":
        return "lossy" if t == "date" else "safe"
    if fs == "bool" and ft == "int":
        return "safe"
    return "unsafe"


def check_mapping_types(schema: T.StructType, mapping: dict[str, tuple[str, str]], confirm_lossy: bool = False) -> dict[str, str]:
    """Classify each mapped column; unsafe raises, lossy raises unless confirmed."""
    out = {}
    for src, (tgt, tgt_type) in mapping.items():
        if src not in schema.fieldNames():
            raise CastRefused(f"mapped source column {src!r} does not exist")
        label = classify_type_change(schema[src].dataType.simpleString(), tgt_type)
        if label == "unsafe":
            raise CastRefused(f"cast of {src!r} to {tgt}:{tgt_type} is unsafe")
        if label == "lossy" and not confirm_lossy:
            raise CastRefused(f"cast of {src!r} to {tgt}:{tgt_type} is lossy; confirm it to proceed")
        out[src] = label
    return out


@dataclass
class PlannedCast:
    column: str
    target_type: str
    # Optional: how the target value is produced and how it is read back for the round trip.
    convert: Column | None = None
    back: Column | None = None
    varchar_len: int | None = None


def cast_evidence(df: DataFrame, casts: list[PlannedCast]) -> DataFrame:
    """One aggregate over the table: per cast non_null, failed, changed, pass_pct and label."""
    aggs, entries = [], []
    for i, pc in enumerate(casts):
        v = F.col(pc.column)
        if pc.varchar_len is not None:
            failed = v.isNotNull() & (F.char_length(v) > pc.varchar_len)
            changed = F.lit(False)  # a value that fits is stored as it is
        else:
            converted = pc.convert if pc.convert is not None else v.try_cast(pc.target_type)
            back = pc.back if pc.back is not None else converted.try_cast(df.schema[pc.column].dataType.simpleString())
            failed = v.isNotNull() & converted.isNull()
            changed = v.isNotNull() & converted.isNotNull() & ~back.eqNullSafe(v)
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(failed).alias(f"f{i}"), F.count_if(changed).alias(f"c{i}")]
        entries.append(F.struct(
            F.lit(pc.column).alias("column_name"), F.lit(pc.target_type).alias("target_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"), F.col(f"f{i}").cast("bigint").alias("failed"),
            F.col(f"c{i}").cast("bigint").alias("changed"),
        ))
    wide = df.agg(*aggs)
    out = wide.select(F.inline(F.array(*entries)))
    return out.withColumns({
        "pass_pct": round_half_up(F.try_divide(100.0 * (F.col("non_null") - F.col("failed")), F.col("non_null")), 2),
        "label": F.when(F.col("failed") > 0, "unsafe").when(F.col("changed") > 0, "lossy").otherwise("safe"),
    })
