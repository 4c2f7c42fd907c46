"""Column mapping: a list of small specs compiled into one ``select`` over the source.

Kinds of column map:

* ``direct``     source column, optionally cast (``try_cast``: a value the type cannot hold is null)
* ``constant``   a literal
* ``expression`` a Spark SQL expression text or a ``Column`` built by the caller
* ``named``      a named transform from ``NAMED_TRANSFORMS`` applied to the source column
* ``lookup``     a static dictionary, case-insensitive by default, with a default for misses

Only mapped columns are in the output. Deviations from a per-row Python mapper, on purpose:
expressions are SQL, not evaluated Python; a value that fails a cast becomes null and the row
can be sent to rejects with the failing column names (``with_rejects``), because a column has
one type and cannot keep the original text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.dates import parse_date_multi, reformat_date_text
from ferry.functions.text import round_half_up, strip_ws
from ferry.operators.conversion import check_mapping_types

# Texts that read as true for a boolean target (compared after trim and lower case).
TRUE_WORDS = ["true", "yes", "1", "y"]


def to_bool(c: Column, true_words: list[str] | None = None) -> Column:
    """Boolean from text: true for the listed words (trimmed, lower case), false otherwise, null stays null."""
    words = true_words or TRUE_WORDS
    text = F.lower(F.trim(c.cast("string")))
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(text.isin(*words))


def number_text(c: Column) -> Column:
    """Number text with thousands separators removed."""
    return F.regexp_replace(c.cast("string"), ",", "")


def cast_to_family(c: Column, family: str, **kw) -> Column:
    """Cast rules by target family; a value that does not convert gives null.

    int: commas removed, read as a number, truncated toward zero; decimal: commas removed;
    bool: the true-word rule; date: the accepted date formats; datetime: timestamp text.
    """
    if family == "int":
        return number_text(c).try_cast("double").try_cast(kw.get("type", "bigint"))
    if family == "decimal":
        return number_text(c).try_cast(kw.get("type", "decimal(18,4)"))
    if family == "float":
        return number_text(c).try_cast("double")
    if family == "bool":
        return to_bool(c, kw.get("true_words"))
    if family == "date":
        return parse_date_multi(c.cast("string"))
    if family == "datetime":
        return c.cast("string").try_cast("timestamp_ntz")
    if family == "string":
        return c.cast("string")
    raise ValueError(f"unknown target family {family!r}")


def _truncate(c: Column, max_length: int = 255) -> Column:
    return F.left(c.cast("string"), F.lit(int(max_length)))


NAMED_TRANSFORMS: dict[str, Callable[..., Column]] = {
    "upper": lambda c, **_: F.upper(c),
    "lower": lambda c, **_: F.lower(c),
    "strip": lambda c, **_: strip_ws(c),
    "int": lambda c, **_: cast_to_family(c, "int"),
    "float": lambda c, **_: cast_to_family(c, "float"),
    "str": lambda c, **_: c.cast("string"),
    "bool": lambda c, **_: to_bool(c),
    "truncate": lambda c, max_length=255, **_: _truncate(c, max_length),
    "date_format": lambda c, **_: reformat_date_text(c.cast("string")),
    "coalesce": lambda c, default=None, **_: F.coalesce(c, F.lit(default)),
    "abs": lambda c, **_: F.abs(c),
    "round": lambda c, decimals=2, **_: round_half_up(c, int(decimals)),
}


def static_lookup(c: Column, mapping: dict[str, str], default=None, case_insensitive: bool = True) -> Column:
    """Translate through a small fixed dictionary; null or miss gives ``default``."""
    keys = {(k.lower() if case_insensitive else k): v for k, v in mapping.items()}
    m = F.create_map(*[x for k, v in keys.items() for x in (F.lit(k), F.lit(v))])
    probe = F.lower(c) if case_insensitive else c
    return F.coalesce(F.element_at(m, probe), F.lit(default))


@dataclass
class ColumnMap:
    target: str
    source: str | None = None
    kind: str = "direct"
    cast: str | None = None
    value: object = None
    expression: str | Column | None = None
    transforms: list[tuple[str, dict]] = field(default_factory=list)
    lookup: dict | None = None
    default: object = None

    def column(self) -> Column:
        if self.kind == "constant":
            out = F.lit(self.value)
        elif self.kind == "expression":
            out = F.expr(self.expression) if isinstance(self.expression, str) else self.expression
        elif self.kind == "lookup":
            out = static_lookup(F.col(self.source), self.lookup or {}, self.default)
        else:
            out = F.col(self.source)
            for name, params in self.transforms:
                if name not in NAMED_TRANSFORMS:
                    raise ValueError(f"unknown transform {name!r} for {self.target!r}")
                out = NAMED_TRANSFORMS[name](out, **(params or {}))
        if self.cast:
            out = out.try_cast(self.cast)
        return out.alias(self.target)


def apply_mapping(df: DataFrame, maps: list[ColumnMap]) -> DataFrame:
    """One projection; only mapped columns remain."""
    return df.select(*[m.column() for m in maps])


def with_rejects(df: DataFrame, conversions: dict[str, tuple[str, Column]], keep: list[str]) -> DataFrame:
    """Convert in one pass and list failed targets.

    ``conversions``: target name -> (source column name, converted Column). A target fails when
    its source is not null and the conversion is null. ``errors`` holds the sorted failed names.
    """
    cols = [F.col(k) for k in keep]
    flags = []
    for target, (source, conv) in conversions.items():
        cols.append(conv.alias(target))
        flags.append(F.when(F.col(source).isNotNull() & conv.isNull(), F.lit(target)))
    errors = F.array_sort(F.array_compact(F.array(*flags)))
    return df.select(*cols, errors.alias("errors"))


def split_table(df: DataFrame, targets: dict[str, list[ColumnMap]]) -> dict[str, DataFrame]:
    """1 -> N: the distinct rows of each target table, which holds its mapped columns only."""
    return {name: apply_mapping(df, maps).distinct() for name, maps in targets.items()}


def merge_tables(tables: dict[str, DataFrame], joins: list[tuple[str, str | list[str] | Column, str]],
                 mapping: dict[str, str]) -> DataFrame:
    """N -> 1: the first table, joined in order, then a ``table.column -> target`` projection.

    ``joins``: (table name, join condition or key column(s), how). Unknown mapped sources raise.
    """
    names = list(tables)
    out = tables[names[0]].alias(names[0])
    for name, on, how in joins:
        right = tables[name].alias(name)
        if isinstance(on, (str, list)):
            keys = [on] if isinstance(on, str) else on
            cond = None
            for k in keys:
                c = F.col(f"{names[0]}.{k}") == F.col(f"{name}.{k}")
                cond = c if cond is None else cond & c
            on = cond
        out = out.join(right, on, how)
    cols = []
    for qualified, target in mapping.items():
        table, _, column = qualified.partition(".")
        if table not in tables or column not in tables[table].columns:
            raise ValueError(f"mapped source {qualified!r} does not exist")
        cols.append(F.col(f"{table}.{column}").alias(target))
    return out.select(*cols)


def prewrite_check(batch_in: DataFrame, batch_out: DataFrame, key: str) -> DataFrame:
    """One row: rows in, rows out, null keys out, and whether the batch may be written."""
    i = batch_in.agg(F.count(F.lit(1)).alias("rows_in"))
    o = batch_out.agg(F.count(F.lit(1)).alias("rows_out"), F.count_if(F.col(key).isNull()).alias("null_keys"))
    return i.crossJoin(o).withColumn("passed", (F.col("null_keys") == 0) & (F.col("rows_out") <= F.col("rows_in")))


def copy_table(df: DataFrame, target_schema: str, mappings: dict[str, str] | None = None, confirm_lossy: bool = False) -> DataFrame:
    """Map a table onto a target schema: explicit ``target <- source`` pairs, else the same name.

    Target columns with no source are left out; every cast is classified first (unsafe raises,
    lossy raises unless confirmed), then one projection casts with ``try_cast``.
    """
    target = df.sparkSession.createDataFrame([], target_schema).schema
    pairs = {}
    for f in target.fields:
        src = (mappings or {}).get(f.name, f.name if f.name in df.columns else None)
        if src is not None:
            pairs[src] = (f.name, f.dataType.simpleString())
    check_mapping_types(df.schema, pairs, confirm_lossy=confirm_lossy)
    return df.select(*[F.col(src).try_cast(t).alias(tgt) for src, (tgt, t) in pairs.items()])
