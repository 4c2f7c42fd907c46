"""Copying many tables at once, each into its own layout, with the evidence of its data deciding about type changes."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.conversion import PlannedCast, cast_evidence
from ferry.session import run_apart
from ferry.sources.sinks import write_table

REPORT_SCHEMA = ("target_table string, status string, rows_read bigint, rows_written bigint, unsafe_columns array<string>, "
                 "lossy_columns array<string>, new_columns array<string>, error string")


@dataclass
class TableCopy:
    """One table to copy. ``read`` opens the source; ``renames`` maps target columns to source columns of another name."""

    target: str
    layout: T.StructType
    read: Callable[[], DataFrame]
    renames: dict[str, str] = field(default_factory=dict)
    confirm_lossy: bool = False


def copy_tables(spark: SparkSession, copies: list[TableCopy], out_dir: str, at_once: int = 4) -> DataFrame:
    """Copy every table into its own folder of ``out_dir``; one report row per table.

    A target column takes its renamed source column, else the one of the same name, else it is new and null. All rows are
    copied, repeats too. A table is ``refused``, and nothing written, if some value does not fit its new type (unsafe), or
    changes by it (lossy) without confirmation. The tables run as separate Spark jobs, ``at_once`` of them at a time; one
    that can't be read or written is ``failed`` with its error, and the others go on.
    """
    results = run_apart(spark, {c.target: partial(_copy, c, os.path.join(out_dir, c.target)) for c in copies}, at_once)
    rows = [(target, "failed", None, 0, [], [], [], str(r)) if isinstance(r, Exception) else r for target, r in results.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _copy(copy: TableCopy, path: str) -> tuple:
    source = copy.read()
    origin = {f.name: copy.renames.get(f.name, f.name) for f in copy.layout if copy.renames.get(f.name, f.name) in source.columns}
    missing = sorted(set(copy.renames.values()) - set(source.columns))
    if missing:
        raise ValueError(f"renamed source columns do not exist: {', '.join(missing)}")
    types = {f.name: f.dataType.simpleString() for f in copy.layout}
    changed = [t for t, s in origin.items() if source.schema[s].dataType.simpleString() != types[t]]
    labels = {}
    if changed:
        found = cast_evidence(source, [PlannedCast(origin[t], types[t]) for t in changed]).select("column_name", "target_type", "label").collect()
        by_cast = {(r.column_name, r.target_type): r.label for r in found}
        labels = {t: by_cast[origin[t], types[t]] for t in changed}
    unsafe, lossy = (sorted(t for t, label in labels.items() if label == kind) for kind in ("unsafe", "lossy"))
    new = sorted(set(types) - set(origin))
    rows = source.count()
    if unsafe or (lossy and not copy.confirm_lossy):
        return copy.target, "refused", rows, 0, unsafe, lossy, new, None
    write_table(source.select(*[(F.col(origin[t]) if t in origin else F.lit(None)).try_cast(kind).alias(t) for t, kind in types.items()]), path)
    return copy.target, "copied", rows, source.sparkSession.read.schema(copy.layout).parquet(path).count(), unsafe, lossy, new, None
