"""Schema matching from names and data: column correspondences, foreign-key discovery, and the
changelog between two versions of a table.

Value evidence is computed distributed: each side is unpivoted to distinct ``(column, value)``
pairs and the two sides are joined on the value, so containment of one column's values in
another's is one shuffle join over distinct values — no per-pair queries. Only the handful of
column-pair scores comes back to the driver for the greedy one-to-one assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import round_half_up
from ferry.operators.reconcile import row_diff

# Name pairs treated as the same concept when matching columns (our own small vocabulary).
NAME_ALIASES = {
    "balance": ["balance_text", "amount", "bal"],
    "email": ["email_address", "mail", "e_mail"],
    "full_name": ["name", "customer_name", "account_name"],
    "country_code": ["country", "country_iso"],
    "created_at": ["created", "creation_time"],
    "updated_at": ["modified_at", "last_modified"],
    "status": ["state"],
}
EXACT, ALIAS, AFFIX = 1.0, 0.92, 0.78


def name_similarity(a: str, b: str) -> float:
    """1 − edit distance / longer length, on lower-case names, 3 places."""
    a, b = a.lower(), b.lower()
    if not a and not b:
        return 1.0
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return round(1 - prev[-1] / max(len(a), len(b)), 3)


def name_score(a: str, b: str) -> float:
    la, lb = a.lower(), b.lower()
    if la == lb:
        return EXACT
    for k, vs in NAME_ALIASES.items():
        group = {k, *vs}
        if la in group and lb in group:
            return ALIAS
    if la.startswith(lb) or lb.startswith(la) or la.endswith(lb) or lb.endswith(la):
        return AFFIX
    return name_similarity(a, b)


def distinct_values(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Distinct (table, column, value text) over the listed columns, nulls dropped."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(entries)).where(F.col("value").isNotNull()).distinct().withColumn("table", F.lit(table))


def containment(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Per (child column, parent column): shared distinct values / distinct child values."""
    c = child.select(F.col("table").alias("c_table"), F.col("column").alias("c_column"), "value")
    p = parent.select(F.col("table").alias("p_table"), F.col("column").alias("p_column"), "value")
    sizes = c.groupBy("c_table", "c_column").agg(F.count(F.lit(1)).alias("c_distinct"))
    shared = c.join(p, "value").groupBy("c_table", "c_column", "p_table", "p_column").agg(F.count(F.lit(1)).alias("shared"))
    return shared.join(sizes, ["c_table", "c_column"]).withColumn("containment", F.col("shared") / F.col("c_distinct"))


def discover_foreign_keys(tables: dict[str, DataFrame], min_containment: float = 0.95) -> DataFrame:
    """Integer columns whose values are (almost) all found in another table's first (key) column."""
    parents, children = None, None
    for name, df in tables.items():
        key = df.columns[0]
        p = distinct_values(df, [key], name)
        parents = p if parents is None else parents.unionByName(p)
        cols = [f.name for f in df.schema.fields[1:] if isinstance(f.dataType, T.LongType)]
        if cols:
            c = distinct_values(df, cols, name)
            children = c if children is None else children.unionByName(c)
    scores = containment(children, parents).where(
        ~((F.col("c_table") == F.col("p_table")) & (F.col("c_column") == F.col("p_column"))))
    out = scores.where((F.col("containment") >= min_containment) & (F.col("shared") > 0))
    return out.select(F.concat_ws(".", "c_table", "c_column").alias("child"), F.concat_ws(".", "p_table", "p_column").alias("parent"),
                      round_half_up(F.col("containment"), 4).alias("containment"))


def match_columns(source: DataFrame, target: DataFrame, threshold: float = 0.60, name_weight: float = 0.5) -> DataFrame:
    """Greedy one-to-one column suggestions scored by name and by value overlap."""
    spark: SparkSession = source.sparkSession
    s_vals = distinct_values(source, source.columns, "source")
    t_vals = distinct_values(target, target.columns, "target")
    overlap = {(r.c_column, r.p_column): r.containment for r in containment(s_vals, t_vals).collect()}
    pairs = []
    for s in source.columns:
        for t in target.columns:
            ns = name_score(s, t)
            ov = float(overlap.get((s, t), 0.0))
            pairs.append((s, t, ns, round(ov, 4), round(name_weight * ns + (1 - name_weight) * ov, 4)))
    pairs.sort(key=lambda p: (-p[4], p[0], p[1]))
    used_s, used_t, chosen = set(), set(), []
    for p in pairs:
        if p[4] < threshold or p[0] in used_s or p[1] in used_t:
            continue
        used_s.add(p[0])
        used_t.add(p[1])
        chosen.append(p)
    return spark.createDataFrame(chosen, "source_column string, target_column string, name_score double, "
                                         "value_overlap double, score double")


def column_changes(old_cols: list[str], new_cols: list[str], min_similarity: float = 0.65) -> list[tuple[str, str]]:
    """column_added / column_dropped / column_renamed ('old->new', greedy by similarity)."""
    dropped = [c for c in old_cols if c not in new_cols]
    added = [c for c in new_cols if c not in old_cols]
    cands = sorted(((name_similarity(d, a), d, a) for d in dropped for a in added), key=lambda x: (-x[0], x[1], x[2]))
    renamed, used_d, used_a = [], set(), set()
    for sim, d, a in cands:
        if sim < min_similarity or d in used_d or a in used_a:
            continue
        used_d.add(d)
        used_a.add(a)
        renamed.append(("column_renamed", f"{d}->{a}"))
    return ([("column_added", a) for a in added if a not in used_a] + [("column_dropped", d) for d in dropped if d not in used_d]
            + renamed)


def snapshot_changelog(old: DataFrame, new: DataFrame, key: str, compare: list[str], old_columns: list[str] | None = None) -> DataFrame:
    """Rows and columns added, removed or changed; ``old_columns`` names all columns of the old version if ``old`` holds fewer."""
    diff = row_diff(old, new, key, [c for c in compare if c != key])
    kinds = {"missing": "row_removed", "extra": "row_added", "changed": "row_changed"}
    kind = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    rows = diff.select(kind.alias("kind"), F.col(key).cast("string").alias("item"))
    cols = old.sparkSession.createDataFrame(column_changes(old_columns or old.columns, new.columns), "kind string, item string")
    return rows.unionByName(cols)
