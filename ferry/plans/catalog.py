"""Catalog jobs over the append-only profile snapshots: latest facts, side-by-side view, history,
stale keys, estate summary, growth between snapshots, appending new statistics and purging."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import json as J
from ferry.functions.text import round_half_up
from ferry.operators import profile
from ferry.operators.windows import latest_per_group, next_in_key, top_k_per_group
from ferry.plans.profiling import PROFILE_TABLE_STATS_SQL
from ferry.session import lasting_dir, new_work_dir
from ferry.sources.sinks import read_written, write_table
from ferry.sources.tables import MIGRATION_TABLES, read_declared

NOW = "2025-03-31 00:00:00"
CATALOG_TYPES = ["statistics", "distribution", "relationship", "lob_detection", "growth_rate"]
KEY = ["connection_id", "table_name", "catalog_type"]
HISTORY_LIMIT = 30
PURGE_TABLE = "accounts"
PURGE_CONNECTION = None
APPEND_CONNECTION = 1
APPEND_TTL_HOURS = 24
REFRESHED = {"accounts": "src_accounts", "payments": "payments_src", "accounts_copy": "tgt_accounts"}
GB = 1024 ** 3


def _now():
    return F.lit(NOW).cast("timestamp_ntz")


def latest_entries(catalog: DataFrame, only_fresh: bool, now) -> DataFrame:
    """Latest row per (connection, table, type) by computed_at then snapshot_id; fresh filter first."""
    src = catalog.where(F.col("expires_at").isNull() | (F.col("expires_at") > now)) if only_fresh else catalog
    return latest_per_group(src, KEY, ["computed_at", "snapshot_id"], ["data", "expires_at"]).select(
        *KEY, "snapshot_id", "data", "computed_at", "expires_at")


def catalog_latest_job(spark: SparkSession, base_dir: str, only_fresh: bool = True) -> DataFrame:
    return latest_entries(read_declared(spark, base_dir, "catalog_snapshots"), only_fresh, _now())


def catalog_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_entries(read_declared(spark, base_dir, "catalog_snapshots"), False, _now())
    return latest.groupBy("connection_id", "table_name").agg(
        *[F.max(F.when(F.col("catalog_type") == t, F.col("data"))).alias(t) for t in CATALOG_TYPES])


def catalog_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = read_declared(spark, base_dir, "catalog_snapshots")
    top = top_k_per_group(cat, KEY, [F.desc("computed_at"), F.desc("snapshot_id")], HISTORY_LIMIT, "position")
    return top.select(*KEY, F.col("position").cast("int"), "snapshot_id", "computed_at")


def catalog_stale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose latest entry has expired; an expired older entry behind a fresh one does not count."""
    latest = latest_entries(read_declared(spark, base_dir, "catalog_snapshots"), False, _now())
    return latest.where(F.col("expires_at").isNotNull() & (F.col("expires_at") <= _now())).select(*KEY, "expires_at")


def catalog_purge_job(spark: SparkSession, base_dir: str, table_name: str = PURGE_TABLE,
                      connection_id: int | None = PURGE_CONNECTION) -> DataFrame:
    """Write the catalog again without one table's entries (a new version of the catalog table)."""
    cat = read_declared(spark, base_dir, "catalog_snapshots")
    drop = F.col("table_name") == table_name
    if connection_id is not None:
        drop = drop & (F.col("connection_id") == connection_id)
    path = os.path.join(new_work_dir(spark, "catalog_purge"), "catalog_snapshots")
    write_table(cat.where(~drop), path)
    return spark.read.parquet(path)


def estate_summary(latest: DataFrame) -> DataFrame:
    """One row over the estate from the latest entry of every (connection, table, type).

    Facts of all catalog types are combined per table, so a table's size, long-column and growth
    facts are all seen (keeping only one entry per table would leave most flags empty).
    """
    v = J.parse(F.col("data"))
    facts = latest.groupBy("connection_id", "table_name").agg(
        F.max(F.when(F.col("catalog_type") == "statistics", J.field(v, "row_count", "bigint"))).alias("row_count"),
        F.max(F.when(F.col("catalog_type") == "statistics", J.field(v, "size_bytes", "bigint"))).alias("size_bytes"),
        F.max(F.when(F.col("catalog_type") == "lob_detection", J.field(v, "max_bytes", "bigint"))).alias("max_bytes"),
        F.max(F.when(F.col("catalog_type") == "growth_rate", J.field(v, "pct_per_month", "double"))).alias("pct_per_month"),
    )
    totals = facts.agg(
        F.count(F.lit(1)).alias("tables"), F.sum("row_count").cast("bigint").alias("total_rows"),
        round_half_up(F.sum("size_bytes") / F.lit(float(GB)), 3).alias("total_gb"),
        F.count_if(F.col("max_bytes") > 1_000_000).alias("lob_tables"),
        F.count_if(F.col("pct_per_month") > 10).alias("high_growth_tables"),
        F.count_if(F.col("size_bytes") >= 100 * GB).alias("big_tables"),
    )
    name = F.concat_ws("/", F.col("connection_id").cast("string"), F.col("table_name"))
    top = facts.where(F.col("size_bytes").isNotNull()).select(name.alias("name"), "size_bytes").orderBy(
        F.desc("size_bytes"), "name").limit(10)
    top_arr = top.agg(F.sort_array(F.collect_list(F.struct(-F.col("size_bytes"), F.col("name")))).alias("_t")).select(
        F.transform("_t", lambda s: s["name"]).alias("top10"))
    return totals.crossJoin(top_arr).select("tables", "total_rows", "total_gb", F.col("lob_tables").cast("bigint"),
                                            F.col("high_growth_tables").cast("bigint"), F.col("big_tables").cast("bigint"),
                                            F.coalesce("top10", F.array().cast("array<string>")).alias("top10"))


def catalog_estate_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return estate_summary(latest_entries(read_declared(spark, base_dir, "catalog_snapshots"), False, _now()))


def growth(catalog: DataFrame) -> DataFrame:
    """Growth between consecutive statistics snapshots of a table (each compared with the one before
    it, never with itself)."""
    v = J.parse(F.col("data"))
    kind = J.json_kind(J.field_type(v, "row_count"))
    stats = catalog.where((F.col("catalog_type") == "statistics") & kind.isin("integer", "number")).select(
        "snapshot_id", "connection_id", "table_name", "computed_at", J.field(v, "row_count", "double").cast("bigint").alias("row_count"))
    # Previous snapshot of the same table, found without sending one busy table to a single task.
    keyed = stats.withColumns({"_table": F.struct("connection_id", "table_name"),
                               "_pv": F.struct(F.col("row_count").alias("rc"), F.col("computed_at").alias("at"))})
    prev = next_in_key(keyed, "_table", ["computed_at", "snapshot_id"], "_pv", "_p", descending=True)
    prev = prev.withColumns({"_prev": F.col("_p.rc"), "_prev_at": F.col("_p.at")}).drop("_table", "_pv", "_p")
    after = prev.where(F.col("_prev_at").isNotNull())
    added = F.greatest(F.col("row_count") - F.col("_prev"), F.lit(0))
    days = F.greatest(F.floor(F.timestamp_diff("MICROSECOND", F.col("_prev_at"), F.col("computed_at")) / F.lit(86_400_000_000)), F.lit(1))
    rpd = round_half_up(added / days, 2)
    return after.select(
        "snapshot_id", "connection_id", "table_name", "row_count", added.cast("bigint").alias("added"),
        rpd.alias("rows_per_day"), round_half_up(rpd * 30, 2).alias("rows_per_month"),
        round_half_up(rpd * 90 + F.col("row_count"), 0).cast("double").alias("projected_90d"))


def profile_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth(read_declared(spark, base_dir, "catalog_snapshots"))


def lasting_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The given catalog entries and all that runs over these tables have appended since."""
    added = read_written(spark, lasting_dir(spark, "catalog", base_dir), MIGRATION_TABLES["catalog_snapshots"])
    return read_declared(spark, base_dir, "catalog_snapshots").unionByName(added)


def append_statistics(spark: SparkSession, base_dir: str, tables: dict[str, str], connection_id: int, now: Column, ttl_hours: int | None) -> DataFrame:
    """Scan ``tables`` (catalog name -> source table) and append one statistics entry for each; returns the new entries.

    New files join the catalog's folder; none is ever rewritten. Ids go on from the highest one in the catalog.
    """
    last = lasting_catalog(spark, base_dir).agg(F.max("snapshot_id")).first()[0] or 0
    stats = [profile.table_stats(read_declared(spark, base_dir, source), name) for name, source in sorted(tables.items())]
    expires = now + F.expr(f"INTERVAL {ttl_hours} HOURS") if ttl_hours is not None else F.lit(None).cast("timestamp_ntz")
    new_rows = [s.select(
        F.lit(last + i).cast("bigint").alias("snapshot_id"), F.lit(connection_id).cast("bigint").alias("connection_id"), "table_name",
        F.lit("statistics").alias("catalog_type"), F.to_json(F.struct("row_count", "avg_row_bytes", "size_bytes")).alias("data"),
        now.alias("computed_at"), expires.alias("expires_at")) for i, s in enumerate(stats, 1)]
    write_table(reduce(DataFrame.unionByName, new_rows), lasting_dir(spark, "catalog", base_dir), mode="append")
    return lasting_catalog(spark, base_dir).where(F.col("snapshot_id").between(last + 1, last + len(stats)))


def catalog_append_job(spark: SparkSession, base_dir: str, connection_id: int = APPEND_CONNECTION,
                       ttl_hours: int | None = APPEND_TTL_HOURS) -> DataFrame:
    """Append one statistics snapshot per profiled table to the catalog that lasts between runs."""
    return append_statistics(spark, base_dir, {t: t for t in ["src_accounts", "payments_src", "tgt_accounts"]}, connection_id, _now(), ttl_hours)


def catalog_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest statistics of each table; only tables without a fresh entry are scanned.

    Time stands at the newest given entry, so a second run finds everything fresh, scans nothing and returns the same.
    """
    given = read_declared(spark, base_dir, "catalog_snapshots").agg(F.min("connection_id"), F.max("computed_at").cast("string")).first()
    connection, now = given[0] or 0, F.coalesce(F.lit(given[1]).cast("timestamp_ntz"), F.localtimestamp())
    entry = (F.col("connection_id") == connection) & (F.col("catalog_type") == "statistics") & F.col("table_name").isin(*REFRESHED)

    def latest() -> DataFrame:
        return latest_entries(lasting_catalog(spark, base_dir).where(entry), False, now)

    fresh = {r.table_name for r in latest().where(F.col("expires_at").isNull() | (F.col("expires_at") > now)).select("table_name").collect()}
    stale = {name: source for name, source in REFRESHED.items() if name not in fresh}
    if stale:
        append_statistics(spark, base_dir, stale, connection, now, APPEND_TTL_HOURS)
    v = J.parse(F.col("data"))
    return latest().select("table_name", J.field(v, "row_count", "bigint").alias("row_count"), J.field(v, "size_bytes", "bigint").alias("size_bytes"),
                           "computed_at", "expires_at")


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

_LATEST = """(SELECT connection_id, table_name, catalog_type, snapshot_id, data, computed_at, expires_at FROM catalog_snapshots {where}
  QUALIFY row_number() OVER (PARTITION BY connection_id, table_name, catalog_type ORDER BY computed_at DESC, snapshot_id DESC) = 1)"""
_LATEST_ALL = _LATEST.format(where="")

CATALOG_LATEST_SQL = "SELECT * FROM " + _LATEST.format(where=f"WHERE expires_at IS NULL OR expires_at > TIMESTAMP '{NOW}'")

CATALOG_WIDE_SQL = "SELECT connection_id, table_name, " + ", ".join(
    f"max(CASE WHEN catalog_type = '{t}' THEN data END) AS {t}" for t in CATALOG_TYPES) + f" FROM {_LATEST_ALL} GROUP BY ALL"

CATALOG_HISTORY_SQL = f"""
SELECT connection_id, table_name, catalog_type, position::INTEGER AS position, snapshot_id, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY connection_id, table_name, catalog_type ORDER BY computed_at DESC, snapshot_id DESC) AS position
  FROM catalog_snapshots) WHERE position <= {HISTORY_LIMIT}
"""

CATALOG_STALE_SQL = f"SELECT connection_id, table_name, catalog_type, expires_at FROM {_LATEST_ALL} WHERE expires_at IS NOT NULL AND expires_at <= TIMESTAMP '{NOW}'"

CATALOG_PURGE_SQL = f"SELECT * FROM catalog_snapshots WHERE table_name <> '{PURGE_TABLE}'"

CATALOG_ESTATE_SUMMARY_SQL = f"""
WITH l AS {_LATEST_ALL},
f AS (SELECT connection_id, table_name,
        max(CASE WHEN catalog_type = 'statistics' AND json_valid(data) THEN TRY_CAST(data ->> '$.row_count' AS BIGINT) END) AS row_count,
        max(CASE WHEN catalog_type = 'statistics' AND json_valid(data) THEN TRY_CAST(data ->> '$.size_bytes' AS BIGINT) END) AS size_bytes,
        max(CASE WHEN catalog_type = 'lob_detection' AND json_valid(data) THEN TRY_CAST(data ->> '$.max_bytes' AS BIGINT) END) AS max_bytes,
        max(CASE WHEN catalog_type = 'growth_rate' AND json_valid(data) THEN TRY_CAST(data ->> '$.pct_per_month' AS DOUBLE) END) AS pct
      FROM l GROUP BY ALL),
t AS (SELECT list(name ORDER BY size_bytes DESC, name) AS top10 FROM (
        SELECT connection_id || '/' || table_name AS name, size_bytes FROM f WHERE size_bytes IS NOT NULL
        ORDER BY size_bytes DESC, name LIMIT 10))
SELECT count(*) AS tables, sum(row_count)::BIGINT AS total_rows, round(sum(size_bytes) / {float(GB)}, 3) AS total_gb,
       count(*) FILTER (WHERE max_bytes > 1000000) AS lob_tables, count(*) FILTER (WHERE pct > 10) AS high_growth_tables,
       count(*) FILTER (WHERE size_bytes >= {100 * GB}) AS big_tables, coalesce((SELECT top10 FROM t), []) AS top10
FROM f
"""

_REFRESHED = ", ".join(f"('{name}', '{source}')" for name, source in REFRESHED.items())
CATALOG_REFRESH_SQL = f"""
WITH p AS (SELECT min(connection_id) AS connection_id, max(computed_at) AS now FROM catalog_snapshots),
l AS (SELECT * FROM {_LATEST.format(where="WHERE catalog_type = 'statistics' AND connection_id = (SELECT connection_id FROM p)")}),
s AS ({PROFILE_TABLE_STATS_SQL})
SELECT r.name AS table_name, CASE WHEN fresh THEN TRY_CAST(l.data ->> '$.row_count' AS BIGINT) ELSE s.row_count END AS row_count,
       CASE WHEN fresh THEN TRY_CAST(l.data ->> '$.size_bytes' AS BIGINT) ELSE s.size_bytes END AS size_bytes,
       CASE WHEN fresh THEN l.computed_at ELSE p.now END AS computed_at,
       CASE WHEN fresh THEN l.expires_at ELSE p.now + INTERVAL {APPEND_TTL_HOURS} HOURS END AS expires_at
FROM (VALUES {_REFRESHED}) r(name, source) CROSS JOIN p JOIN s ON s.table_name = r.source LEFT JOIN l ON l.table_name = r.name,
     LATERAL (SELECT l.snapshot_id IS NOT NULL AND (l.expires_at IS NULL OR l.expires_at > p.now) AS fresh)
"""

PROFILE_GROWTH_SQL = """
WITH s AS (SELECT snapshot_id, connection_id, table_name, computed_at, TRY_CAST(data ->> '$.row_count' AS DOUBLE)::BIGINT AS row_count
           FROM catalog_snapshots WHERE catalog_type = 'statistics' AND json_valid(data)
             AND json_type(data, '$.row_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
p AS (SELECT *, lag(row_count) OVER w AS prev, lag(computed_at) OVER w AS prev_at FROM s
      WINDOW w AS (PARTITION BY connection_id, table_name ORDER BY computed_at, snapshot_id)),
g AS (SELECT *, greatest(row_count - prev, 0) AS added,
             greatest(floor((epoch_us(computed_at) - epoch_us(prev_at)) / 86400000000), 1) AS days FROM p WHERE prev_at IS NOT NULL)
SELECT snapshot_id, connection_id, table_name, row_count, added, round(added / days, 2) AS rows_per_day,
       round(round(added / days, 2) * 30, 2) AS rows_per_month, round(round(added / days, 2) * 90 + row_count, 0) AS projected_90d
FROM g
"""
