"""The end-to-end accounts migration with change capture, resumable at every step.

1. Initial load in key ranges. Ranges already in the manifest are skipped; the others are
   written in one job (partitioned by range, dynamic partition overwrite) and verified by count
   and checksum against the source before their manifest rows are appended.
2. Change replay: the loaded rows and the change log merge into a new state version by the
   last event per key (see ``operators.cdc``); merging again changes nothing. The log is read anew
   and replayed until the oldest event still missing is at most a few seconds old.
3. Writes on the source stop, and the events of the last seconds are replayed. The cutover gate
   opens only if the log, read once more, holds no event that was not applied.
4. The final target is written, and its rows are compared with the number of live keys that
   follows from the source and the log themselves.

A stop anywhere (the ``stop_after_ranges`` knob simulates one after some ranges) and a rerun
over the same work folder give the same final table as an uninterrupted run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import strip_ws
from ferry.operators import cdc, reconcile
from ferry.plans.accounts import MAPPED_SOURCE, latest_per_key, parse_balance, read_src_accounts
from ferry.plans.cdc import CDC_APPLY_SQL, FIELDS, KEY, account_events
from ferry.session import new_work_dir
from ferry.sources.sinks import read_written, write_table
from ferry.sources.tables import read_declared
from ferry.sources.versioned import VersionedTable

RANGE_SIZE = 100_000
MAX_LAG_SECONDS = 5.0
REPLAYS = 10
LOAD_COLUMNS = [KEY, *FIELDS, "country_code", "balance", "created_at", "_reject_reason", "_chunk"]
FINAL_COLUMNS = ["account_id", "full_name", "email", "country_code", "balance", "status", "created_at"]
MANIFEST_SCHEMA = "_chunk bigint, source_rows bigint, target_rows bigint, source_checksum string, target_checksum string, passed boolean"


def snapshot_for_load(src: DataFrame, range_size: int) -> DataFrame:
    snap = latest_per_key(src, keep=MAPPED_SOURCE)
    balance = parse_balance(F.col("balance_text"))
    return snap.select(
        KEY, *FIELDS, F.upper("country_code").alias("country_code"), balance.alias("balance"), "created_at",
        F.when(F.col("balance_text").isNotNull() & balance.isNull(), F.concat(F.lit("balance_text not a decimal(18,2): "), F.col("balance_text"))).alias("_reject_reason"),
        reconcile.chunk_id(F.col(KEY), range_size).alias("_chunk"))


def load_in_ranges(spark: SparkSession, snapshot: DataFrame, work: str, stop_after_ranges: int | None = None) -> bool:
    """Write and verify the ranges not yet in the manifest; returns True when every range is done."""
    manifest_path = os.path.join(work, "manifest")
    load_path = os.path.join(work, "load")
    done = read_written(spark, manifest_path, MANIFEST_SCHEMA).where("passed").select("_chunk").distinct()
    pending = snapshot.join(done, "_chunk", "left_anti")
    todo = pending.select("_chunk").distinct()
    if stop_after_ranges is not None:
        todo = todo.orderBy("_chunk").limit(stop_after_ranges)
    todo = todo.checkpoint()
    n_todo = todo.count()
    if n_todo == 0:
        return True
    batch = pending.join(todo, "_chunk", "left_semi")
    # Each range goes to one task; otherwise every task would write a file for every range.
    (batch.repartition("_chunk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_chunk").parquet(load_path))
    written = spark.read.parquet(load_path).join(todo, "_chunk", "left_semi")
    cols = [KEY, *FIELDS, "country_code", "balance"]
    check = reconcile.compare_chunk_checksums(batch.withColumn("_k", F.col("_chunk")), written.withColumn("_k", F.col("_chunk")),
                                              "_k", cols, 1).withColumnRenamed("chunk_id", "_chunk")
    write_table(check.select("_chunk", "source_rows", "target_rows", "source_checksum", "target_checksum", "passed"),
                manifest_path, mode="append")
    require_passed(read_written(spark, manifest_path, MANIFEST_SCHEMA).join(todo, "_chunk", "left_semi"))
    return stop_after_ranges is None or n_todo < stop_after_ranges


def require_passed(manifest: DataFrame) -> None:
    """Stop the run if a range was never verified with equal counts and checksums."""
    failed = manifest.groupBy("_chunk").agg(F.bool_or("passed").alias("passed")).where(~F.col("passed"))
    if not failed.isEmpty():
        raise RuntimeError(f"ranges differ from the source after the load, among them {failed.first()['_chunk']}")


def replay(spark: SparkSession, loaded: DataFrame, log: DataFrame, work: str) -> DataFrame:
    """Merge the change log into the loaded rows as the next state version (idempotent).

    The ids of its events are added to those applied once the version is complete.
    """
    table = VersionedTable(spark, os.path.join(work, "state"))
    state = table.latest_state()
    base = cdc.snapshot_rows(loaded.select(KEY, *FIELDS), KEY, FIELDS) if state is None else state
    events = account_events(log)
    merged = cdc.merge_state(base.unionByName(cdc.change_rows(events, KEY, FIELDS)), KEY, FIELDS)
    table.write_next(merged)
    write_table(events.where(~F.col("ok")).select("event_id", "reject_reason"), os.path.join(work, "cdc_rejects"))
    write_table(events.select("event_id").distinct(), os.path.join(work, "applied"), mode="append")
    return table.latest_state()


def cutover_check(spark: SparkSession, log: DataFrame, work: str, max_lag_seconds: float = MAX_LAG_SECONDS) -> DataFrame:
    """One row: account events of ``log`` not applied yet, the age of the oldest one, and whether cutover may happen."""
    applied = spark.read.schema("event_id bigint").parquet(os.path.join(work, "applied"))
    missing = log.where(F.col("table_name") == "accounts").join(applied, "event_id", "left_anti")
    age = F.timestamp_diff("MICROSECOND", F.min("captured_at"), F.localtimestamp()) / 1e6
    gate = missing.agg(F.count_distinct("event_id").alias("pending"), F.greatest(F.coalesce(age, F.lit(0.0)), F.lit(0.0)).alias("lag_seconds"))
    return gate.withColumn("ready", (F.col("pending") == 0) & (F.col("lag_seconds") <= max_lag_seconds))


def catch_up(spark: SparkSession, loaded: DataFrame, read_log: Callable[[], DataFrame], work: str, stop_source: Callable[[], None] | None,
             max_lag_seconds: float = MAX_LAG_SECONDS, replays: int = REPLAYS) -> DataFrame:
    """Replay until little is missing, stop the source, replay the rest and pass the gate; returns the state."""
    for _ in range(replays):
        state = replay(spark, loaded, read_log(), work)
        gate = cutover_check(spark, read_log(), work, max_lag_seconds).first()
        if gate["lag_seconds"] <= max_lag_seconds:
            break
    else:
        raise RuntimeError(f"cutover gate not passed: {gate['pending']} events pending after {replays} replays, the oldest for {gate['lag_seconds']:.0f} s")
    if stop_source is not None:
        stop_source()
    if stop_source is not None or gate["pending"]:
        state = replay(spark, loaded, read_log(), work)
    write_table(cutover_check(spark, read_log(), work, max_lag_seconds), os.path.join(work, "cutover_gate"))
    gate = spark.read.parquet(os.path.join(work, "cutover_gate")).first()
    if not gate["ready"]:
        raise RuntimeError(f"cutover gate not passed: {gate['pending']} events pending although the source has stopped")
    return state


def live_keys(snapshot: DataFrame, log: DataFrame) -> int:
    """Rows the target must have, from the source alone: its good keys and those of the log whose last event is no DELETE."""
    changes = cdc.change_rows(account_events(log), KEY, FIELDS)
    last = changes.groupBy(KEY).agg(F.max(F.struct("_pos", "_deleted")).alias("last")).select(KEY, F.col("last._deleted").alias("deleted"))
    keys = snapshot.select(KEY, F.col("_reject_reason").isNotNull().alias("rejected")).join(last, KEY, "full_outer")
    return keys.where(~F.coalesce("deleted", F.lit(False)) & ~F.coalesce("rejected", F.lit(False))).count()


def final_table(state: DataFrame, loaded: DataFrame) -> DataFrame:
    live = cdc.live_rows(state, KEY, FIELDS)
    static = loaded.select(KEY, "country_code", "balance", "created_at", "_reject_reason")
    j = live.join(static, KEY, "left").where(F.col("_reject_reason").isNull())
    return j.select(KEY, strip_ws(F.col("full_name")).alias("full_name"), F.lower("email").alias("email"), "country_code",
                    "balance", F.lower(strip_ws(F.col("status"))).alias("status"), "created_at")


def migrate_accounts(spark: SparkSession, src: DataFrame, log: DataFrame | Callable[[], DataFrame], work: str, range_size: int = RANGE_SIZE,
                     stop_after_ranges: int | None = None, stop_source: Callable[[], None] | None = None) -> DataFrame | None:
    """Run (or resume) the migration in ``work``; returns the final table, or None if stopped early.

    Give ``log`` as a function that opens it if it still grows, and ``stop_source`` to end the writes on the source.
    """
    read_log = log if callable(log) else lambda: log
    # Deduplicated once; the load, its checks and the final count all read the written rows.
    path = os.path.join(work, "snapshot", uuid.uuid4().hex)
    write_table(snapshot_for_load(src, range_size), path)
    snapshot = spark.read.parquet(path)
    if not load_in_ranges(spark, snapshot, work, stop_after_ranges):
        return None
    loaded = spark.read.parquet(os.path.join(work, "load"))
    state = catch_up(spark, loaded, read_log, work, stop_source)
    write_table(final_table(state, loaded), os.path.join(work, "final"))
    written = spark.read.parquet(os.path.join(work, "final"))
    found, expected = written.count(), live_keys(snapshot, read_log())
    if found != expected:
        raise RuntimeError(f"the final table has {found} rows, the source and its log give {expected}")
    return written


def full_migration_with_cdc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_src_accounts(spark, base_dir)
    return migrate_accounts(spark, src, lambda: read_declared(spark, base_dir, "change_log"), new_work_dir(spark, "full_migration_with_cdc"))


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

FULL_MIGRATION_WITH_CDC_SQL = CDC_APPLY_SQL.replace("SELECT account_id, full_name, email, status FROM dedup WHERE", """,
state AS (SELECT account_id, full_name, email, status FROM dedup WHERE""").replace(
    "FROM last WHERE op <> 'DELETE'\n", """FROM last WHERE op <> 'DELETE'),
static AS (SELECT account_id, upper(country_code) AS cc, TRY_CAST(replace(balance_text, ',', '') AS DECIMAL(18,2)) AS bal, created_at,
                  balance_text IS NOT NULL AND TRY_CAST(replace(balance_text, ',', '') AS DECIMAL(18,2)) IS NULL AS bad FROM dedup)
SELECT s.account_id, regexp_replace(s.full_name, '^\\s+|\\s+$', '', 'g') AS full_name, lower(s.email) AS email, st.cc AS country_code,
       st.bal AS balance, lower(regexp_replace(s.status, '^\\s+|\\s+$', '', 'g')) AS status, st.created_at
FROM state s LEFT JOIN static st USING (account_id) WHERE NOT coalesce(st.bad, false)
""")
