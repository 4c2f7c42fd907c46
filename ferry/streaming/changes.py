"""Continuous change replay: the change log as a stream, applied to the target in micro-batches.

The target is its newest complete snapshot and the changes since. Each micro-batch adds the last
version of every key that it touches (with its position, and a tombstone for deletes) under its
own id; readers merge by position, so a late event never overrides a later one.

Nothing that readers need is ever written over. A snapshot counts once it is complete, so a stop
while it is written leaves the older one, or none, and the next run writes it again. A batch that
stops half-way is not in the stream's checkpoint; it runs again and replaces what it had written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import cdc
from ferry.plans.cdc import FIELDS, KEY, account_events, start_snapshot
from ferry.session import new_work_dir
from ferry.sources.tables import MIGRATION_TABLES, read_declared
from ferry.sources.versioned import VersionedTable
from ferry.streaming.feed import BatchTable, feed_in_parts, feed_schema, read_feed, run_available

FEED_PARTS = 2
SNAPSHOT_EVERY = 50  # batches; between snapshots readers merge the changes of at most so many


class StateTable:
    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = VersionedTable(spark, os.path.join(path, "snapshots"))
        self.changes = BatchTable(spark, os.path.join(path, "changes"))
        self.rejected = BatchTable(spark, os.path.join(path, "quarantine"))

    def initialise(self, snapshot: DataFrame) -> None:
        if not self.snapshots.versions():
            self.snapshots.write_next(cdc.snapshot_rows(snapshot, KEY, FIELDS).withColumn("next_batch", F.lit(0).cast("bigint")))

    def next_batch(self) -> int:
        """The first batch that is not part of the newest snapshot."""
        first = self.snapshots.latest_state().select("next_batch").first()
        return first[0] if first else 0

    def merged(self) -> DataFrame:
        base = self.snapshots.latest_state().drop("next_batch")
        since = self.changes.rows(_ddl(base)).where(F.col("batch_id") >= self.next_batch()).drop("batch_id")
        return cdc.merge_state(base.unionByName(since), KEY, FIELDS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = account_events(batch)
        # Malformed events of this batch, with their reason.
        self.rejected.put(events.where(~F.col("ok")).select("event_id", "op", KEY, "reject_reason"), batch_id)
        self.changes.put(cdc.merge_state(cdc.change_rows(events, KEY, FIELDS), KEY, FIELDS), batch_id)
        if batch_id + 1 - self.next_batch() >= SNAPSHOT_EVERY:
            self.snapshots.write_next(self.merged().withColumn("next_batch", F.lit(batch_id + 1).cast("bigint")))

    def live(self) -> DataFrame:
        return cdc.live_rows(self.merged(), KEY, FIELDS)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def replay_stream(spark: SparkSession, snapshot: DataFrame, feed: str, work: str) -> DataFrame:
    """Start (or resume) the replay over everything in ``feed``; returns the live table."""
    state = StateTable(spark, os.path.join(work, "state"))
    state.initialise(snapshot)
    stream = read_feed(spark, feed, feed_schema(MIGRATION_TABLES["change_log"]))
    run_available(stream.writeStream.foreachBatch(state.apply_batch), os.path.join(work, "checkpoint"))
    return state.live()


def stream_cdc_apply_job(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_cdc_apply")
    for feed in feed_in_parts(read_declared(spark, base_dir, "change_log"), os.path.join(work, "feed"), FEED_PARTS):
        table = replay_stream(spark, start_snapshot(spark, base_dir), feed, work)
    return table
