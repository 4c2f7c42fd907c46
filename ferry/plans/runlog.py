"""Run-log analytics over the chunk manifest, the job table and the service event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import round_half_up
from ferry.operators.windows import top_k_per_group
from ferry.sources.tables import read_declared

NOW = "2025-03-31 00:00:00"
WINDOW_NOW = "2025-03-30 23:45:00"
STALE_MINUTES = 15
PROBLEM_LIMIT = 50


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def _status():
    return F.lower(F.col("status"))


def _chunks(spark, base_dir):
    return read_declared(spark, base_dir, "chunk_runs")


def runlog_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _chunks(spark, base_dir)
    pos = F.when(F.col("duration_ms") > 0, F.col("duration_ms"))
    g = c.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total_chunks"),
        *[F.count_if(_status() == s).alias(s) for s in ["completed", "failed", "running", "pending", "skipped"]],
        F.sum("rows_processed").cast("bigint").alias("total_rows"), round_half_up(F.avg(pos), 2).alias("avg_ms"),
        F.max(pos).alias("max_ms"), F.min(pos).alias("min_ms"))
    return g.withColumn("success_pct", round_half_up(100.0 * F.col("completed") / F.col("total_chunks"), 2))


def runlog_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _chunks(spark, base_dir)
    jobs = read_declared(spark, base_dir, "migration_jobs").select("job_id")
    g = c.join(jobs, "job_id", "left_semi").groupBy("job_id", "table_name").agg(
        *[F.count_if(F.col("validation_status") == s).alias(s) for s in ["passed", "failed", "pending"]])
    return g.withColumn("overall_passed", (F.col("failed") == 0) & (F.col("pending") == 0))


def runlog_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _chunks(spark, base_dir).where((_status() == "completed") & (F.col("duration_ms") > 0))
    g = c.groupBy("job_id", "table_name").agg(F.sum("rows_processed").cast("bigint").alias("rows"),
                                              F.sum("duration_ms").cast("bigint").alias("ms"))
    g = g.withColumn("rows_per_sec", round_half_up(F.col("rows") / F.col("ms") * 1000, 2))
    return g.withColumn("job_rows_per_sec", round_half_up(F.sum("rows_per_sec").over(Window.partitionBy("job_id")), 2))


def runlog_live_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: chunk counts by state, progress, error rate and an ETA.

    Every chunk counts once: the worker count comes from the same grouped pass instead of a join
    to heartbeat rows, which would multiply the chunk counts by the number of heartbeats.
    """
    c = _chunks(spark, base_dir)
    g = c.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(_status() == s).alias(s) for s in ["completed", "failed", "pending"]],
        F.avg(F.when((_status() == "completed") & (F.col("duration_ms") > 0), F.col("duration_ms"))).alias("_avg_ms"),
        F.count_distinct(F.when(_status() == "running", F.col("worker_id"))).alias("_workers"))
    workers = F.greatest(F.col("_workers"), F.lit(1)).cast("bigint")
    return g.select(
        "job_id", "total", "completed", "failed", "pending",
        round_half_up(100.0 * F.col("completed") / F.col("total"), 2).alias("progress_pct"),
        round_half_up(100.0 * F.col("failed") / F.col("total"), 2).alias("error_rate_pct"),
        workers.alias("workers"),
        round_half_up(F.col("pending") * F.col("_avg_ms") / 1000 / workers, 1).alias("eta_seconds"))


def rolling_rps(chunks: DataFrame, k: int = 10) -> DataFrame:
    ok = chunks.where((F.lower("status") == "completed") & (F.col("rows_processed") > 0) & (F.col("duration_ms") > 0)
                      & F.col("completed_at").isNotNull())
    top = top_k_per_group(ok, ["job_id"], [F.desc("completed_at"), F.desc("chunk_id")], k, "_r")
    rps = F.col("rows_processed") / (F.col("duration_ms") / 1000.0)
    return top.groupBy("job_id").agg(F.count(F.lit(1)).cast("int").alias("chunks_used"),
                                     F.floor(F.avg(rps)).cast("bigint").alias("rolling_rps"))


def runlog_rolling_rps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_rps(_chunks(spark, base_dir))


def runlog_window_rps_job(spark: SparkSession, base_dir: str, now: str = WINDOW_NOW) -> DataFrame:
    c = _chunks(spark, base_dir)
    t = _ts(now)
    inside = (_status() == "completed") & (F.col("completed_at") > t - F.expr("INTERVAL 300 SECONDS")) & (F.col("completed_at") <= t)
    g = c.groupBy("job_id").agg(F.coalesce(F.sum(F.when(inside, F.col("rows_processed"))), F.lit(0)).cast("bigint").alias("rows"))
    return g.withColumn("rps", round_half_up(F.col("rows") / 300.0, 2))


def runlog_progress_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _chunks(spark, base_dir)
    jobs = read_declared(spark, base_dir, "migration_jobs").select("job_id", "total_rows")
    done = c.where(_status() == "completed").groupBy("job_id").agg(F.sum("rows_processed").alias("_done"))
    j = jobs.join(done, "job_id", "left").join(rolling_rps(c), "job_id", "left")
    rows_done = F.coalesce("_done", F.lit(0)).cast("bigint")
    remaining = F.greatest(F.col("total_rows") - rows_done, F.lit(0)).cast("bigint")
    return j.select(
        "job_id", rows_done.alias("rows_done"),
        F.least(round_half_up(F.try_divide(100.0 * rows_done, F.col("total_rows")), 2), F.lit(100.0)).alias("completion_pct"),
        remaining.alias("rows_remaining"),
        F.when(F.col("rolling_rps") > 0, round_half_up(remaining / F.col("rolling_rps"), 1)).alias("eta_seconds"))


def runlog_status_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _chunks(spark, base_dir).groupBy(F.col("job_id").cast("string").alias("group_key"), _status().alias("status")).count()
    j = read_declared(spark, base_dir, "migration_jobs").groupBy(
        F.concat_ws("->", "source_engine", "target_engine").alias("group_key"), F.col("status")).count()
    return c.select(F.lit("chunk").alias("level"), "group_key", "status", "count").unionByName(
        j.select(F.lit("job").alias("level"), "group_key", "status", "count"))


def runlog_problems_job(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    c = _chunks(spark, base_dir)
    stale_before = _ts(now) - F.expr(f"INTERVAL {STALE_MINUTES} MINUTES")
    problem = (F.when(_status() == "failed", "failed")
               .when((_status() == "running") & (F.col("last_heartbeat").isNull() | (F.col("last_heartbeat") < stale_before)), "stale")
               .when(F.col("retry_count") >= 3, "high_retries"))
    order = F.when(F.col("problem") == "failed", 0).when(F.col("problem") == "stale", 1).otherwise(2)
    p = c.withColumn("problem", problem).where(F.col("problem").isNotNull())
    top = p.orderBy(order, F.desc("retry_count"), "chunk_id").limit(PROBLEM_LIMIT)
    w = Window.orderBy(order, F.desc("retry_count"), "chunk_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "chunk_id", "job_id", "problem", "retry_count")


def runlog_worker_liveness_job(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    ev = read_declared(spark, base_dir, "bus_events")
    t = _ts(now)
    hb = ev.where((F.col("event_type") == "worker.heartbeat") & (F.col("published_at") <= t))
    last = hb.groupBy(F.col("resource_id").alias("worker")).agg(F.max("published_at").alias("last_seen"))
    last = last.withColumn("state", F.when(F.col("last_seen") < t - F.expr(f"INTERVAL {STALE_MINUTES} MINUTES"), "OFFLINE").otherwise("ONLINE"))
    totals = last.agg(F.count_if(F.col("state") == "ONLINE").alias("active_workers"), F.count(F.lit(1)).alias("total_workers"))
    return last.crossJoin(totals)


def runlog_benchmark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = read_declared(spark, base_dir, "migration_jobs").where(F.col("status").isin("completed", "failed")).select("job_id")
    c = _chunks(spark, base_dir)
    ok = (_status() == "completed") & (F.col("rows_processed") > 0) & (F.col("duration_ms") > 0)
    rps = F.when(ok, F.col("rows_processed") * 1000.0 / F.col("duration_ms"))
    g = c.groupBy("job_id").agg(
        round_half_up(F.avg(rps), 2).alias("avg_rps"), round_half_up(F.max(rps), 2).alias("peak_rps"),
        round_half_up(F.min(rps), 2).alias("min_rps"), F.count_if(_status() == "failed").alias("failed_chunks"),
        F.count_if(F.col("retry_count") > 0).alias("retried_chunks"))
    j = jobs.join(g, "job_id", "left")
    return j.select("job_id", "avg_rps", "peak_rps", "min_rps",
                    F.coalesce("failed_chunks", F.lit(0)).cast("bigint").alias("failed_chunks"),
                    F.coalesce("retried_chunks", F.lit(0)).cast("bigint").alias("retried_chunks"))


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

RUNLOG_SUMMARY_SQL = """
SELECT job_id, count(*) AS total_chunks, count(*) FILTER (WHERE lower(status) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(status) = 'failed') AS failed, count(*) FILTER (WHERE lower(status) = 'running') AS running,
       count(*) FILTER (WHERE lower(status) = 'pending') AS pending, count(*) FILTER (WHERE lower(status) = 'skipped') AS skipped,
       sum(rows_processed)::BIGINT AS total_rows, round(avg(duration_ms) FILTER (WHERE duration_ms > 0), 2) AS avg_ms,
       max(duration_ms) FILTER (WHERE duration_ms > 0) AS max_ms, min(duration_ms) FILTER (WHERE duration_ms > 0) AS min_ms,
       round(100.0 * count(*) FILTER (WHERE lower(status) = 'completed') / count(*), 2) AS success_pct
FROM chunk_runs GROUP BY job_id
"""

RUNLOG_VALIDATION_SQL = """
SELECT job_id, table_name, count(*) FILTER (WHERE validation_status = 'passed') AS passed,
       count(*) FILTER (WHERE validation_status = 'failed') AS failed, count(*) FILTER (WHERE validation_status = 'pending') AS pending,
       count(*) FILTER (WHERE validation_status = 'failed') = 0 AND count(*) FILTER (WHERE validation_status = 'pending') = 0 AS overall_passed
FROM chunk_runs WHERE job_id IN (SELECT job_id FROM migration_jobs) GROUP BY job_id, table_name
"""

RUNLOG_PERFORMANCE_SQL = """
SELECT *, round(sum(rows_per_sec) OVER (PARTITION BY job_id), 2) AS job_rows_per_sec FROM (
  SELECT job_id, table_name, sum(rows_processed)::BIGINT AS rows, sum(duration_ms)::BIGINT AS ms,
         round(sum(rows_processed) / sum(duration_ms) * 1000, 2) AS rows_per_sec
  FROM chunk_runs WHERE lower(status) = 'completed' AND duration_ms > 0 GROUP BY job_id, table_name)
"""

RUNLOG_LIVE_STATS_SQL = """
SELECT job_id, total, completed, failed, pending, round(100.0 * completed / total, 2) AS progress_pct,
       round(100.0 * failed / total, 2) AS error_rate_pct, workers, round(pending * avg_ms / 1000 / workers, 1) AS eta_seconds
FROM (SELECT job_id, count(*) AS total, count(*) FILTER (WHERE lower(status) = 'completed') AS completed,
             count(*) FILTER (WHERE lower(status) = 'failed') AS failed, count(*) FILTER (WHERE lower(status) = 'pending') AS pending,
             avg(duration_ms) FILTER (WHERE lower(status) = 'completed' AND duration_ms > 0) AS avg_ms,
             greatest(count(DISTINCT worker_id) FILTER (WHERE lower(status) = 'running'), 1) AS workers
      FROM chunk_runs GROUP BY job_id)
"""

_ROLLING = """(SELECT job_id, count(*)::INTEGER AS chunks_used, floor(avg(rows_processed / (duration_ms / 1000.0)))::BIGINT AS rolling_rps
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY completed_at DESC, chunk_id DESC) AS r FROM chunk_runs
        WHERE lower(status) = 'completed' AND rows_processed > 0 AND duration_ms > 0 AND completed_at IS NOT NULL)
  WHERE r <= 10 GROUP BY job_id)"""

RUNLOG_ROLLING_RPS_SQL = f"SELECT * FROM {_ROLLING}"

RUNLOG_WINDOW_RPS_SQL = f"""
SELECT job_id, coalesce(sum(rows_processed) FILTER (WHERE lower(status) = 'completed'
         AND completed_at > TIMESTAMP '{WINDOW_NOW}' - INTERVAL 300 SECOND AND completed_at <= TIMESTAMP '{WINDOW_NOW}'), 0)::BIGINT AS rows,
       round(coalesce(sum(rows_processed) FILTER (WHERE lower(status) = 'completed'
         AND completed_at > TIMESTAMP '{WINDOW_NOW}' - INTERVAL 300 SECOND AND completed_at <= TIMESTAMP '{WINDOW_NOW}'), 0) / 300.0, 2) AS rps
FROM chunk_runs GROUP BY job_id
"""

RUNLOG_PROGRESS_SQL = f"""
WITH d AS (SELECT job_id, sum(rows_processed) AS done FROM chunk_runs WHERE lower(status) = 'completed' GROUP BY job_id)
SELECT j.job_id, coalesce(d.done, 0)::BIGINT AS rows_done, least(round(100.0 * coalesce(d.done, 0) / j.total_rows, 2), 100.0) AS completion_pct,
       greatest(j.total_rows - coalesce(d.done, 0), 0)::BIGINT AS rows_remaining,
       CASE WHEN r.rolling_rps > 0 THEN round(greatest(j.total_rows - coalesce(d.done, 0), 0) / r.rolling_rps, 1) END AS eta_seconds
FROM migration_jobs j LEFT JOIN d USING (job_id) LEFT JOIN {_ROLLING} r USING (job_id)
"""

RUNLOG_STATUS_COUNTS_SQL = """
SELECT 'chunk' AS level, cast(job_id AS VARCHAR) AS group_key, lower(status) AS status, count(*) AS count FROM chunk_runs GROUP BY ALL
UNION ALL
SELECT 'job', source_engine || '->' || target_engine, status, count(*) FROM migration_jobs GROUP BY ALL
"""

RUNLOG_PROBLEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE problem WHEN 'failed' THEN 0 WHEN 'stale' THEN 1 ELSE 2 END, retry_count DESC, chunk_id)::INTEGER AS rank,
       chunk_id, job_id, problem, retry_count
FROM (SELECT *, CASE WHEN lower(status) = 'failed' THEN 'failed'
                     WHEN lower(status) = 'running' AND (last_heartbeat IS NULL OR last_heartbeat < TIMESTAMP '{NOW}' - INTERVAL {STALE_MINUTES} MINUTE) THEN 'stale'
                     WHEN retry_count >= 3 THEN 'high_retries' END AS problem FROM chunk_runs)
WHERE problem IS NOT NULL QUALIFY rank <= {PROBLEM_LIMIT}
"""

RUNLOG_WORKER_LIVENESS_SQL = f"""
WITH l AS (SELECT resource_id AS worker, max(published_at) AS last_seen FROM bus_events
           WHERE event_type = 'worker.heartbeat' AND published_at <= TIMESTAMP '{NOW}' GROUP BY 1),
s AS (SELECT *, CASE WHEN last_seen < TIMESTAMP '{NOW}' - INTERVAL {STALE_MINUTES} MINUTE THEN 'OFFLINE' ELSE 'ONLINE' END AS state FROM l)
SELECT *, count(*) FILTER (WHERE state = 'ONLINE') OVER () AS active_workers, count(*) OVER () AS total_workers FROM s
"""

RUNLOG_BENCHMARK_SQL = """
WITH c AS (SELECT job_id, CASE WHEN lower(status) = 'completed' AND rows_processed > 0 AND duration_ms > 0
                               THEN rows_processed * 1000.0 / duration_ms END AS rps, status, retry_count FROM chunk_runs)
SELECT j.job_id, round(avg(c.rps), 2) AS avg_rps, round(max(c.rps), 2) AS peak_rps, round(min(c.rps), 2) AS min_rps,
       count(*) FILTER (WHERE lower(c.status) = 'failed') AS failed_chunks, count(*) FILTER (WHERE c.retry_count > 0) AS retried_chunks
FROM migration_jobs j LEFT JOIN c USING (job_id) WHERE j.status IN ('completed', 'failed') GROUP BY j.job_id
"""
