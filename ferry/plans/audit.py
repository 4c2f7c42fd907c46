"""Audit-trail and service-event reports: search, compliance report, activity counts, event
type counts, per-job timeline and monthly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators.windows import top_k_per_group
from ferry.sources.tables import read_declared

SEARCH = {"tenant_id": None, "user_id": None, "status": "success", "action_pattern": "JOB.%",
          "since": "2025-03-05 00:00:00", "until": None, "limit": 50, "offset": 0}
REPORT_JOB_ID = 1
COUNTS_LIMIT = 50
TIMELINE_CORRELATION = "1"
TIMELINE_SINCE = "2025-03-10 00:00:00"
TIMELINE_LIMIT = 100
USAGE_MONTHS = 3


def search_audit(audit: DataFrame, tenant_id=None, user_id=None, status=None, action_pattern=None, since=None, until=None,
                 limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of matches, newest first, with 1-based positions and the total number of matches."""
    m = audit
    if tenant_id is not None:
        m = m.where(F.col("tenant_id") == tenant_id)
    if user_id is not None:
        m = m.where(F.col("user_id") == user_id)
    if status is not None:
        m = m.where(F.col("status") == status)
    if action_pattern is not None:
        m = m.where(F.col("action").ilike(action_pattern))
    if since is not None:
        m = m.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        m = m.where(F.col("created_at") <= F.lit(until).cast("timestamp_ntz"))
    order = [F.desc("created_at"), F.desc("audit_id")]
    head = m.orderBy(*order).limit(offset + limit)  # bounded top-k, never a global sort of all matches
    page = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")).where(F.col("position") > offset)
    total = m.agg(F.count(F.lit(1)).alias("total"))
    return page.crossJoin(total).select("position", "audit_id", "created_at", "action", "status", "total")


def audit_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_audit(read_declared(spark, base_dir, "audit_trail"), **SEARCH)


def runlog_audit_report_job(spark: SparkSession, base_dir: str, job_id: int = REPORT_JOB_ID) -> DataFrame:
    audit = read_declared(spark, base_dir, "audit_trail")
    chunks = read_declared(spark, base_dir, "chunk_runs").where(F.col("job_id") == job_id)
    ids = chunks.select(F.col("chunk_id").cast("string").alias("resource_id")).unionByName(
        spark.range(1).select(F.lit(str(job_id)).alias("resource_id"))).distinct()
    rows = audit.join(ids, "resource_id", "left_semi")
    return rows.select("audit_id", "created_at", "action", "resource_type", "resource_id", "status").orderBy("created_at", "audit_id")


def audit_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    audit = read_declared(spark, base_dir, "audit_trail")
    g = audit.groupBy("action", "status").agg(F.count(F.lit(1)).alias("count"), F.max("created_at").alias("last_seen"))
    top = g.orderBy(F.desc("count"), "action", "status").limit(COUNTS_LIMIT)
    totals = audit.agg(F.count_if(F.col("status") == "denied").alias("denied_total"),
                       F.count_if(F.col("status") == "failed").alias("failed_total"))
    return top.crossJoin(totals)


def event_type_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_declared(spark, base_dir, "bus_events")
    return ev.groupBy("event_type").agg(F.count_distinct("event_id").alias("count"), F.max("published_at").alias("last_seen"))


def event_timeline_job(spark: SparkSession, base_dir: str, correlation_id: str = TIMELINE_CORRELATION,
                       since: str = TIMELINE_SINCE, limit: int = TIMELINE_LIMIT) -> DataFrame:
    ev = read_declared(spark, base_dir, "bus_events").where(
        (F.col("correlation_id") == correlation_id) & (F.col("published_at") >= F.lit(since).cast("timestamp_ntz")))
    once = ev.dropDuplicates(["event_id"])
    order = [F.asc("published_at"), F.asc("event_id")]
    top = once.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "event_id", "event_type", "published_at", "payload")


def usage_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = read_declared(spark, base_dir, "migration_jobs")
    g = jobs.groupBy("tenant_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("total_rows").cast("bigint").alias("rows"),
        F.count_if(F.col("status") == "completed").alias("completed_jobs"))
    return top_k_per_group(g, ["tenant_id"], [F.desc("month")], USAGE_MONTHS, "_r").drop("_r")


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

AUDIT_SEARCH_SQL = f"""
WITH m AS (SELECT * FROM audit_trail WHERE status = '{SEARCH['status']}' AND action ILIKE '{SEARCH['action_pattern']}'
             AND created_at >= TIMESTAMP '{SEARCH['since']}')
SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at DESC, audit_id DESC) AS position, audit_id, created_at, action, status,
                      (SELECT count(*) FROM m) AS total FROM m)
WHERE position > {SEARCH['offset']} AND position <= {SEARCH['offset'] + SEARCH['limit']}
"""

RUNLOG_AUDIT_REPORT_SQL = f"""
SELECT audit_id, created_at, action, resource_type, resource_id, status FROM audit_trail
WHERE resource_id = '{REPORT_JOB_ID}' OR resource_id IN (SELECT cast(chunk_id AS VARCHAR) FROM chunk_runs WHERE job_id = {REPORT_JOB_ID})
"""

AUDIT_COUNTS_SQL = f"""
SELECT action, status, count(*) AS count, max(created_at) AS last_seen,
       (SELECT count(*) FROM audit_trail WHERE status = 'denied') AS denied_total,
       (SELECT count(*) FROM audit_trail WHERE status = 'failed') AS failed_total
FROM audit_trail GROUP BY action, status ORDER BY count DESC, action, status LIMIT {COUNTS_LIMIT}
"""

EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(DISTINCT event_id) AS count, max(published_at) AS last_seen FROM bus_events GROUP BY event_type"

EVENT_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY published_at, event_id)::INTEGER AS position, event_id, event_type, published_at, payload
FROM (SELECT * FROM bus_events WHERE correlation_id = '{TIMELINE_CORRELATION}' AND published_at >= TIMESTAMP '{TIMELINE_SINCE}'
      QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
QUALIFY position <= {TIMELINE_LIMIT}
"""

USAGE_MONTHLY_SQL = f"""
SELECT tenant_id, month, jobs, rows, completed_jobs FROM (
  SELECT tenant_id, strftime(created_at, '%Y-%m') AS month, count(*) AS jobs, sum(total_rows)::BIGINT AS rows,
         count(*) FILTER (WHERE status = 'completed') AS completed_jobs FROM migration_jobs GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY month DESC) <= {USAGE_MONTHS}
"""
