"""Learning records of finished jobs: facts, similar-job lookup, error search, summary and a
running usefulness rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import round_half_up
from ferry.operators.windows import running_mean_by_key, top_k_per_group
from ferry.sources.tables import read_declared

SIMILAR_SOURCE, SIMILAR_TARGET, SIMILAR_ROWS = "mysql", "postgresql", 10_000_000
ERROR_FRAGMENT = "TIMEOUT"
RATING_PRIOR = 0.5


def outcome_facts(jobs: DataFrame, chunks: DataFrame) -> DataFrame:
    finished = jobs.where(F.col("status").isin("completed", "failed"))
    st = F.lower(F.col("status"))
    per_job = chunks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(st == "completed").alias("_done"),
        F.avg(F.when((st == "completed") & (F.col("duration_ms") > 0), F.col("duration_ms"))).alias("_avg"))
    errs = chunks.where(F.col("last_error").isNotNull()).select("job_id", "last_error").distinct()
    first5 = top_k_per_group(errs, ["job_id"], [F.asc("last_error")], 5, "_r").groupBy("job_id").agg(
        F.array_sort(F.collect_list("last_error")).alias("errors"))
    j = finished.select("job_id", "source_engine", "target_engine", "total_rows", "status").join(per_job, "job_id", "left").join(first5, "job_id", "left")
    return j.select("job_id", "source_engine", "target_engine", "total_rows",
                    round_half_up(F.try_divide(F.col("_done").cast("double"), F.col("_all")), 4).alias("success_rate"),
                    round_half_up(F.col("_avg"), 2).alias("avg_ms"),
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), "status")


def _facts(spark, base_dir):
    return outcome_facts(read_declared(spark, base_dir, "migration_jobs"), read_declared(spark, base_dir, "chunk_runs"))


def outcome_facts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _facts(spark, base_dir).drop("status")


def outcome_similar_job(spark: SparkSession, base_dir: str, source_engine=SIMILAR_SOURCE, target_engine=SIMILAR_TARGET,
                        approx_rows: int = SIMILAR_ROWS) -> DataFrame:
    f = _facts(spark, base_dir)
    if source_engine is not None:
        f = f.where(F.col("source_engine") == source_engine)
    if target_engine is not None:
        f = f.where(F.col("target_engine") == target_engine)
    dist = F.abs(F.col("total_rows") - F.lit(approx_rows))
    f = f.where(dist < 5 * approx_rows)
    order = [F.desc_nulls_last("success_rate"), dist.asc(), F.asc("job_id")]
    top = f.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "job_id", "success_rate", "total_rows")


def outcome_error_search_job(spark: SparkSession, base_dir: str, fragment: str = ERROR_FRAGMENT) -> DataFrame:
    chunks = read_declared(spark, base_dir, "chunk_runs")
    hits = chunks.where(F.lower("last_error").contains(fragment.lower())).groupBy("job_id").agg(F.count(F.lit(1)).alias("hits"))
    jobs = read_declared(spark, base_dir, "migration_jobs").select("job_id", "created_at")
    return jobs.join(hits, "job_id").orderBy(F.desc("created_at"), F.desc("job_id")).limit(5)


def outcome_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _facts(spark, base_dir)
    return f.agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.col("source_engine"), F.col("target_engine")).alias("engine_pairs"),
                 F.count_if(F.col("status") == "completed").alias("completed_jobs"),
                 F.count_if(F.col("status") == "failed").alias("failed_jobs"),
                 round_half_up(F.avg("success_rate"), 4).alias("avg_success_rate"))


def outcome_running_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each verified chunk of a finished job rates that job's learning record: 1 passed, 0 failed.

    usefulness after the n-th rating = (s·(n−1) + r) / n with s the previous value, i.e. the
    running mean of the ratings, clamped to [0, 1]; before any rating the record holds the prior.
    """
    finished = read_declared(spark, base_dir, "migration_jobs").where(F.col("status").isin("completed", "failed")).select("job_id")
    chunks = read_declared(spark, base_dir, "chunk_runs").where(F.col("validation_status").isin("passed", "failed"))
    ratings = chunks.join(finished, "job_id", "left_semi").select(
        "job_id", "chunk_id", F.coalesce("completed_at", "started_at").alias("rated_at"),
        F.when(F.col("validation_status") == "passed", 1.0).otherwise(0.0).alias("rating"))
    run = running_mean_by_key(ratings, "job_id", ["rated_at", "chunk_id"], "rating", out="_mean")
    return run.select("job_id", F.col("_n").alias("rating_no"), "chunk_id", "rating",
                      round_half_up(F.least(F.greatest(F.col("_mean"), F.lit(0.0)), F.lit(1.0)), 6).alias("usefulness"))


# ---- Expected results as DuckDB SQL ----------------------------------------------------------

_FACTS = """(SELECT j.job_id, j.source_engine, j.target_engine, j.total_rows, j.status,
   round(c.done / c.n_all, 4) AS success_rate, round(c.avg_ms, 2) AS avg_ms, coalesce(e.errors, []) AS errors
 FROM migration_jobs j
 LEFT JOIN (SELECT job_id, count(*) AS n_all, count(*) FILTER (WHERE lower(status) = 'completed') AS done,
                   avg(duration_ms) FILTER (WHERE lower(status) = 'completed' AND duration_ms > 0) AS avg_ms FROM chunk_runs GROUP BY job_id) c USING (job_id)
 LEFT JOIN (SELECT job_id, list(last_error ORDER BY last_error) AS errors FROM (
              SELECT * FROM (SELECT DISTINCT job_id, last_error FROM chunk_runs WHERE last_error IS NOT NULL)
              QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY last_error) <= 5) GROUP BY job_id) e USING (job_id)
 WHERE j.status IN ('completed', 'failed'))"""

OUTCOME_FACTS_SQL = f"SELECT * EXCLUDE (status) FROM {_FACTS}"

OUTCOME_SIMILAR_SQL = f"""
SELECT row_number() OVER (ORDER BY success_rate DESC NULLS LAST, abs(total_rows - {SIMILAR_ROWS}), job_id)::INTEGER AS rank,
       job_id, success_rate, total_rows
FROM {_FACTS} WHERE source_engine = '{SIMILAR_SOURCE}' AND target_engine = '{SIMILAR_TARGET}'
  AND abs(total_rows - {SIMILAR_ROWS}) < 5 * {SIMILAR_ROWS}
QUALIFY rank <= 10
"""

OUTCOME_ERROR_SEARCH_SQL = f"""
SELECT j.job_id, j.created_at, h.hits FROM migration_jobs j
JOIN (SELECT job_id, count(*) AS hits FROM chunk_runs WHERE lower(last_error) LIKE '%' || lower('{ERROR_FRAGMENT}') || '%' GROUP BY job_id) h USING (job_id)
ORDER BY j.created_at DESC, j.job_id DESC LIMIT 5
"""

OUTCOME_SUMMARY_SQL = f"""
SELECT count(*) AS records, count(DISTINCT (source_engine, target_engine)) AS engine_pairs,
       count(*) FILTER (WHERE status = 'completed') AS completed_jobs, count(*) FILTER (WHERE status = 'failed') AS failed_jobs,
       round(avg(success_rate), 4) AS avg_success_rate FROM {_FACTS}
"""

OUTCOME_RUNNING_RATING_SQL = """
WITH r AS (SELECT job_id, chunk_id, coalesce(completed_at, started_at) AS rated_at,
                  CASE WHEN validation_status = 'passed' THEN 1.0 ELSE 0.0 END AS rating
           FROM chunk_runs WHERE validation_status IN ('passed', 'failed')
             AND job_id IN (SELECT job_id FROM migration_jobs WHERE status IN ('completed', 'failed')))
SELECT job_id, row_number() OVER w AS rating_no, chunk_id, rating,
       round(least(greatest(avg(rating) OVER w, 0.0), 1.0), 6) AS usefulness
FROM r WINDOW w AS (PARTITION BY job_id ORDER BY rated_at, chunk_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
