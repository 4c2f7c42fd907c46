import pytest

from ferry.plans import runlog as jobs
from tests.compare import assert_same

CASES = [
    (jobs.runlog_summary_job, jobs.RUNLOG_SUMMARY_SQL),
    (jobs.runlog_validation_job, jobs.RUNLOG_VALIDATION_SQL),
    (jobs.runlog_performance_job, jobs.RUNLOG_PERFORMANCE_SQL),
    (jobs.runlog_live_stats_job, jobs.RUNLOG_LIVE_STATS_SQL),
    (jobs.runlog_rolling_rps_job, jobs.RUNLOG_ROLLING_RPS_SQL),
    (jobs.runlog_window_rps_job, jobs.RUNLOG_WINDOW_RPS_SQL),
    (jobs.runlog_progress_job, jobs.RUNLOG_PROGRESS_SQL),
    (jobs.runlog_status_counts_job, jobs.RUNLOG_STATUS_COUNTS_SQL),
    (jobs.runlog_problems_job, jobs.RUNLOG_PROBLEMS_SQL),
    (jobs.runlog_worker_liveness_job, jobs.RUNLOG_WORKER_LIVENESS_SQL),
    (jobs.runlog_benchmark_job, jobs.RUNLOG_BENCHMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
