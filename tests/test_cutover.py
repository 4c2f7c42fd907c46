import os

import pytest

from ferry.plans import cutover as jobs
from ferry.session import new_work_dir
from tests.compare import assert_same

CASES = [
    (jobs.recon_cutover_job, jobs.RECON_CUTOVER_SQL),
    (jobs.validate_migration_job, jobs.VALIDATE_MIGRATION_SQL),
    (jobs.sync_changed_accounts_job, jobs.SYNC_CHANGED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_cutover_completes_only_if_every_table_matches(spark, tmp_path):
    # Made-up tables: "b" has a row too few in the target, "c" has no target at all.
    for name, n in {"a1": 3, "a2": 3, "b1": 2, "b2": 1, "c1": 1}.items():
        spark.range(n).write.parquet(str(tmp_path / f"{name}.parquet"))
    log = os.path.join(new_work_dir(spark, "cutover_test"), "log")
    pairs = {n: (f"{n}1", f"{n}2", []) for n in "abc"}
    got = {r.table_name: (r.source_rows, r.target_rows, r.diff, r.matched, r.all_matched)
           for r in jobs.compare_counts(spark, str(tmp_path), pairs).collect()}
    assert got == {"a": (3, 3, 0, True, False), "b": (2, 1, 1, False, False), "c": (1, None, None, False, False)}
    assert not jobs.complete_cutover(jobs.compare_counts(spark, str(tmp_path), pairs), log)
    assert jobs.complete_cutover(jobs.compare_counts(spark, str(tmp_path), {"a": pairs["a"]}), log)
    assert {r.outcome for r in spark.read.parquet(log).collect()} == {"refused", "completed"}
