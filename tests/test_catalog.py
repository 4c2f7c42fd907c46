import json

import pytest

from ferry.plans import catalog as jobs
from tests.compare import assert_same

CASES = [
    (jobs.catalog_latest_job, jobs.CATALOG_LATEST_SQL),
    (jobs.catalog_wide_job, jobs.CATALOG_WIDE_SQL),
    (jobs.catalog_history_job, jobs.CATALOG_HISTORY_SQL),
    (jobs.catalog_stale_job, jobs.CATALOG_STALE_SQL),
    (jobs.catalog_purge_job, jobs.CATALOG_PURGE_SQL),
    (jobs.catalog_estate_summary_job, jobs.CATALOG_ESTATE_SUMMARY_SQL),
    (jobs.catalog_refresh_job, jobs.CATALOG_REFRESH_SQL),
    (jobs.profile_growth_job, jobs.PROFILE_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_second_append_continues_the_catalog(spark, sf_dir):
    first = jobs.catalog_append_job(spark, sf_dir)
    old = {r.snapshot_id: r.data for r in first.collect()}
    new = {r.snapshot_id for r in jobs.catalog_append_job(spark, sf_dir).collect()}
    assert min(new) > max(old) and len(new) == 3
    assert {r.snapshot_id: r.data for r in first.collect()} == old
    ids = [r.snapshot_id for r in jobs.lasting_catalog(spark, sf_dir).select("snapshot_id").collect()]
    assert len(ids) == len(set(ids)) and set(old) | new <= set(ids)


def test_second_refresh_scans_nothing(spark, odd_dir, monkeypatch):
    first = jobs.catalog_refresh_job(spark, odd_dir).collect()
    entries = jobs.lasting_catalog(spark, odd_dir).count()
    monkeypatch.setattr(jobs.profile, "table_stats", lambda *_: pytest.fail("scanned"))
    assert sorted(jobs.catalog_refresh_job(spark, odd_dir).collect()) == sorted(first)
    assert jobs.lasting_catalog(spark, odd_dir).count() == entries
