import pytest

from ferry.operators import matching
from ferry.plans import schema as jobs
from tests.compare import assert_same

CASES = [
    (jobs.cast_audit_job, jobs.CAST_AUDIT_SQL),
    (jobs.cast_audit_all_job, jobs.CAST_AUDIT_ALL_SQL),
    (jobs.discover_fks_job, jobs.DISCOVER_FKS_SQL),
    (jobs.snapshot_changelog_job, jobs.SNAPSHOT_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_match_columns_pairs_the_copied_columns(spark, sf_dir):
    got = {r.source_column: r.target_column for r in jobs.match_columns_job(spark, sf_dir).collect()}
    for c in ["account_id", "full_name", "country_code", "created_at"]:
        assert got.get(c) == c
    assert len(set(got.values())) == len(got)


def test_rename_detection():
    assert ("column_renamed", "cust_name->customer_name") in matching.column_changes(["id", "cust_name"], ["id", "customer_name"])
    assert matching.name_similarity("kitten", "sitting") == round(1 - 3 / 7, 3)
