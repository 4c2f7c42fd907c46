import pytest

from ferry.plans import mapping as jobs
from tests.compare import assert_same

CASES = [
    (jobs.map_rename_cast_job, jobs.MAP_RENAME_CAST_SQL),
    (jobs.map_expression_job, jobs.MAP_EXPRESSION_SQL),
    (jobs.map_named_functions_job, jobs.MAP_NAMED_FUNCTIONS_SQL),
    (jobs.map_date_reformat_job, jobs.MAP_DATE_REFORMAT_SQL),
    (jobs.map_lookup_static_job, jobs.MAP_LOOKUP_STATIC_SQL),
    (jobs.map_lookup_table_job, jobs.MAP_LOOKUP_TABLE_SQL),
    (jobs.map_cast_rules_job, jobs.MAP_CAST_RULES_SQL),
    (jobs.map_with_rejects_job, jobs.MAP_WITH_REJECTS_SQL),
    (jobs.copy_split_accounts_job, jobs.COPY_SPLIT_ACCOUNTS_SQL),
    (jobs.copy_merge_payments_accounts_job, jobs.COPY_MERGE_PAYMENTS_ACCOUNTS_SQL),
    (jobs.prewrite_check_job, jobs.PREWRITE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_copy_table_maps_by_name_and_refuses_lossy(spark):
    from ferry.operators.conversion import CastRefused
    from ferry.operators.mapping import copy_table
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "Ann", "12.5", 7)], "id bigint, name string, amount string, extra int")
    out = copy_table(df, "id bigint, full_name string, amount decimal(10,2)", {"full_name": "name"})
    assert out.columns == ["id", "full_name", "amount"]
    assert out.first()["amount"] == __import__("decimal").Decimal("12.50")
    with pytest.raises(CastRefused):
        copy_table(df, "id int", confirm_lossy=False)
    assert copy_table(df, "id int", confirm_lossy=True).first()["id"] == 1


def test_hash_buckets_cover_all_rows(spark):
    from ferry.operators.ranges import hash_buckets
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    rows = hash_buckets(df, "k", 8).collect()
    assert sum(r.rows for r in rows) == 1000 and len(rows) == 8
