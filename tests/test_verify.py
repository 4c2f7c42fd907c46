import pytest

from ferry.plans import verify
from tests.compare import assert_same

CASES = [
    (verify.recon_row_count_job, verify.RECON_ROW_COUNT_SQL),
    (verify.recon_chunk_counts_job, verify.RECON_CHUNK_COUNTS_SQL),
    (verify.recon_checksum_sum_job, verify.RECON_CHECKSUM_SUM_SQL),
    (verify.recon_checksum_xor_job, verify.RECON_CHECKSUM_XOR_SQL),
    (verify.recon_chunk_checksum_job, verify.RECON_CHUNK_CHECKSUM_SQL),
    (verify.recon_row_hash_job, verify.RECON_ROW_HASH_SQL),
    (verify.recon_sample_job, verify.RECON_SAMPLE_SQL),
    (verify.recon_first_n_job, verify.RECON_FIRST_N_SQL),
    (verify.recon_null_check_job, verify.RECON_NULL_CHECK_SQL),
    (verify.recon_business_rule_job, verify.RECON_BUSINESS_RULE_SQL),
    (verify.recon_except_all_job, verify.RECON_EXCEPT_ALL_SQL),
    (verify.reconcile_accounts_job, verify.RECONCILE_ACCOUNTS_SQL),
    (verify.recon_rerun_subset_job, verify.RECON_RERUN_SUBSET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
