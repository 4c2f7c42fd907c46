import pytest
from pyspark.sql import functions as F

from ferry.operators import masking
from ferry.plans import privacy as jobs
from tests.compare import assert_same

CASES = [
    (jobs.mask_hash_job, jobs.MASK_HASH_SQL),
    (jobs.mask_redact_job, jobs.MASK_REDACT_SQL),
    (jobs.mask_partial_job, jobs.MASK_PARTIAL_SQL),
    (jobs.mask_nullify_format_job, jobs.MASK_NULLIFY_FORMAT_SQL),
    (jobs.mask_rule_set_job, jobs.MASK_RULE_SET_SQL),
    (jobs.mask_log_job, jobs.MASK_LOG_SQL),
    (jobs.mask_preview_job, jobs.MASK_PREVIEW_SQL),
    (jobs.pseudo_seed_job, jobs.PSEUDO_SEED_SQL),
    (jobs.pseudo_join_consistency_job, jobs.PSEUDO_JOIN_CONSISTENCY_SQL),
    (jobs.pii_columns_job, jobs.PII_COLUMNS_SQL),
    (jobs.pii_free_text_job, jobs.PII_FREE_TEXT_SQL),
    (jobs.pii_unmasked_job, jobs.PII_UNMASKED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_encrypt_round_trip(spark, sf_dir):
    import base64
    import os
    key = base64.b64encode(os.urandom(32)).decode()
    enc = jobs.mask_encrypt_job(spark, sf_dir, key_b64=key)
    pay = spark.read.parquet(os.path.join(sf_dir, "payments_src.parquet")).select("payment_id", "memo")
    back = enc.select("payment_id", "memo_enc", masking.unmask_encrypt(F.col("memo_enc"), key).alias("memo_back"))
    rows = back.join(pay, "payment_id").collect()
    assert rows
    for r in rows:
        assert r["memo_back"] == r["memo"]
        assert (r["memo_enc"] is None) == (r["memo"] is None)
        if r["memo"]:
            assert r["memo"] not in r["memo_enc"]


def test_generators_have_their_shape(spark, sf_dir):
    rows = jobs.pseudo_generators_job(spark, sf_dir).collect()
    assert rows
    by_key = {}
    for r in rows:
        card = r["fake_card"]
        digits = [int(d) for d in card]
        total = 0
        for i, d in enumerate(reversed(digits)):
            if i % 2 == 1:
                d = d * 2 - 9 if d * 2 > 9 else d * 2
            total += d
        assert len(card) == 16 and total % 10 == 0
        email = r["fake_email"]
        assert email.count("@") == 1 and "." in email.split("@")[1] and not any(ch.isspace() for ch in email)
        import datetime as dt
        ref = dt.date(2025, 3, 1)
        dob = r["fake_dob"]
        age = ref.year - dob.year - ((ref.month, ref.day) < (dob.month, dob.day))
        assert 18 <= age <= 80
        assert 1 <= r["fake_integer"] <= 999999
        key = r["account_id"]
        vals = (r["fake_integer"], card, email, dob)
        assert by_key.setdefault(key, vals) == vals


def test_unknown_strategy_fails_closed(spark):
    # Made-up address for the test.
    df = spark.createDataFrame([(1, "a@b.c")], "id bigint, email string")
    with pytest.raises(masking.MaskingError):
        masking.apply_rules(df, [masking.MaskRule("email", "scramble", {})])


def test_partial_edge_lengths(spark):
    # Made-up values for the test: short, exact-length and longer texts plus a null.
    df = spark.createDataFrame([("ab",), ("abcdef",), ("abcdefgh",), (None,)], "v string")
    got = [r[0] for r in df.select(masking.mask_partial(F.col("v"), 2, 4, "*")).collect()]
    assert got == ["**", "******", "ab**efgh", None]
    got0 = [r[0] for r in df.select(masking.mask_partial(F.col("v"), 0, 4, "X")).collect()]
    assert got0 == ["XX", "XXcdef", "XXXXefgh", None]


def test_format_preserve_single_pass(spark):
    df = spark.createDataFrame([("ab-12",)], "v string")
    assert df.select(masking.mask_format_preserve(F.col("v"), "7", "Z")).first()[0] == "77-ZZ"
