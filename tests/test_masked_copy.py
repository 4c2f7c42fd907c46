import base64
import os

import pytest
from pyspark.sql import functions as F

from ferry.functions.hashing import permuted_id
from ferry.operators.masking import MaskingError, MaskRule, apply_rules, key_column
from ferry.plans import masked_copy as jobs
from tests.compare import assert_same

KEY = base64.b64encode(b"a key made up for tests.").decode()


@pytest.fixture(autouse=True)
def id_key(monkeypatch):
    monkeypatch.setenv(jobs.ID_KEY_ENV, KEY)


def test_different_ids_stay_different(spark):
    edges = [0, 1, -1, 2**31 - 1, 2**31, 2**62 - 1, 2**62, 2**63 - 1, -(2**63)]
    ids = spark.range(10, 1_000_010).union(spark.createDataFrame([(i,) for i in edges], "id long"))
    both = ids.select("id", permuted_id(F.col("id"), key_column(KEY)).alias("a"), permuted_id(F.col("id"), key_column(KEY)).alias("b"))
    n = ids.count()
    r = both.agg(F.count_distinct("a"), F.count_if(F.col("a") != F.col("b")), F.count_if(F.col("a") == F.col("id")),
                 F.count_if((F.col("a") < 0) != (F.col("id") < 0))).first()
    assert r[0] == n and r[1] == 0 and r[2] <= 2 and r[3] == 0
    assert spark.range(1).select(permuted_id(F.lit(None).cast("bigint"), key_column(KEY))).first()[0] is None


@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_test_copy(spark, request, folder, con):
    base = request.getfixturevalue(folder)
    copy = jobs.masked_test_copy_job(spark, base)
    assert copy.columns == jobs.PAYMENT_COLUMNS
    assert_same(copy.drop("account_id", "account_email"), request.getfixturevalue(con), jobs.MASKED_TEST_COPY_SQL)

    source = spark.read.parquet(os.path.join(base, "payments_src.parquet")).distinct().select("payment_id", F.col("account_id").alias("source_id"))
    pairs = copy.join(source, "payment_id").cache()
    assert pairs.where(F.col("account_id").isNull() != F.col("source_id").isNull()).count() == 0
    assert pairs.where(F.col("account_name").isNull() != F.col("account_email").isNull()).count() == 0
    counts = pairs.where("source_id IS NOT NULL").agg(
        F.count_distinct("source_id"), F.count_distinct("account_id"), F.count_distinct("source_id", "account_id")).first()
    assert counts[0] == counts[1] == counts[2]
    again = jobs.masked_test_copy_job(spark, base)
    assert again.exceptAll(copy).count() == 0
    pairs.unpersist()


def test_failed_rule_writes_nothing(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "PAYMENT_RULES", [MaskRule("card_number", "scramble")])
    accounts, payments = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("src_accounts", "payments_src"))
    with pytest.raises(MaskingError):
        jobs.masked_test_copy(accounts, payments, KEY, str(tmp_path / "copy"))
    assert not (tmp_path / "copy").exists()


def test_no_plan_shows_a_key(spark, capsys):
    df = spark.createDataFrame([(1, "memo")], "id long, memo string")
    masked = apply_rules(df, [MaskRule("id", "permute"), MaskRule("memo", "encrypt")], KEY)
    masked.collect()
    masked.explain(True)
    masked.explain("formatted")
    shown = capsys.readouterr().out
    raw = base64.b64decode(KEY)
    assert "aes" in shown.lower()
    assert not any(k in shown for k in (KEY, raw.decode(), raw.hex(), raw.hex().upper(), " ".join(f"{b:02X}" for b in raw)))
