import os

import pytest
from pyspark.sql import functions as F

from ferry.plans import accounts, migration, payments
from ferry.session import new_work_dir
from tests.compare import assert_same

CASES = [
    (accounts.copy_accounts_job, accounts.COPY_ACCOUNTS_SQL),
    (payments.copy_payments_job, payments.COPY_PAYMENTS_SQL),
    (migration.full_migration_with_cdc_job, migration.FULL_MIGRATION_WITH_CDC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_copy_manifest_passes(spark, sf_dir):
    src = accounts.read_src_accounts(spark, sf_dir)
    rules = accounts.masking.rules_from_table(spark.read.parquet(os.path.join(sf_dir, "mask_rules.parquet")), "src_accounts")
    paths = accounts.copy_accounts(spark, src, rules, new_work_dir(spark, "copy_test"), chunk_size=500)
    man = spark.read.parquet(paths["manifest"]).collect()
    assert len(man) > 1 and all(r.passed for r in man)
    q = spark.read.parquet(paths["quarantine"]).collect()
    assert q and all(r._reject_reason for r in q)


def test_copy_maps_the_source_once(spark, sf_dir, monkeypatch):
    calls = []
    frame = accounts.copy_accounts_frame
    monkeypatch.setattr(accounts, "copy_accounts_frame", lambda *args: calls.append(1) or frame(*args))
    src = accounts.read_src_accounts(spark, sf_dir)
    paths = accounts.copy_accounts(spark, src, [], new_work_dir(spark, "copy_once"), chunk_size=500)
    manifest = spark.read.parquet(paths["manifest"])
    good = accounts.accounts_target(src)
    full = accounts.reconcile.compare_chunk_checksums(good, good, "account_id", accounts.CHECKSUM_COLUMNS, 500)
    assert len(calls) == 1 and full.exceptAll(manifest.drop("table_name")).count() == 0 and full.count() == manifest.count()


def test_lost_row_is_found_in_its_range(spark, sf_dir):
    src = accounts.read_src_accounts(spark, sf_dir)
    good = accounts.accounts_target(src)
    whole, figures = accounts.reconcile.observed(good, accounts.CHECKSUM_COLUMNS, accounts.F.lit(True))
    whole.write.format("noop").mode("overwrite").save()
    lost = good.agg({"account_id": "max"}).first()[0]
    manifest = accounts.verify_copy(spark, good.where(accounts.F.col("account_id") != lost), figures.get,
                                    lambda: accounts.copy_accounts_frame(src, []), new_work_dir(spark, "copy_lost"), 500)
    assert [r.chunk_id for r in manifest.where("NOT passed").collect()] == [lost // 500]


def test_failed_range_stops_the_migration(spark):
    rows = [(1, False), (1, True), (2, True)]
    migration.require_passed(spark.createDataFrame(rows, "_chunk bigint, passed boolean"))
    with pytest.raises(RuntimeError, match="among them 3"):
        migration.require_passed(spark.createDataFrame([*rows, (3, False)], "_chunk bigint, passed boolean"))


def test_migration_resumes_to_the_same_table(spark, sf_dir):
    src = accounts.read_src_accounts(spark, sf_dir)
    log = spark.read.parquet(os.path.join(sf_dir, "change_log.parquet"))
    clean = sorted(map(tuple, migration.migrate_accounts(spark, src, log, new_work_dir(spark, "mig_clean"), range_size=200).collect()))
    work = new_work_dir(spark, "mig_stop")
    assert migration.migrate_accounts(spark, src, log, work, range_size=200, stop_after_ranges=2) is None
    resumed = sorted(map(tuple, migration.migrate_accounts(spark, src, log, work, range_size=200).collect()))
    again = sorted(map(tuple, migration.migrate_accounts(spark, src, log, work, range_size=200).collect()))
    assert clean == resumed == again


def growing_log(spark, sf_dir, always=False):
    """A log that had more events each time it was read, all captured an hour ago at most."""
    whole = migration.read_declared(spark, sf_dir, "change_log").withColumn("captured_at", F.expr("localtimestamp() - INTERVAL 1 HOUR"))
    reads = []

    def read():
        reads.append(1)
        return whole.where(F.pmod(F.xxhash64("event_id"), F.lit(100)) < (min(len(reads), 99) if always else 20 * len(reads)))
    return read, whole


def test_events_captured_during_the_replay_are_applied(spark, sf_dir):
    src = accounts.read_src_accounts(spark, sf_dir)
    read, whole = growing_log(spark, sf_dir)
    stopped = []
    work = new_work_dir(spark, "mig_grow")
    final = migration.migrate_accounts(spark, src, read, work, stop_source=lambda: stopped.append(1))
    applied = spark.read.parquet(os.path.join(work, "applied"))
    assert stopped == [1] and whole.where("table_name = 'accounts'").join(applied, "event_id", "left_anti").count() == 0
    assert final.count() == migration.live_keys(migration.snapshot_for_load(src, 100), whole)


def test_gate_stays_shut_while_the_log_runs_ahead(spark, sf_dir, monkeypatch):
    src = accounts.read_src_accounts(spark, sf_dir)
    loaded = migration.snapshot_for_load(src, 100)
    with pytest.raises(RuntimeError, match="gate not passed: .* after 3 replays"):
        migration.catch_up(spark, loaded, growing_log(spark, sf_dir, always=True)[0], new_work_dir(spark, "mig_ahead"), None, replays=3)


def test_lost_rows_fail_the_final_count(spark, sf_dir, monkeypatch):
    final = migration.final_table
    monkeypatch.setattr(migration, "final_table", lambda *args: final(*args).where("account_id % 100 != 7"))
    with pytest.raises(RuntimeError, match="the final table has"):
        migration.full_migration_with_cdc_job(spark, sf_dir)


def test_migration_writes_one_file_per_range(spark, sf_dir):
    snapshot = migration.snapshot_for_load(accounts.read_src_accounts(spark, sf_dir), 200).repartition(4)
    work = new_work_dir(spark, "mig_files")
    assert migration.load_in_ranges(spark, snapshot, work)
    files = spark.read.parquet(f"{work}/load").groupBy("_chunk").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert files.count() > 1 and files.where("files > 1").count() == 0
