import pytest
from pyspark.sql import functions as F

from ferry.operators import ranges, writes
from ferry.plans import ranges as jobs
from tests.compare import assert_same

CASES = [
    (jobs.scan_pk_range_job, jobs.SCAN_PK_RANGE_SQL),
    (jobs.ranges_equal_width_job, jobs.RANGES_EQUAL_WIDTH_SQL),
    (jobs.ranges_row_number_job, jobs.RANGES_ROW_NUMBER_SQL),
    (jobs.ranges_balanced_job, jobs.RANGES_BALANCED_SQL),
    (jobs.resume_pending_job, jobs.RESUME_PENDING_SQL),
    (jobs.skip_ranges_job, jobs.SKIP_RANGES_SQL),
    (jobs.rollback_ranges_job, jobs.ROLLBACK_RANGES_SQL),
    (jobs.write_insert_ignore_job, jobs.WRITE_INSERT_IGNORE_SQL),
    (jobs.write_replace_range_job, jobs.WRITE_REPLACE_RANGE_SQL),
    (jobs.write_strict_conflicts_job, jobs.WRITE_STRICT_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_approx_ranges_cover_and_balance(spark, sf_dir, duck):
    got = sorted(jobs.ranges_balanced_approx_job(spark, sf_dir).collect(), key=lambda r: r.range_id)
    assert len(got) == jobs.TILES
    lo, hi, total = duck.sql("SELECT min(payment_id), max(payment_id), count(payment_id) FROM payments_src").fetchall()[0]
    assert got[0].pk_start == lo and got[-1].pk_end == hi
    for a, b in zip(got, got[1:]):
        assert b.pk_start == a.pk_end + 1
    assert sum(r.rows for r in got) == total
    for r in got:
        assert abs(r.rows - total / jobs.TILES) <= 0.01 * total + 1


def test_global_row_number_is_gap_free(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3 % 4999).alias("k"))
    got = [r.row_number for r in ranges.global_row_number(df, "k").orderBy("row_number").collect()]
    assert got == list(range(1, 5001))


def test_skip_needs_reason(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.skip_ranges_job(spark, sf_dir, reason="  ")


def test_rollback_of_empty_target_is_empty(spark, sf_dir):
    assert jobs.rollback_ranges_job(spark, sf_dir, had_data=False).count() == 0


def test_insert_ignore_twice_is_stable(spark, sf_dir):
    once = jobs.write_insert_ignore_job(spark, sf_dir)
    batch = once.limit(50)
    twice = writes.insert_ignore(once, batch, "account_id")
    assert twice.count() == once.count()


def test_rollback_rewrites_only_files_with_rows_of_the_job(spark, tmp_path):
    for part in range(4):
        spark.range(part * 100, part * 100 + 100).coalesce(1).write.parquet(str(tmp_path / "target" / f"part={part}"))
    target = spark.read.parquet(str(tmp_path / "target"))
    done = spark.createDataFrame([(1, 150, 159), (2, 155, 170), (3, 900, 950)], "chunk_id long, pk_start long, pk_end long")
    left = jobs.roll_back(target, "id", done, str(tmp_path / "run"))
    assert sorted(r.id for r in left.collect()) == [*range(150), *range(171, 400)]
    rewritten = spark.read.parquet(str(tmp_path / "run" / "rewritten"))
    assert {r.part for r in rewritten.collect()} == {1} and rewritten.count() == 79
    assert spark.read.parquet(str(tmp_path / "run" / "replaced_files")).count() == 1
    assert target.count() == 400


def test_stopped_copy_goes_on_where_its_manifest_ends(spark, tmp_path, monkeypatch):
    src = spark.range(1_000).select("id", (F.col("id") * 2).alias("v"))
    done = spark.createDataFrame([(0, 99), (50, 120)], "pk_start long, pk_end long")
    written = []

    def write_until_stopped(df, path, mode="overwrite"):
        written.append(path)
        if len(written) == 4:  # the second step's rows are written, its manifest rows are not
            raise KeyboardInterrupt
        return write_table(df, path, mode)

    write_table = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", write_until_stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.resume_copy(src, "id", done, str(tmp_path), 1, "t", width=50)
    monkeypatch.undo()
    before = spark.read.parquet(str(tmp_path / "manifest")).count()
    assert 0 < before < 18 and 0 < jobs.copied_rows(spark, str(tmp_path), src.schema).count() < 879
    jobs.resume_copy(src, "id", done, str(tmp_path), 1, "t", width=50)
    assert sorted(r.id for r in jobs.copied_rows(spark, str(tmp_path), src.schema).collect()) == list(range(121, 1_000))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    assert manifest.count() == 18 and manifest.agg(F.sum("rows_processed")).first()[0] == 879


def test_writes_with_repeated_and_missing_keys(spark):
    def table(rows):
        return spark.createDataFrame(rows, "k long, v string")

    target = table([(1, "old"), (None, "kept")])
    batch = table([(1, "new"), (2, "b"), (2, "a"), (2, "a"), (None, "x")])
    assert sorted(writes.insert_ignore(target, batch, "k").collect(), key=str) == sorted([(1, "old"), (None, "kept"), (2, "a")], key=str)
    assert tuple(writes.insert_ignore_counts(target, batch, "k").first()) == (1, 4)
    assert sorted(writes.replace_range(target, batch, "k", 1, 1).collect(), key=str) == sorted([(1, "new"), (None, "kept")], key=str)
