import pytest

from ferry.plans import audit, outcomes
from tests.compare import assert_same

CASES = [
    (outcomes.outcome_facts_job, outcomes.OUTCOME_FACTS_SQL),
    (outcomes.outcome_similar_job, outcomes.OUTCOME_SIMILAR_SQL),
    (outcomes.outcome_error_search_job, outcomes.OUTCOME_ERROR_SEARCH_SQL),
    (outcomes.outcome_summary_job, outcomes.OUTCOME_SUMMARY_SQL),
    (outcomes.outcome_running_rating_job, outcomes.OUTCOME_RUNNING_RATING_SQL),
    (audit.audit_search_job, audit.AUDIT_SEARCH_SQL),
    (audit.runlog_audit_report_job, audit.RUNLOG_AUDIT_REPORT_SQL),
    (audit.audit_counts_job, audit.AUDIT_COUNTS_SQL),
    (audit.event_type_counts_job, audit.EVENT_TYPE_COUNTS_SQL),
    (audit.event_timeline_job, audit.EVENT_TIMELINE_SQL),
    (audit.usage_monthly_job, audit.USAGE_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_running_mean_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from ferry.operators.windows import running_mean_by_key
    df = spark.range(0, 3000, 1, 6).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").alias("t"),
                                           (F.col("id") % 7).cast("double").alias("v"))
    got = {(r.k, r.t): r.running_mean for r in running_mean_by_key(df, "k", ["t"], "v").collect()}
    sums, counts = {}, {}
    for t in range(3000):
        k = int(t % 3 == 0)
        sums[k] = sums.get(k, 0) + t % 7
        counts[k] = counts.get(k, 0) + 1
        assert abs(got[(k, t)] - sums[k] / counts[k]) < 1e-9


def test_next_in_key_matches_lead(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ferry.operators.windows import next_in_key
    df = spark.range(0, 4000, 1, 5).select((F.col("id") % 4 == 0).cast("int").alias("k"), ((F.col("id") * 7919) % 4001).alias("t"))
    got = {(r.k, r.t): r.next_value for r in next_in_key(df, "k", ["t"], "t").collect()}
    want = {(r.k, r.t): r.n for r in df.withColumn("n", F.lead("t").over(Window.partitionBy("k").orderBy("t"))).collect()}
    assert got == want


def test_next_in_key_descending_matches_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ferry.operators.windows import next_in_key
    df = spark.range(0, 3000, 1, 4).select((F.col("id") % 3 == 0).cast("int").alias("k"), ((F.col("id") * 7919) % 3001).alias("t"))
    got = {(r.k, r.t): r.next_value for r in next_in_key(df, "k", ["t"], "t", descending=True).collect()}
    want = {(r.k, r.t): r.p for r in df.withColumn("p", F.lag("t").over(Window.partitionBy("k").orderBy("t"))).collect()}
    assert got == want


def test_ordering_helpers_keep_every_row_of_a_large_table(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ferry.operators.windows import next_in_key, prefix_max_before, running_mean_by_key
    rows = spark.range(0, 2_000_000, 1, 16).select(
        (F.col("id") * 7_919 % 2_000_003).alias("t"), (F.col("id") % 3).alias("k"), (F.col("id") % 7).cast("double").alias("v"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    w = Window.partitionBy("k").orderBy("t")
    want = rows.select("t", F.lead("t").over(w).alias("n"), F.avg("v").over(w).alias("m"))
    got = next_in_key(rows, "k", ["t"], "t", "next").select("t", "next")
    got = got.join(running_mean_by_key(rows, "k", ["t"], "v").select("t", "running_mean"), "t")
    got = got.join(prefix_max_before(rows, "t", "t").select("t", "prefix_max"), "t")
    same = want.join(got, "t").where(F.col("n").eqNullSafe(F.col("next")) & (F.abs(F.col("m") - F.col("running_mean")) < 1e-9))
    assert same.where("t = 0 or prefix_max < t").count() == 2_000_000
