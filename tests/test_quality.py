import pytest
from pyspark.sql import functions as F

from ferry.operators import graph, quality
from ferry.plans import quality as jobs
from tests.compare import assert_same

CASES = [
    (jobs.quality_scan_accounts_job, jobs.QUALITY_SCAN_ACCOUNTS_SQL),
    (jobs.quality_bad_values_job, jobs.QUALITY_BAD_VALUES_SQL),
    (jobs.dq_results_search_job, jobs.DQ_RESULTS_SEARCH_SQL),
    (jobs.dq_duplicate_keys_job, jobs.DQ_DUPLICATE_KEYS_SQL),
    (jobs.dq_composite_key_duplicates_job, jobs.DQ_COMPOSITE_KEY_DUPLICATES_SQL),
    (jobs.dq_encoding_job, jobs.DQ_ENCODING_SQL),
    (jobs.dq_cycles_job, jobs.DQ_CYCLES_SQL),
    (jobs.join_orphans_job, jobs.JOIN_ORPHANS_SQL),
    (jobs.dq_summary_job, jobs.DQ_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_bad_values_add_up_to_the_scan(spark, request, folder):
    base = request.getfixturevalue(folder)
    issues = {(r.table_name, r.check_type, r.column_name): r.affected_count for r in jobs.quality_scan_accounts(spark, base).collect()}
    sums = jobs.quality_bad_values_job(spark, base).groupBy("table_name", "check_type", "column_name").agg(F.sum("rows").alias("rows"), F.count("*").alias("values"))
    for r in sums.collect():
        if r.check_type != "duplicate_pk":
            assert issues[r.table_name, r.check_type, r.column_name] == (r["values"] if r.check_type == "duplicate_unique" else r.rows)


def test_repeated_texts_are_listed_whole(spark):
    long = "x" * 70_000
    df = spark.createDataFrame([(1, long), (2, long), (2, "a"), (3, "A"), (None, None), (None, None)], "id long, note string")
    spec = quality.TableSpec("t", pk=["id"], max_len={"note": 100}, unique=[["note"], ["id", "note"]])
    assert {(r.check_type, r.column_name, r.value, r.rows) for r in quality.bad_values(df, spec, {}).collect()} == {
        ("duplicate_pk", "id", "2", 2), ("duplicate_unique", "note", long, 2), ("oversized_value", "note", long, 2)}


def test_repeated_values_of_all_lengths(spark):
    texts = ["", "a", "A", "x" * 32, "é" * 16, "x" * 33, "é" * 17, "y" * 500]
    rows = [(k, t) for k, t in enumerate(texts) for _ in range(1 + k % 3)] + [(None, "a"), (None, None), (7, None)]
    df = spark.createDataFrame(rows, "id int, note string")
    spec = quality.TableSpec("t", pk=["id"], unique=[["note"], ["id", "note"]])
    want = {}
    for column, values in (("id", [i for i, _ in rows]), ("note", [t for _, t in rows]), ("id,note", [None if None in r else f"{r[0]},{r[1]}" for r in rows])):
        want |= {(column, str(v)): values.count(v) for v in values if v is not None and values.count(v) > 1}
    found = quality.bad_values(df, spec, {}).collect()
    assert len(found) == len(want) and {(r.column_name, r.value): r.rows for r in found} == want


def test_whole_number_keys_move_once(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 3)], "id long, part long")
    found = quality.bad_values(df, quality.TableSpec("t", pk=["id", "part"]), {})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "sha2" not in plan


def test_cycles_brute_force(spark):
    # Made-up referral graph: a 3-cycle (1,2,3), a self loop (7), a tail into the cycle (4 -> 1),
    # a two-parent node from a repeated key (5 -> 6 and 5 -> 5), an orphan parent (8 -> 99).
    rows = [(1, 2), (2, 3), (3, 1), (4, 1), (7, 7), (5, 6), (5, 5), (6, None), (8, 99), (9, 8)]
    df = spark.createDataFrame(rows, "account_id bigint, referrer_id bigint")
    got = {r.node: (r.cycle_length, r.cycle_min_id) for r in graph.cycle_members(graph.reference_edges(df, "account_id", "referrer_id")).collect()}
    assert got == {1: (3, 1), 2: (3, 1), 3: (3, 1), 7: (1, 7), 5: (1, 5)}


def test_one_long_cycle(spark):
    # Made-up referral graph: 100,000 accounts in one ring, and a chain of 3,000 others that leads into it.
    ring, chain = 100_000, 3_000
    edges = spark.range(ring).selectExpr("id AS src", f"(id + 1) % {ring} AS dst").union(
        spark.range(ring, ring + chain).selectExpr("id AS src", f"CASE WHEN id = {ring} THEN 5 ELSE id - 1 END AS dst"))
    found = graph.cycle_members(edges)
    assert found.groupBy("cycle_length", "cycle_min_id").count().collect() == [(ring, 0, ring)]
    assert found.where(f"node >= {ring}").isEmpty()


def test_long_chain_without_a_cycle(spark):
    edges = spark.range(1, 5_000).selectExpr("id AS src", "id - 1 AS dst")
    assert graph.cycle_members(edges).isEmpty()


def test_composite_key_whole_versus_per_column(spark):
    from ferry.operators.quality import TableSpec, scan_table
    # Made-up order lines: (1,1) and (1,2) are distinct keys, though order_id repeats.
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "order_id bigint, line bigint")
    whole = scan_table(df, TableSpec("lines", pk=["order_id", "line"])).collect()
    assert whole == []
    per_col = {(r.check_type, r.column_name): r.affected_count for r in
               scan_table(df, TableSpec("lines", pk=["order_id", "line"], per_column_keys=True)).collect()}
    assert per_col == {("duplicate_pk", "order_id"): 1, ("duplicate_pk", "line"): 1}


def test_mapped_column_checksums(spark):
    from ferry.operators.reconcile import compare_checksums
    # Made-up rows for the test: the same values under other column names.
    a = spark.createDataFrame([(1, "x"), (2, None)], "id bigint, name string")
    b = spark.createDataFrame([(2, None), (1, "x")], "key bigint, label string")
    r = compare_checksums(a, b, ["id", "name"], ["key", "label"]).first()
    assert r.source_checksum == r.target_checksum and r.source_xor == r.target_xor
