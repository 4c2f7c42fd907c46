import pytest
from pyspark.sql import types as T

from ferry.operators.table_copy import TableCopy, copy_tables
from ferry.plans import preflight as jobs
from tests.compare import assert_same

CASES = [(jobs.copy_tables_job, jobs.COPY_TABLES_SQL), (jobs.preflight_gate_job, jobs.PREFLIGHT_GATE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_job_matches_sql(spark, request, job, sql, folder, con):
    assert_same(job(spark, request.getfixturevalue(folder)), request.getfixturevalue(con), sql)


def test_one_bad_table_stops_no_other(spark, tmp_path):
    table = spark.createDataFrame([(1, "1.50", 7), (1, "1.50", 7), (2, "1,000", None)], "id long, price string, size long")
    broken = tmp_path / "broken.parquet"
    broken.write_bytes(b"PAR1 made up for the test, no table")
    (tmp_path / "out" / "refused").mkdir(parents=True)
    (tmp_path / "out" / "refused" / "kept").write_text("x")

    def planned(target, layout, read=lambda: table, **options):
        return TableCopy(target, T.StructType.fromDDL(layout), read, **options)

    report = copy_tables(spark, [
        planned("refused", "id int, price decimal(9,2)"),
        planned("unreadable", "id int", lambda: spark.read.schema("id long").parquet(str(broken))),
        planned("missing", "id int", lambda: spark.read.parquet(str(tmp_path / "nowhere"))),
        planned("no_column", "id int", renames={"id": "key"}),
        planned("copied", "key int, width string, added date", renames={"key": "id", "width": "size"}),
        planned("same_source", "a int, b tinyint", renames={"a": "id", "b": "id"}),
    ], str(tmp_path / "out"), at_once=3)
    rows = {r.target_table: r for r in report.collect()}
    assert {t: r.status for t, r in rows.items()} == {
        "refused": "refused", "unreadable": "failed", "missing": "failed", "no_column": "failed", "copied": "copied", "same_source": "copied"}
    assert rows["refused"].unsafe_columns == ["price"] and (rows["refused"].rows_read, rows["refused"].rows_written) == (3, 0)
    assert (tmp_path / "out" / "refused" / "kept").exists() and rows["unreadable"].error
    assert rows["copied"].new_columns == ["added"] and rows["copied"].rows_written == 3
    written = spark.read.parquet(str(tmp_path / "out" / "copied"))
    assert sorted(map(tuple, written.collect()), key=str) == [(1, "7", None), (1, "7", None), (2, None, None)]


def test_copy_starts_only_when_all_policies_pass(spark):
    nothing, something = spark.range(0), spark.range(2)
    gate = jobs.policy_gate({"a": nothing, "b": something})
    assert {tuple(r) for r in gate.collect()} == {("a", 0, True, False), ("b", 2, False, False)}
    with pytest.raises(jobs.PolicyRefused, match=r"b \(2\)"):
        jobs.start_if_allowed(gate, lambda: pytest.fail("started"))
    assert jobs.start_if_allowed(jobs.policy_gate({"a": nothing}), lambda: something).count() == 2
