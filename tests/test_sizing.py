"""Large ledgers: what is held by one task, and what crosses the network."""

import time
from pathlib import Path

from ledgerlens.operators import accounts, changes, controls
from ledgerlens.operators.sizing import split_by_keys, stored
from ledgerlens.plans import clearing, entry_tests
from ledgerlens.plans.prepare import prepared_lines
from tests.helpers import as_set, gl_frame, plan_below_shuffle


def _record(monkeypatch, module, name):
    """The first arguments that ``module`` gives to its helper ``name``."""
    seen, helper = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda rows, *rest: seen.append(rows) or helper(rows, *rest))
    return seen


def test_split_by_keys(spark):
    """Every row with a key is in the first part, and hardly any other."""
    rows = spark.range(20000).selectExpr("if(id % 100 = 99, null, cast(id as string)) AS k", "id")
    keys = rows.where("id % 10 = 0").select("k")
    likely, others = split_by_keys(rows, keys, ["k"])
    assert likely.columns == others.columns == rows.columns
    assert others.where("id % 10 = 0").count() == 0
    assert 2000 <= likely.count() < 2100 and likely.count() + others.count() == 20000


def test_few_lines_are_joined_to_find_those_of_listed_journals(spark, monkeypatch, small_folder, out_dir):
    seen = []
    split = entry_tests.split_by_keys
    monkeypatch.setattr(entry_tests, "split_by_keys", lambda *a: seen.append(split(*a)) or seen[-1])
    entry_tests.run_entry_tests(spark, f"{small_folder}/gl_lines.parquet", f"{small_folder}/fiscal_calendar.parquet", out_dir)
    lines = spark.read.parquet(f"{out_dir}/lines.parquet").count()
    assert lines <= seen[0][0].count() <= lines + 100 < spark.read.parquet(f"{small_folder}/gl_lines.parquet").count()


def test_account_pairs_are_counted_without_sorting_them(spark, monkeypatch):
    sides = _record(monkeypatch, accounts, "measured_join_side")
    gl = gl_frame(spark, [("a-1-1", "1", "10", 5.0), ("a-1-1", "2", "20", -2.0), ("a-1-1", "2", "20", -3.0), ("a-1-1", "3", "30", -1.0),
                          ("a-2-1", "1", "10", 1.0), ("a-2-1", "2", "30", -1.0)])
    assert as_set(accounts.unusual_account_pairs(gl)) == [("10", "20", "a-1-1", 5.0, -5.0)]
    assert "SortAggregate" not in sides[0]._jdf.queryExecution().executedPlan().toString()


def test_lines_that_nothing_can_cancel_are_not_stored_between(spark, monkeypatch, out_dir):
    rows = [("a-1-1", str(i), "10", float(i + 1)) for i in range(500)] + [("a-1-1", "x", "10", -7.0)]
    gl_frame(spark, rows).write.parquet(f"{out_dir}/gl")
    parts = []
    split = clearing.split_by_keys
    monkeypatch.setattr(clearing, "split_by_keys", lambda *a: parts.append(split(*a)) or parts[-1])
    assert sorted(r.GL_Line_Number for r in clearing.clear_accounts(spark, f"{out_dir}/gl", f"{out_dir}/out").collect()) == ["6", "x"]
    assert spark.read.parquet(f"{out_dir}/out/open.parquet").count() == 499
    assert 2 <= parts[0][0].count() < 10


def test_tasks_that_compare_ledgers_do_not_hold_what_they_read(spark, monkeypatch):
    gl = gl_frame(spark, [("a-1-1", str(i), "10", 1.0) for i in range(9)])
    sides = _record(monkeypatch, changes, "measured_join_side")
    assert changes.ledger_changes(gl, gl.where("GL_Line_Number <> '3'")).count() == 1
    assert "Aggregate" not in plan_below_shuffle(sides[0])


def test_tasks_that_prepare_lines_do_not_hold_what_they_read(spark):
    gl = gl_frame(spark, [("a-1-1", str(i), "10", 1.0) for i in range(9)] * 2)
    assert "Aggregate" not in plan_below_shuffle(prepared_lines(gl)) and prepared_lines(gl).count() == 9


def test_only_likely_twins_are_compared_line_by_line(spark, monkeypatch):
    grouped = _record(monkeypatch, controls, "dealt_out")
    gl = gl_frame(spark, [(f"a-{i}-1", str(n), "10", float(i % 50 + n)) for i in range(51) for n in (1, 1, 2)])
    assert as_set(controls.duplicate_journals(gl)) == [("a-0-1", "a-0-1", 2, 2), ("a-50-1", "a-0-1", 2, 2)]
    assert grouped[0].select("GL_Journal_ID").distinct().count() == 2


def test_stored_rows_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f for d in folders for f in Path(str(d)).rglob("shuffle_*.data")}
    before = files()
    rows = stored(spark.range(1000).selectExpr("id % 7 AS k").repartition(5, "k").groupBy("k").count())
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before
    assert rows.count() == 7
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
