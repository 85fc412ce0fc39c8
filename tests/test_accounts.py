"""Hand-worked rows for the account reports, the clearing of accounts and ledger changes."""

import math

from pyspark.sql import functions as F

from ledgerlens.operators.accounts import amount_outliers, running_account_balance, unusual_account_pairs
from ledgerlens.operators.changes import ledger_changes
from ledgerlens.operators.reconcile import explain_differences
from ledgerlens.operators.running import running_sums
from ledgerlens.plans.clearing import clear_accounts
from tests.helpers import as_set, gl_frame, gl_rows, tb_rows


def test_running_sums_of_a_group_in_many_ranges(spark):
    """One group holds most rows, so it is split; the sums go on over the ranges."""
    rows = [(None if i % 10 == 0 else "hot" if i % 10 < 8 else f"g{i % 3}", i, i % 7 if i % 5 else None) for i in range(3000)]
    got = running_sums(spark.createDataFrame(rows, "k string, i int, v long"), ["k"], [F.col("i")], ["v"]).collect()
    so_far, expected = {}, {}
    for k, i, v in rows:
        if v is not None:
            so_far[k] = so_far.get(k, 0) + v
        expected[i] = so_far.get(k)
    assert {r.i: r.v for r in got} == expected


def test_statement(spark):
    line = lambda date, amount, account="1": ("u", "d", "2024", "1", date, account, amount, "j")
    gl = gl_rows(spark, [line("2024-01-02", 1.1), line("20240102", 2.2), line("01/01/2024", -5.0), line("2024-02-30", 1.0), line(None, 1.0),
                         line("2024-03-01", None), line("2024-01-01", math.nan, "2"), line("2024-01-02", 1.0, "2"), line("2024-01-01", 0.0, None)])
    tb = tb_rows(spark, [("u", "2024", "1", 10.0, 0.0), ("u", "2024", "1", 0.5, 0.0), ("u", "2024", None, 7.0, 0.0)])
    got = [(r.Account_Number, str(r.Posting_Date), str(r.Day_Total), str(r.Balance)) for r in running_account_balance(gl, tb).collect()]
    assert sorted(got, key=str) == sorted([("1", "2024-01-01", "-5.0", "5.5"), ("1", "2024-01-02", "3.3", "8.8"), ("1", "None", "2.0", "10.8"),
                                           ("2", "2024-01-01", "nan", "nan"), ("2", "2024-01-02", "1.0", "nan"), (None, "2024-01-01", "0.0", "0.0")], key=str)


def test_outliers_use_the_lower_median_and_exact_limits(spark):
    gl = gl_frame(spark, [("a-1-2024", str(i), "1", x) for i, x in enumerate([0.1, -0.1, 5.0, 100.0, -100.000001, 0.0, None, math.nan])])
    assert as_set(amount_outliers(gl).select("GL_Local_Amount", "Account_Median")) == []
    less = gl.where("GL_Local_Amount <> 5")
    assert as_set(amount_outliers(less).select("GL_Local_Amount", "Account_Median")) == [(-100.000001, 0.1)]


def test_account_pairs(spark):
    gl = gl_frame(spark, [("a-1-1", "1", "10", 5.0), ("a-1-1", "2", "20", -5.0), ("a-1-1", "2", "20", -5.0), ("a-2-1", "1", "10", 1.0),
                          ("a-2-1", "2", "20", -1.0), ("a-2-1", "3", "10", -1.0), ("a-3-1", "1", "30", math.nan), ("a-3-1", "2", "20", -2.0)])
    assert as_set(unusual_account_pairs(gl)) == [("10", "10", "a-2-1", 1.0, -1.0)]


def test_clearing(spark, out_dir):
    """Three debits of 5 and two credits: the two earlier debits cancel. A repeated line counts as two."""
    line = lambda date, number, amount, account="1": ("u", "d", "2024", number, date, account, amount, "j")
    rows = [line("2024-01-03", "1", 5.0), line("01/01/2024", "2", 5.0), line("20240102", "3", 5.0), line(None, "4", -5.0), line(None, "4", -5.0),
            line("2024-01-01", "5", 7.0), line("2024-01-01", "6", -7.0, "2"), line("2024-01-01", "7", 0.0), line("2024-01-01", "8", math.nan), line("x", "9", None)]
    gl_rows(spark, rows).write.parquet(f"{out_dir}/gl")
    cancelled = clear_accounts(spark, f"{out_dir}/gl", f"{out_dir}/out")
    assert sorted(r.GL_Line_Number for r in cancelled.collect()) == ["2", "3", "4", "4"]
    left = spark.read.parquet(f"{out_dir}/out/open.parquet")
    assert as_set(left) == as_set(gl_rows(spark, [r for r in rows if r[3] in "156789"]))


def test_changes(spark):
    a, b, c = (("u", "d", "2024", "1", None, "1", x, "j") for x in (1.0, math.nan, 3.0))
    before, after = gl_rows(spark, [a, a, b, b, c]), gl_rows(spark, [a, b, b, c, c, c])
    counts = lambda x, y: sorted((str(r.GL_Local_Amount), r.Copies_Before, r.Copies_After) for r in ledger_changes(x, y).collect())
    assert counts(before, after) == [("1.0", 2, 1), ("3.0", 1, 3)]
    assert counts(after, before) == [("1.0", 1, 2), ("3.0", 3, 1)] and counts(before, before) == []


def test_explained_differences(spark):
    """A line loaded three times explains 4 of the difference of 5; a padded account is the same account."""
    line = lambda account, amount: ("u", "d", "2024", "1", None, account, amount, "j")
    gl = gl_rows(spark, [line("1", 2.0)] * 3 + [line(" 1 ", 1.0), line("2", 4.0), line(None, 9.0)])
    tb = tb_rows(spark, [("u", "2024", "1", 0.0, 2.0), ("u", "2024", "2 ", 6.0, 10.0), ("u", "2024", "3", 1.0, 1.5), ("u", "2024", "3", 1.0, 1.5)])
    assert as_set(explain_differences(gl, tb)) == [("u", "2024", "1", True, 5.0, 4.0, 0.0, 1.0), ("u", "2024", "3", True, -1.0, 0.0, -0.5, -0.5)]
