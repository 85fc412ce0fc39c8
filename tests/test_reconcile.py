"""Completeness variants on a hand-sized set of accounts."""

from __future__ import annotations

import pytest

from ledgerlens.operators.reconcile import account_activity, account_balances, completeness
from tests.helpers import gl_rows, tb_rows


def _gl(spark):
    rows = [("U", "D1", "Y", "1", "d", acct, amt, "U-D1-Y")
            for acct, amt in [("100", 30.0), ("100", 20.0), ("200", 10.0), ("300", 5.0),
                              ("600", None), (None, 7.0)]]
    return gl_rows(spark, rows)


def _tb(spark):
    return tb_rows(spark, [("U", "Y", "100", 100.0, 150.0), ("U", "Y", "200", 0.0, 12.0),
                           ("U", "Y", "400", 40.0, 40.0), ("U", "Y", "500", 40.0, 30.0),
                           ("U", "Y", "600", 1.0, 1.0), ("U", "Y", "700", 10.0, 10.0),
                           ("U", "Y", "700", 5.0, 6.0), ("U", "Y", "800", None, 3.0),
                           ("U", "Y", None, 2.0, 9.0)])


def _table(df):
    """Account -> list of (Activity, Difference) rows."""
    out: dict = {}
    for r in df.collect():
        out.setdefault(r["Account_Number"], []).append((r["Activity"], r["Difference"]))
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_default_keeps_every_account_and_fills_zero(spark):
    got = _table(completeness(_gl(spark), _tb(spark)))
    assert got == {"100": [(50.0, 0.0)], "200": [(10.0, -2.0)], "300": [(5.0, 5.0)],
                   "400": [(0.0, 0.0)], "500": [(0.0, 10.0)], "600": [(0.0, 0.0)],
                   "700": [(0.0, -1.0)], "800": [(0.0, -3.0)],
                   None: sorted([(7.0, 7.0), (0.0, -7.0)], key=str)}


def test_tb_accounts_keep_gaps_null(spark):
    got = _table(completeness(_gl(spark), _tb(spark), scope="tb", missing="zero_in_difference"))
    assert got == {"100": [(50.0, 0.0)], "200": [(10.0, -2.0)], "400": [(None, 0.0)],
                   "500": [(None, 10.0)], "600": [(None, 0.0)], "700": [(None, -1.0)],
                   "800": [(None, -3.0)], None: [(None, -7.0)]}


def test_null_gaps(spark):
    got = _table(completeness(_gl(spark), _tb(spark), missing="null"))
    assert got["300"] == [(5.0, None)]
    assert got["400"] == [(None, None)]
    assert got["800"] == [(None, None)]
    assert got["100"] == [(50.0, 0.0)]
    assert got[None] == sorted([(7.0, None), (None, None)], key=str)


def test_tb_keys_null_out_ledger_only_keys(spark):
    report = completeness(_gl(spark), _tb(spark), keys="tb", missing="nan_to_zero")
    ledger_only = [r for r in report.collect() if r["Business_Unit_Code"] is None]
    assert sorted(r["Activity"] for r in ledger_only) == [5.0, 7.0]
    assert all(v is not None for r in report.collect() for v in list(r)[3:])


def test_nan_propagates_in_default_and_becomes_zero_in_tb_keys(spark):
    gl = gl_rows(spark, [("U", "D", "Y", "1", "d", "100", float("nan"), "U-D-Y")])
    tb = tb_rows(spark, [("U", "Y", "100", 1.0, 1.0)])
    default = completeness(gl, tb).collect()[0]
    assert default["Activity"] != default["Activity"]
    assert default["Difference"] != default["Difference"]
    zeroed = completeness(gl, tb, keys="tb", missing="nan_to_zero").collect()[0]
    assert (zeroed["Activity"], zeroed["Difference"]) == (0.0, 0.0)


def test_sorted_nulls_first(spark):
    keys = [tuple(r)[:3] for r in completeness(_gl(spark), _tb(spark)).collect()]
    assert keys[0][2] is None


def test_padded_account_is_its_own_key(spark):
    gl = gl_rows(spark, [("U", "D", "Y", "1", "d", " 100", 1.0, "U-D-Y"),
                         ("U", "D", "Y", "2", "d", "100", 2.0, "U-D-Y")])
    got = {r["GL_Account_Number"]: r["Activity"] for r in account_activity(gl).collect()}
    assert got == {" 100": 1.0, "100": 2.0}


def test_balances_add_repeated_rows(spark):
    got = {r["TB_Account_Number"]: (r["Opening_Balance"], r["Ending_Balance"])
           for r in account_balances(_tb(spark)).collect()}
    assert got["700"] == (15.0, 16.0)
    assert got["800"] == (None, 3.0)


def test_activity_total_equals_ledger_total(spark, small_folder):
    from pyspark.sql import functions as F

    from ledgerlens.functions.amounts import exact_total
    from ledgerlens.sources.readers import read_gl

    gl = read_gl(spark, f"{small_folder}/gl_lines.parquet")
    finite = gl.where(~F.isnan("GL_Local_Amount"))
    by_key = account_activity(finite).agg(exact_total("Activity")).first()[0]
    whole = finite.agg(exact_total("GL_Local_Amount")).first()[0]
    assert by_key == pytest.approx(whole, abs=1e-6)


def test_bad_option_rejected(spark):
    with pytest.raises(ValueError):
        completeness(_gl(spark), _tb(spark), scope="gl")


def test_empty_ledger(spark, out_dir):
    from ledgerlens.operators.journals import unbalanced_lines
    from ledgerlens.sources.contracts import GL_SCHEMA
    from ledgerlens.sources.readers import read_gl

    spark.createDataFrame([], GL_SCHEMA).write.parquet(out_dir + "/gl")
    gl = read_gl(spark, out_dir + "/gl")
    assert unbalanced_lines(gl).count() == 0
    rows = completeness(gl, _tb(spark)).collect()
    assert len(rows) == 8  # eight TB keys; account 700's two rows share one
    assert all(r["Activity"] == 0.0 for r in rows)
