"""Summaries checked against brute-force versions on the ledger tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators.summaries import journal_count_approx, journal_id_mismatch
from ledgerlens.sources.readers import read_gl
from tests.helpers import gl_rows


def test_approx_journal_count_within_five_percent(spark, data_dir):
    for name in ("sf0.01", "odd"):
        gl = read_gl(spark, os.path.join(data_dir, name, "gl_lines.parquet"))
        keys = ["GL_Business_Unit_Code", "GL_Fiscal_Year"]
        exact = {tuple(r[:2]): r[2] for r in gl.groupBy(*keys).agg(
            F.countDistinct("GL_Journal_ID")).collect()}
        approx = {tuple(r[:2]): r[2] for r in journal_count_approx(gl).collect()}
        assert approx.keys() == exact.keys()
        for key, n in exact.items():
            if n == 0:
                assert approx[key] == 0
            else:
                assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_group_without_journal_ids_counts_zero(spark):
    gl = gl_rows(spark, [("U", "D", "Y", "1", "d", "1000", 1.0, None),
                         ("U", "D", "Y", "2", "d", "1000", 1.0, None)])
    assert [tuple(r) for r in journal_count_approx(gl).collect()] == [("U", "Y", 0)]


def test_mismatch_is_null_safe(spark):
    gl = gl_rows(spark, [
        ("U", "D", "Y", "1", "d", "1000", 1.0, "U-D-Y"),      # matches
        ("U", "D", "Y", "1", "d", "1000", 1.0, "u-D-Y"),      # case differs
        (None, "D", "Y", "1", "d", "1000", 1.0, None),       # both null: agree
        (None, "D", "Y", "1", "d", "1000", 1.0, "-D-Y"),     # expected null
        ("U", "D", "Y", "1", "d", "1000", 1.0, None),        # id missing
    ])
    got = sorted((r["GL_Journal_ID"] or "", r["Expected_Journal_ID"] or "")
                 for r in journal_id_mismatch(gl).collect())
    assert got == [("", "U-D-Y"), ("-D-Y", ""), ("u-D-Y", "U-D-Y")]


def test_duplicate_lines_exact_with_nulls_and_nan(spark):
    from ledgerlens.operators.duplicates import duplicate_lines

    nan = float("nan")
    row = ("U", "D", "Y", "1", "d", "1000", 5.0, "U-D-Y")
    gl = gl_rows(spark, [
        row, row, row,                                      # three copies
        ("U", None, "Y", "1", "d", "1000", nan, None),      # twice, with nulls and NaN
        ("U", None, "Y", "1", "d", "1000", nan, None),
        (None, "U", "Y", "1", "d", "1000", nan, None),      # same values moved: not a copy
        ("U", "D", "Y", "2", "d", "1000", 5.0, "U-D-Y"),    # once
    ])
    got = sorted((r["GL_Doc_Number"] or "", r["Copies"]) for r in duplicate_lines(gl).collect())
    assert got == [("", 2), ("D", 3)]
    assert duplicate_lines(gl, broadcast_limit_bytes=0).count() == 2
