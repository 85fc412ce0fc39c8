"""Audit controls and ledger preparation on small rows worked out by hand."""

from __future__ import annotations

import datetime

from ledgerlens.operators.controls import duplicate_journals, late_postings, opening_balance_check
from ledgerlens.plans.prepare import prepare_ledger, prepared_lines
from tests.helpers import as_set, gl_frame, gl_rows, tb_rows

NAN = float("nan")


def test_late_postings_reads_three_date_forms(spark):
    line = lambda journal, date, amount=1.0, year="2024": ("U", "1", year, "1", date, "1000", amount, journal)
    gl = gl_rows(spark, [line("a", "2025-01-02"), line("a", "20250105"), line("a", "2024-12-31"), line("b", "03/01/2025", NAN),
                         line("c", "2025-02-30"), line("c", "2025-01-02\n"), line("c", None), line("c", "2025-01-02", 0.0),
                         line("d", "2026-01-02", year="2025"), line(None, "2025-01-02")])
    day = datetime.date
    calendar = spark.createDataFrame(
        [("U", "2024", day(2024, 12, 28)), ("U", "2024", day(2024, 12, 31)), ("U", "2024", None), (None, "2025", day(2025, 1, 1))],
        "FC_Business_Unit_Code string, FC_Fiscal_Year string, FC_End_Date date")
    assert as_set(late_postings(gl, calendar)) == [("a", 2, day(2025, 1, 5), 5), ("b", 1, day(2025, 1, 3), 3)]


def test_opening_balance_check_covers_both_years(spark):
    tb = tb_rows(spark, [("U", "2024", "1", 0.0, 5.0), ("U", "2024", "1", 0.0, 0.1), ("U", "2024", "2", 0.0, NAN),
                         ("U", "2025", "1", 5.0, 7.0), ("U", "2025", "3", None, 1.0), ("U", "2027", "1", 9.0, 9.0),
                         ("V", "2025", "1", 1.0, 1.0), (None, "2025", "1", 1.0, 1.0), ("U", "20x5", "1", 1.0, 1.0)])
    assert as_set(opening_balance_check(tb)) == [
        ("U", "2025", "1", 5.1, 5.0, -0.1), ("U", "2025", "2", "nan", 0.0, "nan"), ("U", "2025", "3", 0.0, 0.0, 0.0)]


def test_duplicate_journals_pairs_lines_in_any_order(spark):
    gl = gl_frame(spark, [("U-1-2024", "1", "10", 5.0), ("U-1-2024", "2", "20", -5.0), ("U-1-2024", "2", "20", -5.0),
                          ("U-2-2025", "1", "20", -5.0000000001), ("U-2-2025", "2", "10", 5.0), ("U-2-2025", "3", "10", 0.0),
                          ("U-3-2024", "1", "10", 5.0), ("U-3-2024", "2", "20", -5.0), ("U-3-2024", "3", "20", -5.0),
                          ("V-1-2024", "1", "10", 5.0), ("V-1-2024", "2", "20", -5.0),
                          ("W-1-2024", "1", None, NAN), ("W-2-2024", "7", None, NAN)])
    assert as_set(duplicate_journals(gl)) == [
        ("U-1-2024", "U-1-2024", 2, 2), ("U-2-2025", "U-1-2024", 2, 2),
        ("W-1-2024", "W-1-2024", 2, 1), ("W-2-2024", "W-1-2024", 2, 1)]


def test_prepare_ledger_accounts_for_every_line(spark, tmp_path):
    good = ("U", "1", "2024", "1", None, "1000", 2.0, "U-1-2024")
    main = gl_rows(spark, [good, ("U", "1", "2024", "1", None, " 1000 ", 2.0, "u-1-2024"), ("U", "1", "2024", "2", None, "  ", 2.0, None),
                           ("U", "1", "2024", "2", None, "1000", NAN, None), ("U", "1", "2024", "2", None, "1000", NAN, None)])
    extract = gl_rows(spark, [good, (None, "1", "2024", "1", None, "1000", 2.0, "x")]).selectExpr("'A' as source", "*")
    main.write.parquet(f"{tmp_path}/main")
    extract.write.parquet(f"{tmp_path}/extract")
    out = prepare_ledger(spark, f"{tmp_path}/main", f"{tmp_path}/extract", f"{tmp_path}/out")
    assert as_set(out) == [good]
    assert as_set(prepared_lines(out)) == [good]
    assert spark.read.parquet(f"{tmp_path}/out/unusable.parquet").count() == 4
