"""Summaries per business unit and fiscal year, and journal-id checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import exact_total
from ledgerlens.functions.keys import journal_id
from ledgerlens.operators.journals import unbalanced_line_rows
from ledgerlens.operators.reconcile import REPORT_KEY, completeness
from ledgerlens.sources.contracts import GL_NAMES

UNIT_YEAR = ["GL_Business_Unit_Code", "GL_Fiscal_Year"]
AMOUNT = "GL_Local_Amount"


def ledger_control_totals(gl: DataFrame) -> DataFrame:
    """Control totals per (unit, year): lines, distinct journals, debits,
    credits and net amount, all sums exact.

    NaN is neither a debit nor a credit (Spark orders NaN above every number,
    so it is excluded explicitly) but makes the net total NaN. The distinct
    journal count is planned as a two-level aggregate whose first level is
    keyed by journal, so a hot journal collapses on the map side.
    """
    amount = F.col(AMOUNT)
    not_nan = ~F.isnan(amount)
    debit = F.when(not_nan & (amount > 0), amount)
    credit = F.when(not_nan & (amount < 0), amount)
    return gl.groupBy(*UNIT_YEAR).agg(
        F.count(F.lit(1)).alias("Line_Count"),
        F.countDistinct("GL_Journal_ID").alias("Journal_Count"),
        F.coalesce(exact_total(debit), F.lit(0.0)).alias("Debit_Total"),
        F.coalesce(exact_total(credit), F.lit(0.0)).alias("Credit_Total"),
        exact_total(amount).alias("Net_Total"))


def unbalanced_by_unit_year(gl: DataFrame, rounding: str = "half_up",
                            tolerance: str | None = None, join: str = "measured") -> DataFrame:
    """Counts of unbalanced journals and lines per (unit, year), taken from
    exactly the lines of the unbalanced-lines report, each with its own unit
    and year."""
    lines = unbalanced_line_rows(gl, rounding, tolerance, join)
    return lines.groupBy(*UNIT_YEAR).agg(
        F.countDistinct("GL_Journal_ID").alias("Unbalanced_Journals"),
        F.count(F.lit(1)).alias("Unbalanced_Lines"),
        exact_total(AMOUNT).alias("Line_Amount_Total"))


def completeness_by_unit_year(gl: DataFrame, tb: DataFrame) -> DataFrame:
    """The completeness report summarised per (unit, year): accounts checked,
    accounts whose difference is not exactly 0 (NaN included) and the exact
    total difference."""
    report = completeness(gl, tb, sort=False)
    diff = F.col("Difference")
    return report.groupBy(*REPORT_KEY[:2]).agg(
        F.count(F.lit(1)).alias("Accounts"),
        F.count(F.when(diff != F.lit(0.0), F.lit(1))).alias("Accounts_With_Difference"),
        exact_total(diff).alias("Difference_Total"))


def journal_id_mismatch(gl: DataFrame) -> DataFrame:
    """Lines whose journal id is not unit-document-year.

    The expected id is null when any part is null; a null id differs from
    any text and two nulls agree (null-safe comparison).
    """
    expected = journal_id("GL_Business_Unit_Code", "GL_Doc_Number", "GL_Fiscal_Year")
    return (gl.select(*GL_NAMES, expected.alias("Expected_Journal_ID"))
            .where(~F.col("GL_Journal_ID").eqNullSafe(F.col("Expected_Journal_ID"))))


def journal_count_approx(gl: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct journals per (unit, year) with a HyperLogLog sketch.

    Each group keeps a sketch of at most 2**``sketch_bits`` registers instead
    of its journal ids. Small groups are counted exactly by the sketch's
    sparse form; large ones have a standard error below 1%. A group without
    journal ids gives 0.
    """
    sketch = F.hll_sketch_agg("GL_Journal_ID", F.lit(sketch_bits))
    return gl.groupBy(*UNIT_YEAR).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("Approx_Journals"))
