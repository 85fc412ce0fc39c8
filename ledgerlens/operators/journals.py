"""Journal balance checks.

A journal is the set of ledger lines that share ``GL_Journal_ID`` (exact
text). Its signed amounts should net to zero. The reports here total every
journal exactly and list the lines of those that do not balance.

Three flag rules are offered:

* ``"half_up"`` (default): lines with a non-zero amount count; a journal is
  flagged when its absolute total rounded half up to cents is above 0, that
  is at least 0.005.
* ``"half_even"``: the same lines, but half-to-even rounding, so a journal
  off by exactly 0.005 passes.
* a ``tolerance``: lines and totals count only when their absolute value is
  above the tolerance; no rounding.

NaN amounts are kept and make their journal's total NaN, which is flagged.
Lines with a null amount or a null journal id never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import ExactAmount, amount_parts, sum_of_parts
from ledgerlens.operators.sizing import DEFAULT_BROADCAST_LIMIT_BYTES, measured_join_side
from ledgerlens.operators.ordering import sorted_report

JOURNAL = "GL_Journal_ID"
AMOUNT = "GL_Local_Amount"
REPORT_COLUMNS = ["GL_Journal_ID", "GL_Line_Number", "GL_Effective_Date",
                  "GL_Account_Number", "GL_Local_Amount"]


def _check_rule(rounding: str) -> None:
    if rounding not in ("half_up", "half_even"):
        raise ValueError(f"rounding must be 'half_up' or 'half_even', not {rounding!r}")


def line_counts(amount: Column, tolerance: str | None = None) -> Column:
    """Whether a line takes part in its journal's total.

    Without a tolerance: amount not null and not 0 (NaN counts); the scan
    receives this as a pushed filter. With one: absolute amount above the
    tolerance, or NaN, written as plain comparisons rather than ``abs``.
    """
    if tolerance is None:
        return amount != F.lit(0.0)
    t = float(tolerance)
    return (amount > F.lit(t)) | (amount < F.lit(-t)) | F.isnan(amount)


def counted_lines(gl: DataFrame, tolerance: str | None = None) -> DataFrame:
    """Ledger lines that take part in journal totals."""
    return gl.where(F.col(JOURNAL).isNotNull() & line_counts(F.col(AMOUNT), tolerance))


def journal_totals(gl: DataFrame, tolerance: str | None = None) -> DataFrame:
    """Exact net amount and line count per journal over its counted lines.

    Columns: GL_Journal_ID, Journal_Total (double), Line_Count (bigint).
    A journal of a third of all rows is no problem: the sum is computed
    partially on every map task before the shuffle.
    """
    totals = journal_sums(gl, tolerance)
    return totals.select(JOURNAL,
                         ExactAmount.from_columns("total").as_double().alias("Journal_Total"),
                         "Line_Count")


def journal_sums(gl: DataFrame, tolerance: str | None = None) -> DataFrame:
    """Exact sum parts (``total__hi`` to ``total__nonfinite``, read with
    ``ExactAmount.from_columns("total")``) and line count per journal over
    its counted lines."""
    return (counted_lines(gl, tolerance)
            .select(JOURNAL, *amount_parts(AMOUNT, "total"))
            .groupBy(JOURNAL)
            .agg(*sum_of_parts("total"), F.count(F.lit(1)).alias("Line_Count")))


def journal_is_flagged(total: ExactAmount, rounding: str = "half_up",
                       tolerance: str | None = None) -> Column:
    """The flag rule applied to a journal's exact total."""
    if tolerance is not None:
        return total.abs_above(tolerance)
    _check_rule(rounding)
    return total.abs_rounds_above_zero(rounding)


def unbalanced_journal_totals(gl: DataFrame, rounding: str = "half_up",
                              tolerance: str | None = None) -> DataFrame:
    """One row per flagged journal with its exact total and line count."""
    sums = journal_sums(gl, tolerance)
    total = ExactAmount.from_columns("total")
    return (sums.where(journal_is_flagged(total, rounding, tolerance))
            .select(JOURNAL, total.as_double().alias("Journal_Total"), "Line_Count"))


def unbalanced_line_rows(gl: DataFrame, rounding: str = "half_up",
                         tolerance: str | None = None, join: str = "measured",
                         broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
                         sums: DataFrame | None = None) -> DataFrame:
    """Every counted line of a flagged journal, with all its ledger columns.

    The flagged journal ids are a semi-join filter on the lines. With
    ``join="measured"`` they are checkpointed and broadcast when provably
    small, so the lines are never shuffled; otherwise (or with
    ``join="shuffle"``) it is a sort-merge semi join whose skewed partitions
    adaptive execution splits. ``sums`` may pass journal sums already
    computed with the same ``tolerance`` (see :mod:`ledgerlens.operators.combined`).
    """
    if join not in ("measured", "shuffle"):
        raise ValueError(f"join must be 'measured' or 'shuffle', not {join!r}")
    total = ExactAmount.from_columns("total")
    flagged = ((journal_sums(gl, tolerance) if sums is None else sums)
               .where(journal_is_flagged(total, rounding, tolerance))
               .select(JOURNAL))
    if join == "measured":
        flagged = measured_join_side(flagged, [JOURNAL], broadcast_limit_bytes)
    return counted_lines(gl, tolerance).join(flagged, JOURNAL, "left_semi")


def unbalanced_lines(gl: DataFrame, rounding: str = "half_up", tolerance: str | None = None,
                     sort: bool = True, join: str = "measured",
                     broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
                     sums: DataFrame | None = None) -> DataFrame:
    """The unbalanced-lines report.

    One row per counted line of a flagged journal (a line stored twice
    appears twice) with its own journal id, line number, effective date,
    account and amount. Sorted by journal id, then line number, both as
    text, unless ``sort=False``.

    Before the sort the report is checkpointed (see
    :mod:`ledgerlens.operators.ordering`), so the ledger is not scanned
    again for the sort's sample.
    """
    rows = unbalanced_line_rows(gl, rounding, tolerance, join, broadcast_limit_bytes, sums)
    report = rows.select(*REPORT_COLUMNS)
    return sorted_report(report, JOURNAL, "GL_Line_Number") if sort else report
