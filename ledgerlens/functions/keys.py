"""Key expressions: journal ids and fiscal-year labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def journal_id(unit: Column | str, doc: Column | str, year: Column | str) -> Column:
    """Unit, document number and year joined with '-', null if any is null.

    ``concat`` is used on purpose: ``concat_ws`` would skip a null part and
    build an id that looks valid.
    """
    return F.concat(F.col(unit) if isinstance(unit, str) else unit, F.lit("-"),
                    F.col(doc) if isinstance(doc, str) else doc, F.lit("-"),
                    F.col(year) if isinstance(year, str) else year)


def fiscal_year_label(stack: Column | str) -> Column:
    """A stack number as a fiscal year: decimal, zero-padded to at least four
    characters ('0007'); longer numbers keep every digit ('12345')."""
    return F.format_string("%04d", F.col(stack) if isinstance(stack, str) else stack)


def year_number(label: Column | str) -> Column:
    """A fiscal-year label back as a number, for ordering labels of any length."""
    return (F.col(label) if isinstance(label, str) else label).cast("long")
