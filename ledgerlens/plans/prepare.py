"""One ledger fit for audit from the main ledger and a subsidiary extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import is_finite
from ledgerlens.functions.keys import journal_id
from ledgerlens.operators.sizing import dealt_out
from ledgerlens.sources.contracts import GL_NAMES
from ledgerlens.sources.readers import read_gl, read_gl_lenient, union_ledgers
from ledgerlens.sources.sinks import refuse_overlap, write_report


def usable_line() -> Column:
    """Whether a line can be audited: it has a unit, document, year, account and finite amount."""
    named = [F.col(c).isNotNull() for c in ("GL_Business_Unit_Code", "GL_Doc_Number", "GL_Fiscal_Year")]
    return (named[0] & named[1] & named[2] & F.coalesce(F.trim("GL_Account_Number") != "", F.lit(False))
            & F.coalesce(is_finite("GL_Local_Amount"), F.lit(False)))


def prepared_lines(gl: DataFrame) -> DataFrame:
    """Usable lines with trimmed accounts and rebuilt journal ids, each kept once."""
    lines = (gl.where(usable_line())
             .withColumns({"GL_Account_Number": F.trim("GL_Account_Number"),
                           "GL_Journal_ID": journal_id("GL_Business_Unit_Code", "GL_Doc_Number", "GL_Fiscal_Year")})
             .select(*GL_NAMES))
    return dealt_out(lines, *[c for c in GL_NAMES if c != "GL_Local_Amount"]).distinct()


def prepare_ledger(spark: SparkSession, gl_path: str, extract_path: str, output: str) -> DataFrame:
    """Write ``output``/gl.parquet and ``output``/unusable.parquet, and return the prepared ledger.

    Both inputs are validated before anything is written; the extract may have
    its columns in another order and extra ones. Unusable lines are stored as
    they came, repeats included.
    """
    refuse_overlap(spark, output, [gl_path, extract_path])
    lines = union_ledgers(read_gl(spark, gl_path), read_gl_lenient(spark, extract_path))
    write_report(prepared_lines(lines), f"{output}/gl.parquet")
    write_report(lines.where(~usable_line()), f"{output}/unusable.parquet")
    return spark.read.schema(lines.schema).parquet(f"{output}/gl.parquet")
