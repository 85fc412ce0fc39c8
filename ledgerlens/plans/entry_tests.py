"""All journal-entry tests over a ledger in one job, for choosing the journals to examine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import exact_total
from ledgerlens.operators import accounts, controls, summaries
from ledgerlens.operators.journals import AMOUNT, JOURNAL, unbalanced_journal_totals
from ledgerlens.operators.sizing import measured_join_side, split_by_keys
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_NAMES
from ledgerlens.sources.readers import read_gl
from ledgerlens.sources.sinks import refuse_overlap, write_report


def journal_findings(gl: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per journal with a finding: a true or false column per test, and the number of true ones."""
    tests = {
        "Unbalanced": unbalanced_journal_totals(gl),
        "Late": controls.late_postings(gl, calendar),
        "Duplicate": controls.duplicate_journals(gl),
        "Wrong_ID": summaries.journal_id_mismatch(gl),
        "Outlier": accounts.amount_outliers(gl),
        "Unusual_Accounts": accounts.unusual_account_pairs(gl),
    }
    found = None
    for name, rows in tests.items():
        one = rows.where(F.col(JOURNAL).isNotNull()).select(JOURNAL, F.lit(name).alias("test"))
        found = one if found is None else found.unionAll(one)
    flags = [F.bool_or(F.col("test") == name).alias(name) for name in tests]
    return found.groupBy(JOURNAL).agg(*flags).withColumn("Findings", sum((F.col(name).cast("int") for name in tests), F.lit(0)))


def run_entry_tests(spark: SparkSession, gl_path: str, calendar_path: str, output: str) -> DataFrame:
    """Write ``output``/journals.parquet and ``output``/lines.parquet, and return the list of journals.

    The list has the findings of each journal and the exact sum of its debits;
    the lines are all ledger lines of the listed journals, as they came.
    """
    refuse_overlap(spark, output, [gl_path, calendar_path])
    checkpoint_root(spark)
    gl = read_gl(spark, gl_path)
    findings = journal_findings(gl, spark.read.parquet(calendar_path)).checkpoint()
    likely, _ = split_by_keys(gl, findings, [JOURNAL])
    lines = likely.join(measured_join_side(findings.select(JOURNAL), [JOURNAL]), JOURNAL, "left_semi")
    debits = gl.where((F.col(AMOUNT) > 0) & ~F.isnan(AMOUNT)).groupBy(JOURNAL).agg(exact_total(AMOUNT).alias("Debit_Total"))
    listed = findings.join(debits, JOURNAL, "left").withColumn("Debit_Total", F.coalesce("Debit_Total", F.lit(0.0)))
    write_report(listed, f"{output}/journals.parquet")
    write_report(lines.select(*GL_NAMES), f"{output}/lines.parquet")
    return spark.read.parquet(f"{output}/journals.parquet")
