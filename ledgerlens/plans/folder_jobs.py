"""Jobs over a ledger folder.

A ledger folder holds the audit's tables as Parquet datasets named
``gl_lines``, ``tb_balances``, ``gl_extract``, ``gl_seed``, ``tb_seed`` and
``fiscal_calendar`` (each ``<name>.parquet``, a file or a folder of files). Every function here
takes a session and such a folder and returns a DataFrame; jobs that write
place their output in a new folder below the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import accounts, changes, controls, duplicates, journals, layout, reconcile, summaries
from ledgerlens.plans import audit, clearing, entry_tests, incremental, prepare, scaleout
from ledgerlens.session import scratch_folder
from ledgerlens.sources.contracts import GL_SCHEMA, TB_SCHEMA
from ledgerlens.sources.readers import (
    read_gl,
    read_gl_and_tb,
    read_gl_lenient,
    read_tb,
    schema_report,
    union_ledgers,
)
from ledgerlens.sources.sinks import write_report

# Stacks and stacks per file of the small scale-out jobs, and of the
# published benchmark scale-out (4,247 stacks, ten per file).
SMALL_STACKS, SMALL_CHUNKS = 3, 2
BENCHMARK_STACKS, BENCHMARK_CHUNKS = 4247, 10


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _gl(spark: SparkSession, folder: str) -> DataFrame:
    return read_gl(spark, table_path(folder, "gl_lines"))


def _tb(spark: SparkSession, folder: str) -> DataFrame:
    return read_tb(spark, table_path(folder, "tb_balances"))


def _both(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_gl_and_tb(spark, table_path(folder, "gl_lines"), table_path(folder, "tb_balances"))


# -- journal reports ---------------------------------------------------------

def unbalanced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of journals off by at least half a cent (half-up rounding)."""
    return journals.unbalanced_lines(_gl(spark, folder))


def unbalanced_lines_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Lines above 0.00001 of journals off by more than 0.00001."""
    return journals.unbalanced_lines(_gl(spark, folder), tolerance="0.00001")


def unbalanced_lines_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of journals off by more than half a cent (half-even rounding)."""
    return journals.unbalanced_lines(_gl(spark, folder), rounding="half_even")


def unbalanced_journal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged journals with their exact totals and line counts."""
    return journals.unbalanced_journal_totals(_gl(spark, folder))


def journal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact net amount per journal over its non-zero lines."""
    return journals.journal_totals(_gl(spark, folder))


def unbalanced_by_unit_year(spark: SparkSession, folder: str) -> DataFrame:
    """Unbalanced journals and lines per business unit and fiscal year."""
    return summaries.unbalanced_by_unit_year(_gl(spark, folder))


# -- reconciliation ----------------------------------------------------------

def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every account of either side, missing amounts as 0."""
    return reconcile.completeness(*_both(spark, folder))


def completeness_tb_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of trial-balance accounts; gaps null, 0 in the difference."""
    return reconcile.completeness(*_both(spark, folder), scope="tb",
                                  missing="zero_in_difference")


def completeness_null_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every account with nothing filled in."""
    return reconcile.completeness(*_both(spark, folder), missing="null")


def completeness_tb_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness with keys from the TB only and null/NaN amounts as 0."""
    return reconcile.completeness(*_both(spark, folder), keys="tb",
                                  missing="nan_to_zero")


def completeness_tb_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-balance rows of every account with a completeness difference."""
    return reconcile.completeness_rows(*_both(spark, folder))


def completeness_by_unit_year(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness summarised per business unit and fiscal year."""
    return summaries.completeness_by_unit_year(*_both(spark, folder))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ledger activity per unit, year and account."""
    return reconcile.account_activity(_gl(spark, folder))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and ending balance per trial-balance key."""
    return reconcile.account_balances(_tb(spark, folder))


# -- ledger checks and summaries ---------------------------------------------

def ledger_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, journals, debits, credits and net per unit and year."""
    return summaries.ledger_control_totals(_gl(spark, folder))


def journal_id_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose journal id is not unit-document-year."""
    return summaries.journal_id_mismatch(_gl(spark, folder))


def journal_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct journals per unit and year."""
    return summaries.journal_count_approx(_gl(spark, folder))


def duplicate_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows stored more than once, with their number of copies."""
    return duplicates.duplicate_lines(_gl(spark, folder))


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Journals with lines dated after the end of their fiscal year."""
    return controls.late_postings(_gl(spark, folder), spark.read.parquet(table_path(folder, "fiscal_calendar")))


def opening_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balances against the ending balances of the year before."""
    return controls.opening_balance_check(_tb(spark, folder))


def duplicate_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Journals with the same accounts and amounts as another one."""
    return controls.duplicate_journals(_gl(spark, folder))


def running_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's balance after each posting date."""
    return accounts.running_account_balance(*_both(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines above a thousand times the median of their account."""
    return accounts.amount_outliers(_gl(spark, folder))


def unusual_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Debited and credited accounts that only one journal combines."""
    return accounts.unusual_account_pairs(_gl(spark, folder))


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the preparation of the ledger and its extract changed."""
    return changes.ledger_changes(union_gl_extracts(spark, folder), prepare_ledger(spark, folder))


def explain_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness differences, split into what repeated rows explain and what remains."""
    return reconcile.explain_differences(*_both(spark, folder))


def offsetting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Debits and credits that cancel one to one; the other lines are written to a dataset of open lines."""
    return clearing.clear_accounts(spark, table_path(folder, "gl_lines"), scratch_folder(spark, "cleared"))


def journal_entry_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal with a finding in one of the journal-entry tests."""
    return entry_tests.run_entry_tests(spark, table_path(folder, "gl_lines"), table_path(folder, "fiscal_calendar"),
                                       scratch_folder(spark, "entry-tests"))


# -- sources -----------------------------------------------------------------

def read_gl_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger, accepted only if it matches the GL contract exactly."""
    return _gl(spark, folder)


def read_tb_table(spark: SparkSession, folder: str) -> DataFrame:
    """The trial balance, accepted only if it matches the TB contract exactly."""
    return _tb(spark, folder)


def read_extract_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The subsidiary extract conformed to the GL contract."""
    return read_gl_lenient(spark, table_path(folder, "gl_extract"))


def union_gl_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The main ledger plus the subsidiary extract, every row kept."""
    main = _gl(spark, folder)
    extract = read_gl_lenient(spark, table_path(folder, "gl_extract"))
    return union_ledgers(main, extract)


def ledger_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every difference between each ledger table and its contract."""
    tables = [("gl_lines", GL_SCHEMA), ("tb_balances", TB_SCHEMA), ("gl_extract", GL_SCHEMA),
              ("gl_seed", GL_SCHEMA), ("tb_seed", TB_SCHEMA)]
    return schema_report(spark, [(name, table_path(folder, name), contract)
                                 for name, contract in tables])


# -- writing jobs ------------------------------------------------------------

def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job with default rules into a new output folder."""
    return audit.run_audit(spark, table_path(folder, "gl_lines"), table_path(folder, "tb_balances"),
                           scratch_folder(spark, "audit"), audit.DEFAULT)


def audit_run_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job with tolerance and TB-scoped rules, one file per report."""
    return audit.run_audit(spark, table_path(folder, "gl_lines"), table_path(folder, "tb_balances"),
                           scratch_folder(spark, "audit-single"), audit.SINGLE_FILE)


def audit_run_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job with half-even and null-gap rules, both written at once."""
    return audit.run_audit(spark, table_path(folder, "gl_lines"), table_path(folder, "tb_balances"),
                           scratch_folder(spark, "audit-concurrent"), audit.CONCURRENT)


def incremental_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The unbalanced lines after the seed ledger's files were withdrawn from an audit and the extract's arrived."""
    state, tb = scratch_folder(spark, "incremental"), table_path(folder, "tb_balances")
    ledgers = lambda *names: [table_path(folder, name) for name in names]
    incremental.update_audit(spark, ledgers("gl_lines", "gl_seed"), tb, state)
    return spark.read.parquet(incremental.update_audit(spark, ledgers("gl_lines", "gl_extract"), tb, state)[audit.UNBALANCED])


def prepare_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger and the extract as one ledger fit for audit."""
    return prepare.prepare_ledger(spark, table_path(folder, "gl_lines"), table_path(folder, "gl_extract"),
                                  scratch_folder(spark, "prepared"))


def cluster_gl_by_journal(spark: SparkSession, folder: str,
                          target_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """The ledger rewritten so each journal's lines share one file."""
    source = table_path(folder, "gl_lines")
    gl = read_gl(spark, source)
    n = layout.partitions_for_size(layout.dataset_bytes(spark, source), target_bytes)
    out = scratch_folder(spark, "clustered")
    write_report(layout.cluster_by_journal(gl, n), out)
    return read_gl(spark, out)


def scale_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Three stacks of the seed ledger, two per file, read back."""
    return scaleout.scale_gl(spark, table_path(folder, "gl_seed"), SMALL_STACKS,
                             scratch_folder(spark, "scale-gl"), SMALL_CHUNKS)


def scale_tb(spark: SparkSession, folder: str) -> DataFrame:
    """Three stacks of the seed trial balance, two per file, read back."""
    return scaleout.scale_tb(spark, table_path(folder, "tb_seed"), SMALL_STACKS,
                             scratch_folder(spark, "scale-tb"), SMALL_CHUNKS)


def scale_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Both seeds scaled by three stacks, two per file; one row per file."""
    return scaleout.scale_ledger(spark, table_path(folder, "gl_seed"), table_path(folder, "tb_seed"),
                                 SMALL_STACKS, scratch_folder(spark, "scale"), SMALL_CHUNKS)


def scale_ledger_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Both seeds scaled by 4,247 stacks, ten per file; one row per file."""
    return scaleout.scale_ledger(spark, table_path(folder, "gl_seed"), table_path(folder, "tb_seed"),
                                 BENCHMARK_STACKS, scratch_folder(spark, "scale-bench"),
                                 BENCHMARK_CHUNKS)


def scaled_ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the seeds scaled by three stacks."""
    return scaleout.scaled_ledger_audit(spark, table_path(folder, "gl_seed"),
                                        table_path(folder, "tb_seed"), SMALL_STACKS,
                                        scratch_folder(spark, "scaled-audit"), SMALL_CHUNKS)
