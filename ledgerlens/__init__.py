"""Ledger audit analytics on Apache Spark.

The package reads general-ledger (GL) lines and trial balances (TB) from
Parquet, checks them against fixed column contracts, lists the lines of
journals that do not balance, reconciles every account's opening balance
plus ledger activity with its ending balance, and grows a seed ledger into
a large, sorted dataset for load tests. Every report is a plain Spark
DataFrame built from built-in operators, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.
"""

from ledgerlens.functions.amounts import ExactAmount, exact_sum
from ledgerlens.operators.journals import (
    journal_totals,
    unbalanced_journal_totals,
    unbalanced_lines,
)
from ledgerlens.operators.reconcile import (
    account_activity,
    account_balances,
    completeness,
)
from ledgerlens.sources.contracts import GL_SCHEMA, TB_SCHEMA, SchemaMismatch
from ledgerlens.sources.readers import read_gl, read_gl_lenient, read_tb

__all__ = [
    "ExactAmount",
    "GL_SCHEMA",
    "SchemaMismatch",
    "TB_SCHEMA",
    "account_activity",
    "account_balances",
    "completeness",
    "exact_sum",
    "journal_totals",
    "read_gl",
    "read_gl_lenient",
    "read_tb",
    "unbalanced_journal_totals",
    "unbalanced_lines",
]
