"""Journal totals and account activity from one pass over the ledger.

Both audit reports start with an exact sum over every ledger line: per
journal (counted lines only) for the balance check, per account key (all
lines) for completeness. Instead of scanning and shuffling the ledger once
for each, every line is emitted twice with a tag, as a hand-made grouping
set: once keyed by its journal, once by its account key. A single partial
aggregation and a single shuffle then produce both kinds of sums, which are
checkpointed once and read by both reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import SUM_PARTS, amount_parts, sum_of_parts
from ledgerlens.operators.journals import AMOUNT, JOURNAL, line_counts
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_ACCOUNT_KEY

_SET, _K1, _K2, _K3, _X, _C = "_set", "_k1", "_k2", "_k3", "_x", "_counted"
_JOURNAL_SET, _ACCOUNT_SET = 0, 1


@dataclass(frozen=True)
class LedgerSums:
    """Per-journal sums (as :func:`journals.journal_sums` returns them) and
    per-account sums (as :func:`reconcile.activity_sums` returns them)."""

    journals: DataFrame
    accounts: DataFrame


def ledger_sums(gl: DataFrame, tolerance: str | None = None) -> LedgerSums:
    """Exact journal totals and account activity from one ledger scan.

    Journal totals use the lines counted under ``tolerance`` (see
    :func:`journals.line_counts`) and skip null journal ids; account
    activity uses every line. The combined sums are checkpointed into the
    shared checkpoint folder, so each report reads them without touching the
    ledger again.
    """
    amount = F.col(AMOUNT)
    counted = F.col(JOURNAL).isNotNull() & line_counts(amount, tolerance)
    none = F.lit(None).cast("string")
    by_journal = F.struct(F.lit(_JOURNAL_SET).alias(_SET), F.col(JOURNAL).alias(_K1),
                          none.alias(_K2), none.alias(_K3), amount.alias(_X),
                          F.coalesce(counted, F.lit(False)).alias(_C))
    by_account = F.struct(F.lit(_ACCOUNT_SET).alias(_SET), *[F.col(k).alias(a) for k, a in
                                                           zip(GL_ACCOUNT_KEY, (_K1, _K2, _K3))],
                          amount.alias(_X), F.lit(True).alias(_C))
    tagged = (gl.select(F.inline(F.array(by_journal, by_account)))
              .where(F.col(_C)))
    sums = (tagged.select(_SET, _K1, _K2, _K3, *amount_parts(_X, "sum"))
            .groupBy(_SET, _K1, _K2, _K3)
            .agg(*sum_of_parts("sum"), F.count(F.lit(1)).alias("Line_Count")))
    checkpoint_root(gl.sparkSession)
    stored = sums.checkpoint(eager=True)

    def renamed(prefix: str) -> list:
        return [F.col(f"sum__{p}").alias(f"{prefix}__{p}") for p in SUM_PARTS]

    journals = (stored.where(F.col(_SET) == _JOURNAL_SET)
                .select(F.col(_K1).alias(JOURNAL), *renamed("total"), "Line_Count"))
    accounts = (stored.where(F.col(_SET) == _ACCOUNT_SET)
                .select(*[F.col(a).alias(k) for k, a in zip(GL_ACCOUNT_KEY, (_K1, _K2, _K3))],
                        *renamed("activity")))
    return LedgerSums(journals, accounts)
