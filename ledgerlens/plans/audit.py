"""The audit job: read and validate GL and TB, write both reports.

Each variant validates both inputs strictly before it touches the output
folder, writes the two reports and returns one row per report with the row
count of the written copy, read back from storage. The two reports are
independent, so by default each is built and written in its own thread and
their Spark jobs share the cluster; ``concurrent=False`` runs them in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.combined import ledger_sums
from ledgerlens.operators.journals import JOURNAL, unbalanced_lines
from ledgerlens.operators.reconcile import REPORT_KEY, balance_sums, completeness, completeness_from_sums
from ledgerlens.sources.readers import read_gl_and_tb
from ledgerlens.sources.sinks import refuse_overlap, write_report

UNBALANCED, COMPLETENESS = "unbalanced", "completeness"


@dataclass(frozen=True)
class AuditOptions:
    """Which report rules an audit run uses and how it writes them."""

    rounding: str = "half_up"
    tolerance: str | None = None
    scope: str = "all"
    keys: str = "either"
    missing: str = "zero"
    single_file: bool = False
    concurrent: bool = True
    single_pass: bool = False


DEFAULT = AuditOptions()
# Tolerance-based unbalanced report and TB-scoped completeness, one file each.
SINGLE_FILE = AuditOptions(tolerance="0.00001", scope="tb", missing="zero_in_difference",
                           single_file=True)
# Half-even unbalanced report and null-gap completeness.
CONCURRENT = AuditOptions(rounding="half_even", missing="null")


SORT_KEYS = {UNBALANCED: [JOURNAL, "GL_Line_Number"], COMPLETENESS: REPORT_KEY}


def report_paths(output: str) -> dict[str, str]:
    base = output.rstrip("/")
    return {UNBALANCED: f"{base}/{UNBALANCED}.parquet", COMPLETENESS: f"{base}/{COMPLETENESS}.parquet"}


def report_builders(gl: DataFrame, tb: DataFrame,
                    options: AuditOptions = DEFAULT) -> dict[str, Callable[[], DataFrame]]:
    """Functions that build the two sorted reports of one audit run.

    Building a report already runs Spark jobs (checkpoints of flagged
    journals and of the report before its sort), so a concurrent run calls
    each builder in its own thread. With ``single_pass`` journal
    totals and account activity come from one ledger scan
    (:func:`ledgerlens.operators.combined.ledger_sums`) and the ledger is
    read once more only for the lines of flagged journals. It saves a ledger
    read at the cost of emitting every line twice, so it pays where reading
    storage, not CPU, bounds the job; the default reads the ledger once per
    report.
    """
    if not options.single_pass:
        return {
            UNBALANCED: lambda: unbalanced_lines(gl, rounding=options.rounding,
                                                 tolerance=options.tolerance),
            COMPLETENESS: lambda: completeness(gl, tb, scope=options.scope, keys=options.keys,
                                               missing=options.missing),
        }
    sums = ledger_sums(gl, options.tolerance)
    return {
        UNBALANCED: lambda: unbalanced_lines(gl, rounding=options.rounding,
                                             tolerance=options.tolerance, sums=sums.journals),
        COMPLETENESS: lambda: completeness_from_sums(sums.accounts, balance_sums(tb),
                                                     scope=options.scope, keys=options.keys,
                                                     missing=options.missing),
    }


def audit_reports(gl: DataFrame, tb: DataFrame, options: AuditOptions = DEFAULT) -> dict[str, DataFrame]:
    """The two sorted reports of one audit run, not yet written."""
    return {name: build() for name, build in report_builders(gl, tb, options).items()}


def written_row_counts(spark: SparkSession, output: str) -> DataFrame:
    """Report name and row count of each written report, read back."""
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("Row_Count"))
              .select(F.lit(name).alias("Report"), "Row_Count")
              for name, path in report_paths(output).items()]
    return counts[0].unionByName(counts[1])


def _write_together(builders: dict[str, Callable[[], DataFrame]], paths: dict[str, str],
                    keys: dict[str, list[str] | None]) -> None:
    """Build and write every report in its own thread; the Spark jobs of
    both reports share the cluster at the same time."""
    errors: list[BaseException] = []

    def run(name: str) -> None:
        try:
            write_report(builders[name](), paths[name], keys[name])
        except BaseException as exc:
            errors.append(exc)

    threads = [InheritableThread(target=run, args=(name,)) for name in builders]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]


def run_audit(spark: SparkSession, gl_path: str, tb_path: str, output: str,
              options: AuditOptions = DEFAULT) -> DataFrame:
    """Validate, compute and write both reports under ``output``.

    Only ``unbalanced.parquet`` and ``completeness.parquet`` are replaced;
    other files in the folder stay. An output folder that contains an input
    is refused. Because each report is replaced as a whole by its own write,
    a rerun after a stop leaves both reports complete.
    """
    refuse_overlap(spark, output, [gl_path, tb_path])
    gl, tb = read_gl_and_tb(spark, gl_path, tb_path)
    builders = report_builders(gl, tb, options)
    paths = report_paths(output)
    keys = {name: SORT_KEYS[name] if options.single_file else None for name in builders}
    if options.concurrent:
        _write_together(builders, paths, keys)
    else:
        for name in (UNBALANCED, COMPLETENESS):
            write_report(builders[name](), paths[name], keys[name])
    return written_row_counts(spark, output)
