"""Streaming ledger reports that stay current while lines arrive.

Ledger lines are read as a file stream. Their exact sums live in Spark's
state store, keyed by account or journal, and every micro-batch writes the
keys it changed to an epoch changelog (:mod:`ledgerlens.streaming.changelog`).
Checkpoints in the shared checkpoint folder record which files were read and
the state after each batch, so a restart neither loses nor repeats lines.
Reports are read from the changelog at any time:

* activity per account: the latest row per key;
* completeness: the current activity joined with the fixed trial balance;
* unbalanced lines: the stored lines of journals whose current total is
  flagged, so a journal whose late lines change its status moves in or out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.amounts import ExactAmount
from ledgerlens.operators.journals import (
    JOURNAL,
    REPORT_COLUMNS,
    journal_sums,
    counted_lines,
    journal_is_flagged,
)
from ledgerlens.operators.reconcile import activity_sums, balance_sums, completeness_from_sums
from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.session import scratch_folder
from ledgerlens.sources.contracts import GL_ACCOUNT_KEY, GL_SCHEMA
from ledgerlens.sources.readers import read_tb
from ledgerlens.streaming.changelog import ChangelogWriter, latest_rows


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming report keeps its progress and its output."""

    root: str

    @property
    def checkpoints(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoints"

    @property
    def output(self) -> str:
        return f"{self.root.rstrip('/')}/output"


def ledger_line_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """GL lines of a Parquet file or folder as a stream in the GL contract.

    A single file is streamed through its parent folder with a file-name
    filter, because a file stream source watches folders.
    """
    reader = spark.readStream.schema(GL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    base = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(base.split("/")[-1]):
        parent, name = base.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _start(frame: DataFrame, name: str, folders: StreamFolders, output_mode: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{folders.checkpoints}/{name}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if output_mode == "append":
        return writer.format("parquet").start(f"{folders.output}/{name}")
    return writer.foreachBatch(ChangelogWriter(f"{folders.output}/{name}")).start()


# -- activity and completeness ------------------------------------------------

def start_activity_stream(lines: DataFrame, folders: StreamFolders, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep exact activity per account key in the state store."""
    return _start(activity_sums(lines), "activity", folders, "update", available_now,
                  processing_time)


def current_activity_sums(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return latest_rows(spark, f"{folders.output}/activity", GL_ACCOUNT_KEY)


def current_activity(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Activity per (unit, year, account) as of the last finished batch."""
    sums = current_activity_sums(spark, folders)
    return sums.select(*GL_ACCOUNT_KEY,
                       ExactAmount.from_columns("activity").as_double().alias("Activity"))


def current_completeness(spark: SparkSession, folders: StreamFolders, tb: DataFrame,
                         sort: bool = True) -> DataFrame:
    """The completeness report of the lines seen so far against ``tb``."""
    return completeness_from_sums(current_activity_sums(spark, folders), balance_sums(tb),
                                  sort=sort)


# -- unbalanced lines ---------------------------------------------------------

def start_unbalanced_streams(lines: DataFrame, folders: StreamFolders, available_now: bool = True,
                             processing_time: str | None = None) -> list[StreamingQuery]:
    """Store counted lines (exactly-once file sink) and keep exact journal
    totals in the state store."""
    kept = counted_lines(lines).select(*REPORT_COLUMNS)
    totals = journal_sums(lines, None)
    return [_start(kept, "lines", folders, "append", available_now, processing_time),
            _start(totals, "journals", folders, "update", available_now, processing_time)]


def current_unbalanced_lines(spark: SparkSession, folders: StreamFolders,
                             sort: bool = True) -> DataFrame:
    """Stored lines of journals whose current total is flagged (cent rule)."""
    totals = latest_rows(spark, f"{folders.output}/journals", [JOURNAL])
    flagged = totals.where(journal_is_flagged(ExactAmount.from_columns("total"))).select(JOURNAL)
    flagged = measured_join_side(flagged, [JOURNAL])
    lines = spark.read.parquet(f"{folders.output}/lines")
    report = lines.join(flagged, JOURNAL, "left_semi").select(*REPORT_COLUMNS)
    return report.orderBy(JOURNAL, "GL_Line_Number") if sort else report


# -- jobs over a ledger folder ------------------------------------------------

def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def account_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's ledger lines to the end, then return the current
    activity per account."""
    folders = StreamFolders(scratch_folder(spark, "activity-stream"))
    _await([start_activity_stream(ledger_line_stream(spark, f"{folder}/gl_lines.parquet"), folders)])
    return current_activity(spark, folders)


def completeness_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger lines against the fixed trial balance, then return
    the current completeness report."""
    folders = StreamFolders(scratch_folder(spark, "completeness-stream"))
    tb = read_tb(spark, f"{folder}/tb_balances.parquet")
    _await([start_activity_stream(ledger_line_stream(spark, f"{folder}/gl_lines.parquet"), folders)])
    return current_completeness(spark, folders, tb)


def unbalanced_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger lines, then return the current unbalanced lines."""
    folders = StreamFolders(scratch_folder(spark, "unbalanced-stream"))
    lines = ledger_line_stream(spark, f"{folder}/gl_lines.parquet")
    _await(start_unbalanced_streams(lines, folders))
    return current_unbalanced_lines(spark, folders)

