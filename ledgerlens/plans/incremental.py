"""An audit that is brought up to date after ledger files arrive, change or are withdrawn.

The exact sums of every ledger file are kept, per journal and per account.
Totals of the whole ledger are sums of these, so a run reads new and changed
files only. Unchanged files are read again just for the lines of unbalanced
journals that also have lines in a file that came, changed or went.

Everything that a run writes goes into a folder of its own. The list of files
that it leaves as current is written last, as one file, and names the folders
that hold their sums and the reports. A run that stops early therefore leaves
the reports and sums of the run before it, and the next run starts from there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import SUM_PARTS, ExactAmount, amount_parts, sum_of_parts
from ledgerlens.operators.journals import AMOUNT, JOURNAL, REPORT_COLUMNS, counted_lines, journal_is_flagged
from ledgerlens.operators.ordering import sorted_report
from ledgerlens.operators.reconcile import balance_sums, completeness_from_sums
from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.plans.audit import COMPLETENESS, UNBALANCED
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_ACCOUNT_KEY, GL_SCHEMA, TB_SCHEMA
from ledgerlens.sources.readers import Table, read_tables
from ledgerlens.sources.sinks import path_exists, refuse_overlap, write_report

#: Sums that lie in more folders than this are gathered in one.
MOST_FOLDERS = 20
_LIST = "kind string, file string, path string, bytes long, modified long, sums string, reports string"


@dataclass(frozen=True)
class _File:
    """A stored file; two of one name are the same version if size and time agree."""

    kind: str
    file: str
    path: str
    bytes: int
    modified: int


def _stored_files(spark: SparkSession, kind: str, paths: list[str]) -> set[_File]:
    """The files of a dataset as its file system lists them; none is opened."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
              .select("_metadata.file_path", "path", "length", F.unix_micros("modificationTime")))
    return {_File(kind, *row) for row in listed.collect()}


def _summed(rows: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Sums of stored sums."""
    return rows.groupBy(*keys).agg(*[F.sum(f"{prefix}__{part}").alias(f"{prefix}__{part}") for part in SUM_PARTS])


def _file_sums(lines: DataFrame) -> dict[str, DataFrame]:
    """Exact sums of each file's counted lines per journal, and of all its lines per account."""
    journals = (counted_lines(lines).select("file", JOURNAL, *amount_parts(AMOUNT, "total"))
                .groupBy("file", JOURNAL).agg(*sum_of_parts("total")))
    accounts = (lines.select("file", *GL_ACCOUNT_KEY, *amount_parts(AMOUNT, "activity"))
                .groupBy("file", *GL_ACCOUNT_KEY).agg(*sum_of_parts("activity")))
    return {"journals": journals, "accounts": accounts}


def update_audit(spark: SparkSession, ledgers: list[str], tb_path: str, state: str) -> dict[str, str]:
    """Bring the reports of an audit up to date and return the paths of the current ones.

    ``ledgers`` names files or folders that together are the ledger now; files
    of earlier runs that are not among them count as withdrawn. They need every
    GL column by name and type, in any order. ``state`` is a folder that only
    this audit writes to. All new and changed files are validated before
    anything is written. The reports hold what a full audit of all current
    files gives: lines of unbalanced journals, and the completeness of all
    accounts. If no file changed, both stay as they are.
    """
    checkpoint_root(spark)
    refuse_overlap(spark, state, [*ledgers, tb_path])
    current = _stored_files(spark, "gl", ledgers) | _stored_files(spark, "tb", [tb_path])
    runs, known, number = f"{state.rstrip('/')}/runs", {}, 0
    if path_exists(spark, runs):
        listed = spark.read.schema(_LIST + ", run int").parquet(runs)
        number = listed.agg(F.max("run")).first()[0] or 0
        known = {_File(*row[:5]): row for row in listed.where(F.col("run") == number).drop("run").collect()}
    paths = lambda folder: {name: f"{folder}/{name}.parquet" for name in (UNBALANCED, COMPLETENESS)}
    before = paths(next(iter(known.values())).reports) if known else None
    if before and current == known.keys():
        return before

    new = sorted(f.path for f in current - known.keys() if f.kind == "gl")
    tables = [Table(tb_path, TB_SCHEMA, "tb"), *([Table(new, GL_SCHEMA, "gl", strict=False)] if new else [])]
    tb = read_tables(spark, *tables)[0]

    folder = f"{state.rstrip('/')}/{uuid.uuid4().hex}"
    with_names = lambda files: spark.read.schema(GL_SCHEMA).parquet(*files).withColumn("file", F.col("_metadata.file_path"))
    kept = {f: row.sums for f, row in known.items() if f.kind == "gl" and f in current}
    gone = {f: row.sums for f, row in known.items() if f.kind == "gl" and f not in current}
    gather = len(set(kept.values())) >= MOST_FOLDERS

    def stored(name: str, files: dict[_File, str]) -> DataFrame:
        """The sums of some versions of files, without their folders' other files."""
        wanted = spark.createDataFrame([(f.file, sums) for f, sums in files.items()], "file string, sums string")
        return (spark.read.parquet(*sorted({f"{sums}/{name}" for sums in files.values()}))
                .join(measured_join_side(wanted, ["file", "sums"]), ["file", "sums"], "left_semi"))

    sums = {}
    fresh = _file_sums(with_names(new)) if new else {}
    for name in ("journals", "accounts"):
        added = [fresh[name]] if new else []
        if gather:
            added.append(stored(name, kept).drop("sums"))
        if added:
            rows = added[0] if len(added) == 1 else added[0].unionByName(added[1])
            write_report(rows.withColumn("sums", F.lit(folder)), f"{folder}/{name}")
    here = {f: folder if gather or f not in kept else kept[f] for f in current if f.kind == "gl"}
    sums = {name: stored(name, here) for name in ("journals", "accounts")}

    changed = {f: s for f, s in here.items() if f not in kept} | gone
    flagged = (_summed(sums["journals"], "total", JOURNAL)
               .where(journal_is_flagged(ExactAmount.from_columns("total"))).select(JOURNAL))
    report = None
    if before:
        report = spark.read.parquet(before[UNBALANCED])
    if changed:
        touched = measured_join_side(stored("journals", changed).select(JOURNAL).distinct(), [JOURNAL])
        open_ = measured_join_side(flagged.join(touched, JOURNAL, "left_semi"), [JOURNAL])
        holders = {row.file for row in sums["journals"].join(open_, JOURNAL, "left_semi").select("file").distinct().collect()}
        files = sorted(f.path for f in here if f.file in holders)
        lines = spark.read.schema(GL_SCHEMA).parquet(*files) if files else spark.createDataFrame([], GL_SCHEMA)
        again = counted_lines(lines).join(open_, JOURNAL, "left_semi").select(*REPORT_COLUMNS)
        report = report.join(touched, JOURNAL, "left_anti").select(*REPORT_COLUMNS).unionAll(again) if before else again
    write_report(sorted_report(report, JOURNAL, "GL_Line_Number"), paths(folder)[UNBALANCED])
    accounts = _summed(sums["accounts"], "activity", *GL_ACCOUNT_KEY)
    write_report(completeness_from_sums(accounts, balance_sums(tb)), paths(folder)[COMPLETENESS])

    rows = [(f.kind, f.file, f.path, f.bytes, f.modified, here.get(f, ""), folder) for f in current]
    spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(f"{runs}/run={number + 1}")
    return paths(folder)
