"""Ledger scale-out: grow a one-year seed into N re-keyed copies ("stacks").

Copy ``i`` (from 0) of every seed row gets fiscal year ``i`` as a label
zero-padded to four characters; ledger copies also get a rebuilt journal id.
Amounts and dates are copied unchanged, and balances are not rolled forward.
A seed document number used in two years therefore merges into one journal
per copy, and trial-balance rows of different seed years share a key.

Output files hold ``chunks`` consecutive stacks each. The seed is first
spread over the tasks, copied once per output file, shuffled so that each
file's task receives its own copy, and only then expanded into that file's
stacks: the shuffle moves seed x files rows, not seed x stacks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import fiscal_year_label, journal_id, year_number
from ledgerlens.sources.contracts import GL_NAMES, TB_NAMES
from ledgerlens.sources.sinks import write_file_per_partition

GL_SORT = ["GL_Business_Unit_Code", "GL_Doc_Number", "GL_Fiscal_Year", "GL_Line_Number"]
TB_SORT = ["TB_Business_Unit_Code", "TB_Fiscal_Year", "TB_Account_Number"]
_CHUNK, _STACK = "_ledgerlens_chunk", "_ledgerlens_stack"


def chunk_count(n: int, chunks: int) -> int:
    """Number of output files for ``n`` stacks of ``chunks`` stacks each."""
    if chunks < 1:
        raise ValueError(f"chunks must be at least 1, got {chunks}")
    if n < 1:
        raise ValueError(f"the number of stacks must be at least 1, got {n}")
    return math.ceil(n / chunks)


def stacked(seed: DataFrame, n: int, chunks: int) -> DataFrame:
    """Seed rows with a stack number (``_ledgerlens_stack``) per copy, already
    placed in the partition of their output file (``_ledgerlens_chunk``)."""
    n_files = chunk_count(n, chunks)
    # Spread the seed over at most one partition per core (or per file, if
    # fewer), so every core copies its share of the seed to every file.
    cores = seed.sparkSession.sparkContext.defaultParallelism
    spread = seed.repartition(max(1, min(n_files, cores)))
    per_file = spread.withColumn(_CHUNK, F.explode(F.sequence(F.lit(0), F.lit(n_files - 1))))
    placed = per_file.repartitionById(n_files, F.col(_CHUNK))
    first = F.col(_CHUNK) * F.lit(chunks)
    last = F.least(first + F.lit(chunks), F.lit(n)) - F.lit(1)
    return placed.withColumn(_STACK, F.explode(F.sequence(first, last)))


def scale_gl_frame(seed: DataFrame, n: int, chunks: int) -> DataFrame:
    """The scaled ledger, partitioned one output file per partition."""
    year = fiscal_year_label(F.col(_STACK))
    return stacked(seed, n, chunks).withColumns({
        "GL_Fiscal_Year": year,
        "GL_Journal_ID": journal_id("GL_Business_Unit_Code", "GL_Doc_Number", year),
    })


def scale_tb_frame(seed: DataFrame, n: int, chunks: int) -> DataFrame:
    """The scaled trial balance, partitioned one output file per partition."""
    return stacked(seed, n, chunks).withColumn("TB_Fiscal_Year", fiscal_year_label(F.col(_STACK)))


def write_scaled_gl(seed: DataFrame, n: int, path: str, chunks: int = 10) -> None:
    """Write ``ceil(n / chunks)`` GL files, each sorted by unit, document,
    year and line; replaces the dataset at ``path``."""
    write_file_per_partition(scale_gl_frame(seed, n, chunks), path, GL_SORT, GL_NAMES)


def write_scaled_tb(seed: DataFrame, n: int, path: str, chunks: int = 10) -> None:
    """Write ``ceil(n / chunks)`` TB files, each sorted by unit, year and
    account; replaces the dataset at ``path``."""
    write_file_per_partition(scale_tb_frame(seed, n, chunks), path, TB_SORT, TB_NAMES)


def file_summary(scaled: DataFrame, dataset: str, year_col: str, chunks: int) -> DataFrame:
    """One row per stored file of a scaled dataset: Dataset, File_Index (the
    file's position in stack order), First_Year, Last_Year and Row_Count."""
    per_file = (scaled.select(F.col("_metadata.file_path").alias("file"),
                              year_number(year_col).alias("stack"))
                .groupBy("file")
                .agg(F.min("stack").alias("first"), F.max("stack").alias("last"),
                     F.count(F.lit(1)).alias("Row_Count")))
    return per_file.select(
        F.lit(dataset).alias("Dataset"),
        (F.col("first") / F.lit(chunks)).cast("int").alias("File_Index"),
        fiscal_year_label(F.col("first")).alias("First_Year"),
        fiscal_year_label(F.col("last")).alias("Last_Year"),
        "Row_Count")
