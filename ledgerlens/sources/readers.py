"""Readers that accept a Parquet table only when it matches its contract.

The check looks at the footer of every file of the dataset before any row is
read, because Spark fills a column that is missing from some files with
nulls and would otherwise hide the fault.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.sources.contracts import (
    GL_NAMES,
    GL_SCHEMA,
    TB_SCHEMA,
    SchemaMismatch,
    SchemaProblem,
    column_problems,
)
from ledgerlens.sources.footers import distinct_file_schemas


@dataclass(frozen=True)
class Table:
    """A Parquet dataset (a path, or a list of its files) and the contract it has to match."""

    path: str | list[str]
    contract: StructType
    name: str
    strict: bool = True

    @property
    def paths(self) -> list[str]:
        return [self.path] if isinstance(self.path, str) else self.path


def table_problems(spark: SparkSession, tables: list[Table]) -> list[list[SchemaProblem]]:
    """For each table, the distinct contract problems over all its files. One job looks at all tables."""
    problems = []
    for table, schemas in zip(tables, distinct_file_schemas(spark, *[t.paths for t in tables])):
        seen: dict[tuple, SchemaProblem] = {}
        for schema in schemas:
            for p in column_problems(schema.columns, table.contract, table.name, table.strict):
                seen.setdefault((p.column, p.problem, p.expected, p.found), p)
        problems.append(list(seen.values()))
    return problems


def read_tables(spark: SparkSession, *tables: Table) -> list[DataFrame]:
    """Validate every file of all ``tables``, then scan them.

    The scans use the contracts as their schemas, so columns come out in
    contract order and any extra columns of a lenient source are never read.
    """
    for table, problems in zip(tables, table_problems(spark, list(tables))):
        if problems:
            raise SchemaMismatch(problems, source=", ".join(table.paths[:5]))
    return [spark.read.schema(table.contract).parquet(*table.paths) for table in tables]


def read_gl(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """A general ledger in the GL contract; fails naming any bad column."""
    return read_tables(spark, Table(path, GL_SCHEMA, "gl", strict))[0]


def read_gl_lenient(spark: SparkSession, path: str) -> DataFrame:
    """A ledger extract with every GL column by name and type, in any order
    and with any extra columns, conformed to the GL contract."""
    return read_gl(spark, path, strict=False)


def read_tb(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """A trial balance in the TB contract; fails naming any bad column."""
    return read_tables(spark, Table(path, TB_SCHEMA, "tb", strict))[0]


def read_gl_and_tb(spark: SparkSession, gl_path: str, tb_path: str) -> list[DataFrame]:
    """A general ledger and its trial balance, both checked before either is scanned."""
    return read_tables(spark, Table(gl_path, GL_SCHEMA, "gl"), Table(tb_path, TB_SCHEMA, "tb"))


def union_ledgers(*ledgers: DataFrame) -> DataFrame:
    """All rows of several ledgers in the GL contract, repeats kept."""
    out = ledgers[0].select(*GL_NAMES)
    for other in ledgers[1:]:
        out = out.unionByName(other.select(*GL_NAMES))
    return out


SCHEMA_REPORT_SCHEMA = StructType([
    StructField("Table_Name", StringType(), True),
    StructField("Column_Name", StringType(), True),
    StructField("Problem", StringType(), True),
    StructField("Expected", StringType(), True),
    StructField("Found", StringType(), True),
])


def schema_report(spark: SparkSession, tables: list[tuple[str, str, StructType]]) -> DataFrame:
    """One row per difference between each table and its contract.

    ``tables`` lists (table name, path, contract). Only file footers are
    read; a table without problems gives no rows.
    """
    found = table_problems(spark, [Table(path, contract, name) for name, path, contract in tables])
    rows = [(p.table, p.column, p.problem, p.expected, p.found) for problems in found for p in problems]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)
