"""The fixed column contracts of the general ledger and the trial balance.

A contract is an ordered list of column names and Spark types. Names match
case-sensitively and nullability is ignored: every column may hold nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

# General-ledger contract: one row per journal line, in this column order.
GL_COLUMNS: list[tuple[str, DataType]] = [
    ("GL_Business_Unit_Code", StringType()),
    ("GL_Doc_Number", StringType()),
    ("GL_Fiscal_Year", StringType()),
    ("GL_Line_Number", StringType()),
    ("GL_Effective_Date", StringType()),
    ("GL_Account_Number", StringType()),
    ("GL_Local_Amount", DoubleType()),
    ("GL_Journal_ID", StringType()),
]

# Trial-balance contract: balances per (unit, year, account), in this order.
TB_COLUMNS: list[tuple[str, DataType]] = [
    ("TB_Business_Unit_Code", StringType()),
    ("TB_Fiscal_Year", StringType()),
    ("TB_Account_Number", StringType()),
    ("TB_Amount_Opening_Balance", DoubleType()),
    ("TB_Amount_Ending_Balance", DoubleType()),
]

GL_SCHEMA = StructType([StructField(n, t, True) for n, t in GL_COLUMNS])
TB_SCHEMA = StructType([StructField(n, t, True) for n, t in TB_COLUMNS])
GL_NAMES = [n for n, _ in GL_COLUMNS]
TB_NAMES = [n for n, _ in TB_COLUMNS]

# The account key of each side, in report order: unit, year, account.
GL_ACCOUNT_KEY = ["GL_Business_Unit_Code", "GL_Fiscal_Year", "GL_Account_Number"]
TB_ACCOUNT_KEY = ["TB_Business_Unit_Code", "TB_Fiscal_Year", "TB_Account_Number"]


@dataclass(frozen=True)
class SchemaProblem:
    """One difference between a table's schema and its contract."""

    table: str
    column: str
    problem: str  # 'missing', 'extra', 'type' or 'position'
    expected: str | None
    found: str | None

    def describe(self) -> str:
        return (f"{self.table}: column {self.column!r} {self.problem} "
                f"(expected {self.expected}, found {self.found})")


class SchemaMismatch(ValueError):
    """A table does not match its contract; the message names each column."""

    def __init__(self, problems: list[SchemaProblem], source: str | None = None):
        self.problems = problems
        where = f" in {source}" if source else ""
        super().__init__("schema mismatch" + where + ": "
                         + "; ".join(p.describe() for p in problems))


def columns_of(schema: StructType) -> list[tuple[str, str]]:
    """A schema as (name, type name) pairs, type names as Spark prints them."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def column_problems(found: list[tuple[str, str]], contract: StructType, table: str,
                    strict: bool = True) -> list[SchemaProblem]:
    """Every difference between the ``found`` (name, type name) columns and
    ``contract``.

    Strict mode reports missing, retyped, moved and extra columns. Lenient
    mode reports only missing and retyped ones, so other orders and extra
    columns pass. A column that is both moved and retyped counts as 'type'.
    """
    found_pos = {name: (i, dtype) for i, (name, dtype) in enumerate(found, start=1)}
    problems: list[SchemaProblem] = []
    for i, (name, expected_type) in enumerate(columns_of(contract), start=1):
        if name not in found_pos:
            problems.append(SchemaProblem(table, name, "missing", expected_type, None))
            continue
        pos, dtype = found_pos[name]
        if dtype != expected_type:
            problems.append(SchemaProblem(table, name, "type", expected_type, dtype))
        elif strict and pos != i:
            problems.append(SchemaProblem(table, name, "position", str(i), str(pos)))
    if strict:
        names = set(contract.names)
        for name, dtype in found:
            if name not in names:
                problems.append(SchemaProblem(table, name, "extra", None, dtype))
    return problems


def schema_problems(found: StructType, contract: StructType, table: str,
                    strict: bool = True) -> list[SchemaProblem]:
    """Every difference between the schema ``found`` and ``contract``."""
    return column_problems(columns_of(found), contract, table, strict)
