"""Small helpers for building ledgers in tests and comparing results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.contracts import GL_SCHEMA, TB_SCHEMA


def gl_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A ledger from (journal, line, account, amount) tuples; unit, document
    and year are derived from the journal id when it has three parts."""
    full = []
    for journal, line, account, amount in rows:
        parts = journal.split("-") if journal else [None, None, None]
        unit, doc, year = (parts + [None, None, None])[:3]
        full.append((unit, doc, year, line, "2024-01-31", account, amount, journal))
    return spark.createDataFrame(full, GL_SCHEMA)


def gl_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A ledger from full 8-column rows."""
    return spark.createDataFrame(rows, GL_SCHEMA)


def tb_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TB_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def as_set(df: DataFrame) -> list[tuple]:
    """Rows as a sorted list (a multiset), floats rounded to 6 places and NaN
    made comparable."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()),
                  key=lambda t: tuple((x is not None, str(x)) for x in t))


def plan_below_shuffle(df: DataFrame) -> str:
    """The part of a query's plan that runs before its first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
