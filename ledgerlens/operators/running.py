"""Running totals that don't put a whole group into one task.

A window over a group sorts all its rows in one task, however many they are.
Here rows are sorted in ranges that may split a group. Each range is summed by
itself; only the first group of a range can have rows in ranges before it, so
what is carried over is at most one row for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_RANGE = "_ledgerlens_range"


def running_sums(rows: DataFrame, group: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over the group's rows up to this one.

    ``order`` must tell the rows of a group apart. Null group columns are equal
    to each other, and null values are skipped as in SQL.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(g) for g in group]
    placed = (rows.checkpoint().repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*group).orderBy(_RANGE)
    carried = (placed.groupBy(*group, _RANGE).agg(*[F.sum(v).alias(v) for v in values])
               .select(*[F.col(g).alias(f"_{g}") for g in group], F.col(_RANGE).alias("_range"), F.row_number().over(earlier).alias("_part"),
                       *[F.sum(v).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{v}") for v in values])
               .where("_part > 1"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [F.col(_RANGE) == F.col("_range")]
    here = Window.partitionBy(*group, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({v: F.sum(v).over(here) for v in values}).join(F.broadcast(carried), same, "left")
    total = lambda v: F.coalesce(F.col(f"_{v}") + F.col(v), F.col(v), F.col(f"_{v}"))
    return summed.select(*[total(c).alias(c) if c in values else F.col(c) for c in rows.columns])
