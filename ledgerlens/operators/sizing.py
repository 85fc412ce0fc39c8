"""Broadcast only what is proven small.

A join side whose size depends on the data (flagged journals, for example)
is materialized once with a reliable checkpoint into the shared checkpoint
folder, measured, and broadcast only when the measured size is under the
limit. Otherwise the join stays a shuffle join, which adaptive execution can
still split when a key is skewed.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# Per-row overhead assumed on top of the string bytes of a broadcast row.
_ROW_OVERHEAD_BYTES = 48
DEFAULT_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Bits of the table that tells likely partners of a join, 64 to a row: 25 MB with the overhead of its rows.
_FILTER_BITS = 1 << 25
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING = Lock()


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and free the shuffle files that led to them.

    These would otherwise stay on the executors' disks until the driver
    happens to collect its garbage.
    """
    conf = rows.sparkSession.conf
    with _SETTING:  # reports may be built in several threads
        before = conf.get(_FREE_SHUFFLES, "false")
        conf.set(_FREE_SHUFFLES, "true")
        try:
            last = rows.select("*")  # the setting holds for data frames that are made under it
        finally:
            conf.set(_FREE_SHUFFLES, before)
    return last.checkpoint()


def measured_join_side(side: DataFrame, string_cols: list[str],
                       limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Checkpoint ``side`` and return it, marked for broadcast if it is small.

    The size bound is exact: row count times a fixed overhead plus the sum of
    the UTF-8 lengths of the string columns, measured on the checkpointed
    rows, so it cannot grow unnoticed with the data. A session that turned
    broadcasts off (``spark.sql.autoBroadcastJoinThreshold`` of -1) never
    gets one.
    """
    spark = side.sparkSession
    checkpoint_root(spark)
    if str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip() == "-1":
        limit_bytes = 0
    kept = stored(side)
    measures = [F.count(F.lit(1)).alias("rows")]
    measures += [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).alias(f"b{i}")
                 for i, c in enumerate(string_cols)]
    row = kept.agg(*measures).first()
    size = row["rows"] * _ROW_OVERHEAD_BYTES + sum(row[f"b{i}"] for i in range(len(string_cols)))
    if limit_bytes > 0 and size <= limit_bytes:
        return F.broadcast(kept)
    return kept


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` placed by ``columns`` over all shuffle partitions, for a grouping that hardly any rows share.

    Grouped where they are read, such rows would all be held by the task that
    reads them, and a file's rows may take many times its size. The number of
    partitions is given, so that adaptive execution doesn't join them again.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``columns`` may be among ``keys``, and the rows whose ``columns`` are not.

    Each key sets one bit of a table that stays small enough to broadcast,
    however many keys there are. If few rows have a partner, a shuffle join of
    the first part moves little; it must follow, as some of these have none.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(_FILTER_BITS))
    bit = "shiftleft(1L, CAST(_place % 64 AS INT))"
    words = keys.select(place.alias("_place")).groupBy(F.expr("_place DIV 64").alias("_word")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    words = measured_join_side(words, [])
    placed = rows.withColumn("_place", place)
    held = F.expr(f"_place DIV 64 = _word AND (_bits & {bit}) <> 0")
    return placed.join(words, held, "left_semi").drop("_place"), placed.join(words, held, "left_anti").drop("_place")
