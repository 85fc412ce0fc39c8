"""Lines that differ between two copies of a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import dealt_out, measured_join_side
from ledgerlens.sources.contracts import GL_NAMES


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct line that two ledgers don't hold equally often, with both numbers of copies.

    Nulls are equal to nulls and NaN to NaN. Lines are first counted by 128-bit
    fingerprints, so that only fingerprints cross the network for lines that
    both ledgers hold; the others are then grouped by their columns.
    """
    parts = [part for name in GL_NAMES for part in (F.col(name), F.col(name).isNull())]
    prints = [F.xxhash64(*parts).alias("_x"), F.xxhash64(F.lit("second"), *reversed(parts)).alias("_y")]
    held = (before.select(*GL_NAMES, F.lit(1).alias("_before"), *prints)
            .unionAll(after.select(*GL_NAMES, F.lit(0).alias("_before"), *prints)))
    counts = [F.sum("_before").alias("Copies_Before"), F.sum(1 - F.col("_before")).alias("Copies_After")]
    uneven = (dealt_out(held.select("_x", "_y", "_before"), "_x", "_y").groupBy("_x", "_y").agg(*counts)
              .where("Copies_Before <> Copies_After").select("_x", "_y"))
    return (held.join(measured_join_side(uneven, []), ["_x", "_y"], "left_semi")
            .groupBy(*GL_NAMES).agg(*counts).where("Copies_Before <> Copies_After"))
