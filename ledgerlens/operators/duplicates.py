"""Ledger lines stored more than once.

A line loaded twice doubles its amount in every total, so an audit lists
rows whose eight GL columns are all equal (nulls equal to nulls, NaN to
NaN), with the number of copies.

Grouping whole rows would shuffle the entire ledger. Instead each line is
reduced to a 64-bit fingerprint of its columns; counting fingerprints
shuffles eight bytes per line (fewer after the map-side combine). Only
fingerprints seen more than once are kept; they are checkpointed, measured
and broadcast when small, and the lines carrying them are grouped exactly,
so a fingerprint collision can never report distinct rows as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import DEFAULT_BROADCAST_LIMIT_BYTES, measured_join_side
from ledgerlens.sources.contracts import GL_NAMES

_PRINT = "_ledgerlens_fingerprint"


def duplicate_lines(gl: DataFrame,
                    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
                    columns: list[str] = GL_NAMES) -> DataFrame:
    """One row per distinct row stored more than once: its ``columns`` (those
    of a ledger line) and ``Copies``, the number of times it is stored."""
    # Each column's null flag goes into the fingerprint too, so (x, null)
    # and (null, x) rarely share one; the exact grouping decides anyway.
    parts = []
    for name in columns:
        parts += [F.col(name), F.col(name).isNull()]
    printed = gl.select(*columns, F.xxhash64(*parts).alias(_PRINT))
    repeated = (printed.groupBy(_PRINT).count().where(F.col("count") > 1).select(_PRINT))
    repeated = measured_join_side(repeated, [], broadcast_limit_bytes)
    candidates = printed.join(repeated, _PRINT, "left_semi")
    return (candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("Copies"))
            .where(F.col("Copies") > 1))
