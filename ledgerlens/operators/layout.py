"""Data layout: keep each journal's lines together, in files of similar size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_FILE_BYTES = 100 * 1024 * 1024


def dataset_bytes(spark: SparkSession, path: str) -> int:
    """Total stored size of the data files under ``path``, whatever their names.

    The binary-file source is asked for the ``length`` column only, so it
    lists files and never opens them; the sum runs as a Spark job.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true").load(path).select("length"))
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def partitions_for_size(total_bytes: int, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    return max(1, math.ceil(total_bytes / target_bytes))


def cluster_by_journal(gl: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition lines by journal id and sort each partition by
    journal id, then line number.

    A range partitioner sends every row of one key to one partition, so no
    journal is split; its sampled bounds give partitions of similar row
    counts, except that a journal larger than a partition stays whole. Lines
    without a journal id belong to no journal and are spread by a row hash.
    """
    spread = F.when(F.col("GL_Journal_ID").isNull(), F.xxhash64(*gl.columns))
    return (gl.repartitionByRange(n_partitions, F.col("GL_Journal_ID"), spread)
            .sortWithinPartitions("GL_Journal_ID", "GL_Line_Number"))
