"""An epoch-keyed changelog written by ``foreachBatch``.

Each micro-batch writes the rows it changed into its own ``epoch=<id>``
folder with an overwrite, so replaying an epoch after a restart replaces
that epoch's rows instead of adding them again. The current value of a key
is its row from the latest epoch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


class ChangelogWriter:
    """``foreachBatch`` callback that stores each batch under its epoch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={epoch_id}")


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest row of every key (null key parts equal each other).

    A grouped ``max_by`` keeps one row per key on every map task before the
    shuffle, so a key touched by every epoch costs no more than any other.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in key and c != EPOCH]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c) for c in values])
