"""Session settings and the shared scratch space of a ledger job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a ledger job wants on any cluster: adaptive execution re-plans
# joins and shuffle sizes at run time and splits skewed join partitions; the
# RocksDB state store keeps streaming state (one entry per journal) on disk
# rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is only set when given, so ``spark-submit`` decides on a
    cluster. ``conf`` overrides any recommended value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` (or an explicit
    ``SparkContext.setCheckpointDir``); jobs that cut lineage, keep stream
    progress or need scratch output place their files below it, so they
    survive the loss of any executor.
    """
    ctx = spark.sparkContext
    current = ctx.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)")
    ctx.setCheckpointDir(configured)
    return ctx.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerlens-{purpose}-{uuid.uuid4().hex[:12]}"
