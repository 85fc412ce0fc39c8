"""Parquet sinks: overwritten reports, single-file reports and chunked datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import checkpoint_root


def _resolved(spark: SparkSession, path: str) -> list[str]:
    """Absolute locations that a path or glob names, through the session's own file systems.

    Default schemes, globs, mounts and links are resolved; a path that does
    not exist yet is resolved from its nearest existing parent on.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    start = jvm_path(path)
    fs = start.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.globStatus(start) or []] or [fs.makeQualified(start)]
    places = []
    for place in found:
        rest: list[str] = []
        while not fs.exists(place) and place.getParent() is not None:
            rest.insert(0, place.getName())
            place = place.getParent()
        uri = fs.resolvePath(place).toUri()
        folder = uri.getPath()
        if uri.getScheme() == "file":
            folder = os.path.realpath(folder)
        places.append("/".join([f"{uri.getScheme()}://{uri.getAuthority() or ''}{folder.rstrip('/')}", *rest]))
    return places


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def refuse_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Fail when the output folder is an input, contains one or lies inside
    one, so an overwrite can never destroy the data it reads and reports
    never become part of an input dataset."""
    for out in _resolved(spark, output):
        for path in inputs:
            for source in _resolved(spark, path):
                if f"{source}/".startswith(f"{out}/"):
                    raise ValueError(f"output folder {output!r} contains the input {path!r}")
                if out.startswith(f"{source}/"):
                    raise ValueError(f"output folder {output!r} lies inside the input {path!r}")


def sorted_partition(df: DataFrame, *keys: str) -> DataFrame:
    """All rows in one partition, sorted by ``keys``, without one task that sorts them all.

    Many tasks sort a range of rows each into the shared checkpoint folder; the
    task of the one partition reads the ranges in their order.
    """
    checkpoint_root(df.sparkSession)
    return df.orderBy(*keys).checkpoint().coalesce(1)


def write_report(df: DataFrame, path: str, single_file_keys: list[str] | None = None) -> None:
    """Write a report as Parquet, replacing an earlier copy at ``path`` only.

    With ``single_file_keys`` the report becomes one file, sorted by these
    columns.
    """
    out = sorted_partition(df, *single_file_keys) if single_file_keys else df
    out.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def write_file_per_partition(df: DataFrame, path: str, sort_cols: list[str],
                             columns: list[str]) -> None:
    """Write one file per non-empty partition of ``df``, each sorted by
    ``sort_cols``; only ``columns`` are stored. Replaces the dataset at
    ``path``. The caller has already placed the rows of each file in one
    partition, so no shuffle is added here."""
    sorted_parts = df.sortWithinPartitions(*sort_cols).select(*columns)
    sorted_parts.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
