"""Clustering a ledger by journal: no journal split across files, files sorted."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from ledgerlens.operators.layout import cluster_by_journal, dataset_bytes, partitions_for_size
from ledgerlens.sources.readers import read_gl
from ledgerlens.sources.sinks import write_report


def test_each_journal_in_one_sorted_file(spark, small_folder, out_dir):
    source = f"{small_folder}/gl_lines.parquet"
    gl = read_gl(spark, source)
    write_report(cluster_by_journal(gl, 4), out_dir)
    owner: dict[str, str] = {}
    total = 0
    for f in glob.glob(os.path.join(out_dir, "*.parquet")):
        t = pq.read_table(f, columns=["GL_Journal_ID", "GL_Line_Number"]).to_pandas()
        total += len(t)
        keys = list(zip(t.GL_Journal_ID.fillna(""), t.GL_Line_Number.fillna("")))
        assert keys == sorted(keys)
        for j in set(t.GL_Journal_ID.dropna()):
            assert owner.setdefault(j, f) == f
    assert total == gl.count()


def test_partition_count_from_size(spark, small_folder):
    size = dataset_bytes(spark, f"{small_folder}/gl_lines.parquet")
    assert size > 0
    assert partitions_for_size(size, size) == 1
    assert partitions_for_size(size, max(1, size // 3)) >= 3


def test_cluster_job_splits_by_target_size(spark, small_folder):
    from ledgerlens.plans import folder_jobs

    source = f"{small_folder}/gl_lines.parquet"
    target = max(1, dataset_bytes(spark, source) // 3)
    clustered = folder_jobs.cluster_gl_by_journal(spark, small_folder, target_bytes=target)
    files = clustered.inputFiles()
    assert len(files) >= 2
    assert clustered.count() == read_gl(spark, source).count()
    per_file = (clustered.selectExpr("_metadata.file_path AS f", "GL_Journal_ID")
                .where("GL_Journal_ID IS NOT NULL").distinct()
                .groupBy("GL_Journal_ID").count().where("count > 1").count())
    assert per_file == 0
