"""Streaming reports: several batches, a restart, late lines, replayed epochs."""

from __future__ import annotations

import os

from ledgerlens.operators.journals import unbalanced_lines
from ledgerlens.operators.reconcile import account_activity, completeness
from ledgerlens.streaming import jobs
from ledgerlens.streaming.changelog import ChangelogWriter, latest_rows
from tests.helpers import as_set, gl_frame, tb_rows


def _write(spark, rows, folder, name):
    gl_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _source_files(folder):
    return os.path.join(folder, "*", "*.parquet")


def _run(spark, source, folders, **kw):
    lines = jobs.ledger_line_stream(spark, source, max_files_per_trigger=1)
    for q in jobs.start_unbalanced_streams(lines, folders) + [jobs.start_activity_stream(
            jobs.ledger_line_stream(spark, source, max_files_per_trigger=1), folders)]:
        q.awaitTermination()


BATCH_1 = [("U1-A-2024", "1", "1000", 10.0), ("U1-A-2024", "2", "2000", -10.0),
           ("U1-B-2024", "1", "1000", 5.0), ("U1-C-2024", "1", "1000", 1.0),
           (None, "1", "1000", 3.0)]
BATCH_2 = [("U1-C-2024", "2", "2000", -1.0), ("U1-D-2024", "1", "1000", float("nan"))]
# Late lines: A becomes unbalanced, B becomes balanced.
BATCH_3 = [("U1-A-2024", "3", "2000", 0.5), ("U1-B-2024", "2", "2000", -5.0),
           ("U1-B-2024", "2", "2000", -5.0), ("U1-B-2024", "3", "1000", 5.0)]


def test_stream_restart_matches_batch(spark, out_dir):
    src = os.path.join(out_dir, "incoming")
    folders = jobs.StreamFolders(os.path.join(out_dir, "stream"))
    _write(spark, BATCH_1, src, "part1")
    _write(spark, BATCH_2, src, "part2")
    source = os.path.join(src, "*")
    _run(spark, source, folders)
    seen = gl_frame(spark, BATCH_1 + BATCH_2)
    assert as_set(jobs.current_unbalanced_lines(spark, folders)) == as_set(unbalanced_lines(seen))

    _write(spark, BATCH_3, src, "part3")
    _run(spark, source, folders)
    everything = gl_frame(spark, BATCH_1 + BATCH_2 + BATCH_3)
    current = jobs.current_unbalanced_lines(spark, folders)
    assert as_set(current) == as_set(unbalanced_lines(everything))
    journals = {r["GL_Journal_ID"] for r in current.collect()}
    assert "U1-A-2024" in journals and "U1-B-2024" not in journals
    assert as_set(jobs.current_activity(spark, folders)) == as_set(account_activity(everything))
    tb = tb_rows(spark, [("U1", "2024", "1000", 1.0, 2.0), ("U1", "2024", "9000", 0.0, 1.0)])
    assert as_set(jobs.current_completeness(spark, folders, tb)) == as_set(completeness(everything, tb))


def test_rerun_without_new_files_changes_nothing(spark, out_dir):
    src = os.path.join(out_dir, "incoming")
    folders = jobs.StreamFolders(os.path.join(out_dir, "stream"))
    _write(spark, BATCH_1 + BATCH_3, src, "part1")
    _run(spark, os.path.join(src, "*"), folders)
    before = as_set(jobs.current_activity(spark, folders))
    _run(spark, os.path.join(src, "*"), folders)
    assert as_set(jobs.current_activity(spark, folders)) == before


def test_replayed_epoch_is_not_counted_twice(spark, out_dir):
    writer = ChangelogWriter(out_dir)
    batch = spark.createDataFrame([("k", 1)], "key string, value int")
    writer(batch, 0)
    writer(spark.createDataFrame([("k", 2)], "key string, value int"), 1)
    writer(spark.createDataFrame([("k", 2)], "key string, value int"), 1)
    rows = latest_rows(spark, out_dir, ["key"]).collect()
    assert [tuple(r) for r in rows] == [("k", 2)]
    assert spark.read.parquet(out_dir).count() == 2


def test_single_file_source(spark, small_folder):
    stream = jobs.ledger_line_stream(spark, f"{small_folder}/gl_lines.parquet")
    assert stream.isStreaming
