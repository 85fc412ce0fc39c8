"""Jobs refuse an output folder that holds one of their inputs, however it is written."""

import os

import pytest

from ledgerlens.plans.audit import SINGLE_FILE, run_audit
from ledgerlens.plans.scaleout import scale_ledger
from ledgerlens.sources.readers import read_gl, read_tb
from ledgerlens.sources.sinks import write_report


@pytest.fixture
def seeds(spark, small_folder, out_dir):
    for part in ("out", "zz"):
        read_gl(spark, f"{small_folder}/gl_seed.parquet").limit(20).write.parquet(f"{out_dir}/{part}/gl.parquet")
        read_tb(spark, f"{small_folder}/tb_seed.parquet").limit(20).write.parquet(f"{out_dir}/{part}/tb.parquet")
    os.symlink(f"{out_dir}/out", f"{out_dir}/link")
    return out_dir


@pytest.mark.parametrize("source, output", [("{d}/{{out,zz}}", "{d}/out"), ("{d}/out", "file:{d}/out"), ("file://{d}/out", "{d}/out"),
                                            ("{d}/out", "{d}/link"), ("{d}/link", "{d}/out"), ("{d}/o*", "{d}"),
                                            ("{d}/out", "{d}/out/gl.parquet/new")])
def test_refused(spark, seeds, source, output):
    source, output = source.format(d=seeds), output.format(d=seeds)
    before = sorted(os.listdir(f"{seeds}/out/gl.parquet"))
    for job in (lambda: scale_ledger(spark, f"{source}/gl.parquet", f"{source}/tb.parquet", 2, output),
                lambda: run_audit(spark, f"{source}/gl.parquet", f"{source}/tb.parquet", output)):
        with pytest.raises(ValueError, match="output folder"):
            job()
    assert sorted(os.listdir(f"{seeds}/out/gl.parquet")) == before


def test_new_folder_beside_inputs_is_accepted_and_single_files_are_sorted(spark, seeds):
    run_audit(spark, f"{seeds}/out/gl.parquet", f"{seeds}/out/tb.parquet", f"{seeds}/reports", SINGLE_FILE)
    rows = spark.range(1000, numPartitions=7).selectExpr("pmod(hash(id), 1000) AS k")
    write_report(rows, f"{seeds}/sorted", ["k"])
    got = [r.k for r in spark.read.parquet(f"{seeds}/sorted").coalesce(1).collect()]
    assert got == sorted(got) and len([f for f in os.listdir(f"{seeds}/sorted") if f.endswith(".parquet")]) == 1


def test_completeness_rows(spark):
    """Made-up accounts: one off with two rows, one right, one with a null part."""
    from ledgerlens.operators.reconcile import completeness_rows
    from tests.helpers import gl_frame, tb_rows

    gl = gl_frame(spark, [("U-1-2024", "1", "10", 5.0), ("U-1-2024", "2", "20", 1.0), ("U-1-2024", "3", None, 9.0)])
    rows = [("U", "2024", "10", 1.0, 2.0), ("U", "2024", "10", 1.0, 2.0), ("U", "2024", "20", 1.0, 2.0),
            ("U", "2024", None, 1.0, 4.0), ("U", "2024", "30", None, None), ("U", "2024", "40", float("nan"), 1.0)]
    got = sorted((str(r[2]), str(r[5])) for r in completeness_rows(gl, tb_rows(spark, rows)).collect())
    assert got == [("10", "3.0"), ("10", "3.0"), ("40", "nan"), ("None", "-3.0")]
