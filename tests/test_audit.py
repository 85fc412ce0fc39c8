"""The audit job: what it writes, what it replaces and what it refuses."""

from __future__ import annotations

import dataclasses
import glob
import os

import pytest

from ledgerlens.plans import audit
from ledgerlens.sources.contracts import SchemaMismatch


def _inputs(folder):
    return f"{folder}/gl_lines.parquet", f"{folder}/tb_balances.parquet"


def _counts(df):
    return {r["Report"]: r["Row_Count"] for r in df.collect()}


def test_rerun_replaces_reports_and_keeps_other_files(spark, small_folder, out_dir):
    gl, tb = _inputs(small_folder)
    keep = os.path.join(out_dir, "notes.txt")
    with open(keep, "w") as fh:
        fh.write("kept\n")
    first = _counts(audit.run_audit(spark, gl, tb, out_dir))
    second = _counts(audit.run_audit(spark, gl, tb, out_dir))
    assert first == second and set(first) == {"unbalanced", "completeness"}
    assert os.path.exists(keep)
    unbalanced = spark.read.parquet(os.path.join(out_dir, "unbalanced.parquet"))
    assert unbalanced.count() == first["unbalanced"]


def test_invalid_input_writes_nothing(spark, small_folder, out_dir):
    gl, _ = _inputs(small_folder)
    target = os.path.join(out_dir, "reports")
    with pytest.raises(SchemaMismatch, match="TB_Business_Unit_Code"):
        audit.run_audit(spark, gl, gl, target)
    assert not os.path.exists(target)


def test_output_containing_an_input_is_refused(spark, small_folder):
    gl, tb = _inputs(small_folder)
    with pytest.raises(ValueError, match="contains the input"):
        audit.run_audit(spark, gl, tb, small_folder)


def test_single_file_reports(spark, small_folder, out_dir):
    gl, tb = _inputs(small_folder)
    counts = _counts(audit.run_audit(spark, gl, tb, out_dir, audit.SINGLE_FILE))
    for name in ("unbalanced", "completeness"):
        files = glob.glob(os.path.join(out_dir, f"{name}.parquet", "*.parquet"))
        assert len(files) == 1
    rows = spark.read.parquet(os.path.join(out_dir, "unbalanced.parquet")).collect()
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys) and len(rows) == counts["unbalanced"]


def test_concurrent_run_writes_both(spark, small_folder, out_dir):
    gl, tb = _inputs(small_folder)
    counts = _counts(audit.run_audit(spark, gl, tb, out_dir, audit.CONCURRENT))
    assert counts["completeness"] > 0 and counts["unbalanced"] > 0


def test_single_pass_sums_match_separate_reports(spark, data_dir):
    from ledgerlens.sources.readers import read_gl, read_tb
    from tests.helpers import as_set

    folder = os.path.join(data_dir, "odd")
    gl = read_gl(spark, f"{folder}/gl_lines.parquet")
    tb = read_tb(spark, f"{folder}/tb_balances.parquet")
    for options in (audit.DEFAULT, audit.SINGLE_FILE, audit.CONCURRENT):
        one = audit.audit_reports(gl, tb, dataclasses.replace(options, single_pass=True))
        two = audit.audit_reports(gl, tb, options)
        for name in one:
            assert as_set(one[name]) == as_set(two[name])


def test_command_line_audit(spark, small_folder, out_dir, capsys):
    from ledgerlens.__main__ import main

    gl, tb = _inputs(small_folder)
    assert main(["audit", "--gl", gl, "--tb", tb, "--output", out_dir]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"unbalanced", "completeness"}


def test_output_inside_an_input_is_refused(spark, small_folder):
    gl, tb = _inputs(small_folder)
    with pytest.raises(ValueError, match="lies inside the input"):
        audit.run_audit(spark, gl, tb, f"{gl}/reports")
