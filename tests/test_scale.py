"""Scale-out: file count, stacks per file, sort order, labels and reruns."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.functions.keys import fiscal_year_label
from ledgerlens.operators.scale import chunk_count
from ledgerlens.plans import scaleout
from tests.helpers import gl_rows, tb_rows


def _seed(spark, out_dir):
    rows = [("BU1", "D2", "2024", "2", "2024-01-01", "1000", 1.0, "x"),
            ("BU1", "D1", "2023", "10", "2024-01-01", "1000", -1.0, "x"),
            ("BU2", None, "2024", "1", None, "2000", 3.0, None),
            (None, "D3", None, "1", "2024-02-01", None, None, "y")]
    path = os.path.join(out_dir, "seed")
    gl_rows(spark, rows).coalesce(1).write.parquet(path)
    return path


def _files(path):
    return sorted(glob.glob(os.path.join(path, "*.parquet")))


def test_chunked_files_hold_consecutive_stacks_sorted(spark, out_dir):
    seed = _seed(spark, out_dir)
    out = os.path.join(out_dir, "gl")
    df = scaleout.scale_gl(spark, seed, 25, out, chunks=10)
    assert df.count() == 25 * 4
    years = []
    for f in _files(out):
        t = pq.read_table(f).to_pandas()
        assert list(t.columns) == [c for c in df.columns]
        key = list(zip(*(t[c].fillna("").tolist() for c in
                         ["GL_Business_Unit_Code", "GL_Doc_Number", "GL_Fiscal_Year", "GL_Line_Number"])))
        assert key == sorted(key)
        years.append((t.GL_Fiscal_Year.min(), t.GL_Fiscal_Year.max(), len(t)))
    assert sorted(years) == [("0000", "0009", 40), ("0010", "0019", 40), ("0020", "0024", 20)]


def test_year_restamp_and_journal_rebuild(spark, out_dir):
    df = scaleout.scale_gl(spark, _seed(spark, out_dir), 2, os.path.join(out_dir, "gl"), chunks=1)
    rows = df.collect()
    assert {r["GL_Fiscal_Year"] for r in rows} == {"0000", "0001"}
    for r in rows:
        if r["GL_Business_Unit_Code"] is None or r["GL_Doc_Number"] is None:
            assert r["GL_Journal_ID"] is None
        else:
            assert r["GL_Journal_ID"] == f"{r['GL_Business_Unit_Code']}-{r['GL_Doc_Number']}-{r['GL_Fiscal_Year']}"


def test_labels_keep_every_digit(spark):
    df = spark.createDataFrame([(0,), (7,), (12345,)], "stack int")
    got = [r[0] for r in df.select(fiscal_year_label("stack")).collect()]
    assert got == ["0000", "0007", "12345"]


def test_chunks_below_one_rejected():
    with pytest.raises(ValueError):
        chunk_count(3, 0)


def test_scale_ledger_summary_and_rerun(spark, out_dir):
    gl_seed = _seed(spark, out_dir)
    tb_seed = os.path.join(out_dir, "tbseed")
    tb_rows(spark, [("BU1", "2024", "1000", 1.0, 2.0), ("BU1", "2023", "1000", 1.0, 2.0)]) \
        .coalesce(1).write.parquet(tb_seed)
    out = os.path.join(out_dir, "scaled")
    first = sorted(map(tuple, scaleout.scale_ledger(spark, gl_seed, tb_seed, 3, out, 2).collect()))
    assert first == [("gl", 0, "0000", "0001", 8), ("gl", 1, "0002", "0002", 4),
                     ("tb", 0, "0000", "0001", 4), ("tb", 1, "0002", "0002", 2)]
    again = sorted(map(tuple, scaleout.scale_ledger(spark, gl_seed, tb_seed, 3, out, 2).collect()))
    assert again == first
    assert len(_files(os.path.join(out, "gl.parquet"))) == 2


def test_scaled_audit_rows_repeat_per_copy(spark, small_folder, out_dir):
    report = scaleout.scaled_ledger_audit(spark, f"{small_folder}/gl_seed.parquet",
                                          f"{small_folder}/tb_seed.parquet", 3, out_dir, 2)
    rows = report.collect()
    assert len(rows) % 3 == 0
    per_year = {}
    for r in rows:
        per_year.setdefault(r["Fiscal_Year"], []).append(
            tuple(str(v) for k, v in r.asDict().items() if k != "Fiscal_Year"))
    copies = [sorted(v) for v in per_year.values()]
    assert len(copies) == 3
    assert all(c == copies[0] for c in copies)


def test_output_containing_input_refused(spark, out_dir):
    seed = _seed(spark, out_dir)
    with pytest.raises(ValueError, match="contains the input"):
        scaleout.scale_gl(spark, seed, 2, out_dir)


def test_trial_balance_copies_share_keys_and_stay_sorted(spark, out_dir):
    seed = os.path.join(out_dir, "tbseed")
    tb_rows(spark, [("BU1", "2024", "1000", 1.0, 2.0), ("BU1", "2023", "1000", 3.0, 4.0),
                    ("BU2", None, " 2000", None, 5.0), (None, "2024", "1000", 6.0, None)]) \
        .coalesce(1).write.parquet(seed)
    out = os.path.join(out_dir, "tb")
    df = scaleout.scale_tb(spark, seed, 5, out, chunks=2)
    rows = df.collect()
    assert len(rows) == 20
    assert {r["TB_Fiscal_Year"] for r in rows} == {"0000", "0001", "0002", "0003", "0004"}
    # Seed years merge: both BU1/1000 rows carry the same key in every copy.
    same_key = [r for r in rows if r["TB_Business_Unit_Code"] == "BU1" and r["TB_Fiscal_Year"] == "0003"]
    assert sorted((r["TB_Amount_Opening_Balance"], r["TB_Amount_Ending_Balance"]) for r in same_key) == \
        [(1.0, 2.0), (3.0, 4.0)]
    files = _files(out)
    assert len(files) == 3
    for f in files:
        t = pq.read_table(f).to_pandas()
        key = list(zip(*(t[c].fillna("").tolist() for c in
                         ["TB_Business_Unit_Code", "TB_Fiscal_Year", "TB_Account_Number"])))
        assert key == sorted(key)


def test_benchmark_scale_out_file_layout(spark, small_folder):
    from ledgerlens.plans import folder_jobs

    seeds = {"gl": spark.read.parquet(f"{small_folder}/gl_seed.parquet").count(),
             "tb": spark.read.parquet(f"{small_folder}/tb_seed.parquet").count()}
    rows = folder_jobs.scale_ledger_benchmark(spark, small_folder).collect()
    for dataset, seed_rows in seeds.items():
        files = sorted((r for r in rows if r["Dataset"] == dataset), key=lambda r: r["File_Index"])
        assert [r["File_Index"] for r in files] == list(range(425))
        for r in files[:-1]:
            first = int(r["First_Year"])
            assert (first, int(r["Last_Year"]), r["Row_Count"]) == (10 * r["File_Index"], first + 9,
                                                                    10 * seed_rows)
        last = files[-1]
        assert (last["First_Year"], last["Last_Year"], last["Row_Count"]) == ("4240", "4246", 7 * seed_rows)


def test_command_line_scale(spark, small_folder, out_dir, capsys):
    from ledgerlens.__main__ import main

    code = main(["scale", "--gl", f"{small_folder}/gl_seed.parquet", "--tb", f"{small_folder}/tb_seed.parquet",
                 "--number", "3", "--output", out_dir, "--chunks", "2"])
    assert code == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert sorted((d, int(i)) for d, i, *_ in lines) == [("gl", 0), ("gl", 1), ("tb", 0), ("tb", 1)]
