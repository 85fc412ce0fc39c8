"""Schema contracts: strict and lenient checks, per-file checks, the report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import folder_jobs
from ledgerlens.sources.contracts import GL_SCHEMA, TB_SCHEMA, SchemaMismatch, schema_problems
from ledgerlens.sources.readers import read_gl, read_gl_lenient, read_tb, schema_report
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def _problems(found):
    return {(p.column, p.problem, p.expected, p.found)
            for p in schema_problems(found, TB_SCHEMA, "tb")}


def test_exact_contract_passes():
    assert _problems(TB_SCHEMA) == set()


def test_missing_extra_retyped_and_moved_columns():
    fields = list(TB_SCHEMA.fields)
    found = StructType([fields[1], fields[0], StructField("TB_Account_Number", DoubleType()),
                        fields[4], StructField("Note", StringType())])
    assert _problems(found) == {
        ("TB_Fiscal_Year", "position", "2", "1"),
        ("TB_Business_Unit_Code", "position", "1", "2"),
        ("TB_Account_Number", "type", "string", "double"),
        ("TB_Amount_Opening_Balance", "missing", "double", None),
        ("TB_Amount_Ending_Balance", "position", "5", "4"),
        ("Note", "extra", None, "string"),
    }


def test_names_are_case_sensitive():
    found = StructType([StructField(f.name.lower(), f.dataType) for f in TB_SCHEMA.fields])
    assert {p for _, p, _, _ in _problems(found)} == {"missing", "extra"}


def test_lenient_allows_order_and_extras(spark, small_folder):
    df = read_gl_lenient(spark, f"{small_folder}/gl_extract.parquet")
    assert df.schema == GL_SCHEMA
    with pytest.raises(SchemaMismatch, match="GL_Source_System"):
        read_gl(spark, f"{small_folder}/gl_extract.parquet")


def test_column_missing_from_one_file_fails(spark, small_folder, out_dir):
    gl = read_gl(spark, f"{small_folder}/gl_lines.parquet")
    gl.limit(5).write.parquet(os.path.join(out_dir, "a"))
    gl.limit(5).drop("GL_Effective_Date").write.parquet(os.path.join(out_dir, "b"))
    with pytest.raises(SchemaMismatch, match="GL_Effective_Date"):
        read_gl(spark, os.path.join(out_dir, "*"))


def test_retyped_column_fails(spark, small_folder, out_dir):
    tb = read_tb(spark, f"{small_folder}/tb_balances.parquet")
    tb.withColumn("TB_Fiscal_Year", F.col("TB_Fiscal_Year").cast("int")).write.parquet(out_dir + "/t")
    with pytest.raises(SchemaMismatch, match="TB_Fiscal_Year"):
        read_tb(spark, out_dir + "/t")


def test_schema_report_of_the_ledger_folder(spark, small_folder):
    rows = folder_jobs.ledger_schema_check(spark, small_folder).collect()
    assert {r["Table_Name"] for r in rows} == {"gl_extract"}
    assert sorted(r["Problem"] for r in rows) == ["extra"] + ["position"] * 6


def test_same_verdict_for_few_and_many_files(spark, small_folder, out_dir):
    """Dictionary-encoded strings pass, a missing column is named, whatever the number of files."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_folder}/tb_balances.parquet").slice(0, 5)
    coded = pa.table([c.dictionary_encode() if pa.types.is_string(c.type) else c for c in table.columns], table.column_names)
    for n in (1, 600):
        folder = os.path.join(out_dir, str(n))
        os.makedirs(folder)
        for i in range(n):
            pq.write_table(coded, f"{folder}/{i:04}.parquet")
        assert read_tb(spark, folder).count() == 5 * n
        pq.write_table(coded.drop_columns(["TB_Fiscal_Year"]), f"{folder}/x.parquet")
        with pytest.raises(SchemaMismatch, match="'TB_Fiscal_Year' missing"):
            read_tb(spark, folder)


def test_dots_and_nested_columns(spark, small_folder, out_dir):
    """A dot is part of a column's name, and nested extra columns are reported by Spark's type names."""
    lines = read_gl(spark, f"{small_folder}/gl_lines.parquet").limit(5)
    extra = {"GL_Local_Amount.note": F.lit("x"), "Tags": F.array(F.lit("a")), "Place": F.struct(F.lit(1).alias("x.y"), F.lit(None).cast("date").alias("d")),
             "Rates": F.create_map(F.lit("a"), F.lit(1.5)), "Seen": F.current_timestamp(), "Price": F.lit(1).cast("decimal(9,2)")}
    lines.withColumns(extra).write.parquet(f"{out_dir}/extract")
    assert read_gl_lenient(spark, f"{out_dir}/extract").count() == 5
    found = {r.Column_Name: (r.Problem, r.Found) for r in schema_report(spark, [("extract", f"{out_dir}/extract", GL_SCHEMA)]).collect()}
    assert found == {"GL_Local_Amount.note": ("extra", "string"), "Tags": ("extra", "array<string>"), "Place": ("extra", "struct<x.y:int,d:date>"),
                     "Rates": ("extra", "map<string,double>"), "Seen": ("extra", "timestamp"), "Price": ("extra", "decimal(9,2)")}
