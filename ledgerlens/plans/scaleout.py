"""Scale-out jobs: grow seed GL and TB by the same N and audit the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.scale import file_summary, write_scaled_gl, write_scaled_tb
from ledgerlens.plans.audit import DEFAULT, AuditOptions, run_audit
from ledgerlens.sources.contracts import GL_SCHEMA, TB_SCHEMA
from ledgerlens.sources.readers import read_gl, read_tb
from ledgerlens.sources.sinks import refuse_overlap


def scaled_paths(output: str) -> dict[str, str]:
    base = output.rstrip("/")
    return {"gl": f"{base}/gl.parquet", "tb": f"{base}/tb.parquet"}


def scale_gl(spark: SparkSession, seed_path: str, n: int, output: str, chunks: int = 10) -> DataFrame:
    """Write ``n`` stacks of a validated GL seed to ``output`` and return the
    written dataset, read back."""
    refuse_overlap(spark, output, [seed_path])
    write_scaled_gl(read_gl(spark, seed_path), n, output, chunks)
    return spark.read.schema(GL_SCHEMA).parquet(output)


def scale_tb(spark: SparkSession, seed_path: str, n: int, output: str, chunks: int = 10) -> DataFrame:
    """Write ``n`` stacks of a validated TB seed to ``output`` and return the
    written dataset, read back."""
    refuse_overlap(spark, output, [seed_path])
    write_scaled_tb(read_tb(spark, seed_path), n, output, chunks)
    return spark.read.schema(TB_SCHEMA).parquet(output)


def scale_ledger(spark: SparkSession, gl_seed_path: str, tb_seed_path: str, n: int,
                 output: str, chunks: int = 10) -> DataFrame:
    """Scale TB, then GL, by the same ``n`` so their years line up.

    Both seeds are validated before anything is written. Writes
    ``output/tb.parquet`` and ``output/gl.parquet`` (each replaced as a
    whole, so a rerun after a stop yields the same files) and returns one
    row per written file.
    """
    refuse_overlap(spark, output, [gl_seed_path, tb_seed_path])
    gl_seed = read_gl(spark, gl_seed_path)
    tb_seed = read_tb(spark, tb_seed_path)
    paths = scaled_paths(output)
    write_scaled_tb(tb_seed, n, paths["tb"], chunks)
    write_scaled_gl(gl_seed, n, paths["gl"], chunks)
    return (file_summary(spark.read.schema(GL_SCHEMA).parquet(paths["gl"]), "gl", "GL_Fiscal_Year", chunks)
            .unionByName(file_summary(spark.read.schema(TB_SCHEMA).parquet(paths["tb"]), "tb", "TB_Fiscal_Year", chunks)))


def scaled_ledger_audit(spark: SparkSession, gl_seed_path: str, tb_seed_path: str, n: int,
                        output: str, chunks: int = 10,
                        options: AuditOptions = DEFAULT) -> DataFrame:
    """Scale both seeds by ``n``, run the audit on the scaled data and return
    the written completeness report, read back."""
    scale_ledger(spark, gl_seed_path, tb_seed_path, n, output, chunks)
    paths = scaled_paths(output)
    reports = f"{output.rstrip('/')}/audit"
    run_audit(spark, paths["gl"], paths["tb"], reports, options)
    return spark.read.parquet(f"{reports}/completeness.parquet")
