"""Audits that are brought up to date, against full audits of the same files."""

from __future__ import annotations

import os
import random

import pytest

from ledgerlens.operators.journals import unbalanced_lines
from ledgerlens.operators.reconcile import completeness
from ledgerlens.plans import incremental
from ledgerlens.plans.incremental import update_audit
from ledgerlens.sources.contracts import SchemaMismatch
from tests.helpers import as_set, gl_frame, tb_rows


@pytest.fixture
def ledger(spark, out_dir):
    """A made-up trial balance, and a function that stores a made-up file whose journals also occur in others."""
    tb_rows(spark, [("u", "2024", str(a), 10.0 * a, 5.0) for a in range(4)]).write.parquet(f"{out_dir}/tb")

    def store(name: str, seed: int) -> str:
        rng = random.Random(seed)
        rows = [(rng.choice([None, *(f"u-{j}-2024" for j in range(12))]), str(i), str(rng.randint(0, 5)), rng.choice([1.0, -1.0, 0.0, 2.5, None]))
                for i in range(30)]
        gl_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return f"{out_dir}/{name}"

    return out_dir, store


def check(spark, out_dir, ledgers):
    paths = update_audit(spark, ledgers, f"{out_dir}/tb", f"{out_dir}/state")
    gl, tb = spark.read.parquet(*ledgers), spark.read.parquet(f"{out_dir}/tb")
    assert as_set(spark.read.parquet(paths["unbalanced"])) == as_set(unbalanced_lines(gl))
    assert as_set(spark.read.parquet(paths["completeness"])) == as_set(completeness(gl, tb))
    return paths


@pytest.mark.parametrize("folders", [1, 20])
def test_matches_full_audits(spark, ledger, monkeypatch, folders):
    monkeypatch.setattr(incremental, "MOST_FOLDERS", folders)
    out_dir, store = ledger
    a, b, c = store("a", 1), store("b file+é", 2), store("c", 3)
    first = check(spark, out_dir, [a, b])
    assert check(spark, out_dir, [b, a]) == first
    assert check(spark, out_dir, [a, b, c]) != first
    store("b file+é", 4)
    check(spark, out_dir, [a, b, c])
    check(spark, out_dir, [c])
    check(spark, out_dir, [a, c])


def test_only_new_files_are_summed(spark, ledger, monkeypatch):
    out_dir, store = ledger
    a, b = store("a", 1), store("b", 2)
    check(spark, out_dir, [a])
    seen = []
    monkeypatch.setattr(incremental, "_file_sums", lambda lines, real=incremental._file_sums: seen.append(lines.inputFiles()) or real(lines))
    check(spark, out_dir, [a, b])
    assert len(seen) == 1 and len(seen[0]) == 1 and "/b/" in seen[0][0]


def test_bad_file_and_stopped_run_change_nothing(spark, ledger, monkeypatch):
    out_dir, store = ledger
    a, b = store("a", 1), store("b", 2)
    first = check(spark, out_dir, [a])
    spark.read.parquet(b).drop("GL_Local_Amount").write.parquet(f"{out_dir}/bad")
    files = lambda: sorted(os.listdir(f"{out_dir}/state"))
    before = files()
    with pytest.raises(SchemaMismatch, match="GL_Local_Amount"):
        update_audit(spark, [a, f"{out_dir}/bad"], f"{out_dir}/tb", f"{out_dir}/state")
    assert files() == before
    with monkeypatch.context() as patch, pytest.raises(OSError):
        def stop(*_):
            raise OSError("stopped for the test")
        patch.setattr(incremental, "completeness_from_sums", stop)
        update_audit(spark, [a, b], f"{out_dir}/tb", f"{out_dir}/state")
    assert check(spark, out_dir, [a]) == first
    check(spark, out_dir, [a, b])
