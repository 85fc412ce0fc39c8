"""The list of journals to examine, against the single tests."""

from pyspark.sql import functions as F

from ledgerlens.plans import folder_jobs as jobs
from ledgerlens.plans.entry_tests import run_entry_tests
from tests.helpers import as_set


def test_list_agrees_with_single_tests(spark, small_folder, out_dir):
    listed = run_entry_tests(spark, f"{small_folder}/gl_lines.parquet", f"{small_folder}/fiscal_calendar.parquet", out_dir)
    rows = {r.GL_Journal_ID: r for r in listed.collect()}
    single = {"Unbalanced": jobs.unbalanced_journal_totals, "Late": jobs.late_postings, "Duplicate": jobs.duplicate_journals,
              "Wrong_ID": jobs.journal_id_mismatch, "Outlier": jobs.amount_outliers, "Unusual_Accounts": jobs.unusual_account_pairs}
    for name, query in single.items():
        ids = {r[0] for r in query(spark, small_folder).select("GL_Journal_ID").collect()} - {None}
        assert {j for j, r in rows.items() if r[name]} == ids, name
    assert all(r.Findings == sum(r[name] for name in single) > 0 for r in rows.values())
    gl = spark.read.parquet(f"{small_folder}/gl_lines.parquet")
    lines = gl.where(F.col("GL_Journal_ID").isin(list(rows)))
    assert as_set(spark.read.parquet(f"{out_dir}/lines.parquet")) == as_set(lines)
    debits = {}
    for line in lines.where("GL_Local_Amount > 0 AND NOT isnan(GL_Local_Amount)").collect():
        debits[line.GL_Journal_ID] = debits.get(line.GL_Journal_ID, 0) + line.GL_Local_Amount
    assert all(abs(r.Debit_Total - debits.get(j, 0)) < 1e-3 for j, r in rows.items())
