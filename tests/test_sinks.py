"""Reports that are written as one file."""

from ledgerlens.sources.sinks import sorted_partition


def test_no_task_sorts_a_whole_single_file_report(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr("pmod(hash(id), 1000) AS k", "id")
    one = sorted_partition(rows, "k", "id")
    got = [tuple(r) for r in one.collect()]
    assert one.rdd.getNumPartitions() == 1 and len(got) == 5000 and got == sorted(got)
    assert "Sort" not in one._jdf.queryExecution().executedPlan().toString()
