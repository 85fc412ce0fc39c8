"""The corpus pipeline stage by stage."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_leaks, drop_near_copies, drop_toxic, mix, run


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    before = {r.doc_id for r in docs.collect()}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        ids = {r.doc_id for r in docs.collect()}
        assert ids <= before
        if name == "toxicity":
            # Some 40 toxic examples to learn from; accuracy on more is tested with the classifiers.
            assert len(ids & toxic) < 0.5 * len(toxic) and len(ids) > 0.8 * len(before)
        if name == "benchmark leaks":
            texts = [r.text for r in docs.collect()]
            assert not any(b.text in t for b in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for t in texts)
        before = ids
    tokens = STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_missing_and_shared_ids(spark, out_dir):
    """Made-up rows: some have no id, some share one."""
    rows = [(None if i < 5 else 7 if i < 10 else i, " ".join(f"w{i}x{k}" for k in range(20)), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # One source is its own target: every row is taken once.
    assert sorted(r.text for r in mix(spark, docs, out_dir).collect()) == sorted(t for _, t, _ in rows)
    ids = [r.doc_id for r in drop_near_copies(spark, docs, out_dir).collect()]
    assert ids.count(None) == 5 and ids.count(7) == 1 and len(ids) == 36


def test_rows_without_an_own_id_are_judged_one_by_one(spark, data_dir):
    """Made-up rows: copies of toxic texts and of benchmark items, and clean rows, without an id or with a shared one."""
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = [r.text for r in docs.join(labels.where("toxic = 1"), "doc_id").orderBy("doc_id").limit(40).collect()]
    items = [f"So be it. {r.text} And so on." for r in spark.read.parquet(f"{folder}/benchmark.parquet").limit(20).collect()]
    clean = [r.text for r in docs.join(labels.where("toxic = 0 AND quality = 1"), "doc_id").orderBy("doc_id").limit(40).collect()]
    rows = [(i, t, kind) for kind, texts in (("toxic", toxic), ("item", items), ("clean", clean)) for k, t in enumerate(texts) for i in (None, -k % 2 - 2)]
    mixed = docs.select("doc_id", "text", F.lit("corpus").alias("source")).union(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    left = lambda kept: {r[0]: r[1] for r in kept.groupBy("source").count().collect()}
    assert left(drop_toxic(spark, mixed, folder)).get("toxic", 0) <= 8
    assert left(drop_toxic(spark, mixed, folder))["clean"] >= 76
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert "item" not in left(drop_leaks(spark, made, folder))
    assert left(drop_leaks(spark, made, folder))["clean"] >= 70


def test_run_on_empty_texts(spark, out_dir):
    spark.createDataFrame([(1, None, "en", "a", 0), (2, "", None, None, 0)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert run(spark, out_dir).count() == 0
