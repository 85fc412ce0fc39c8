"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact import exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for d in ids)


@pytest.mark.parametrize("identifier", [F.xxhash64, F.length, lambda c: F.lit(1)])
def test_matches_grouping_by_text(spark, identifier):
    long = "Some made-up words end. And others follow them here. Every time a bit more. " * 500
    texts = ["a b", "a  b", "a\t\nb", " a b", None, "", " ", long, long + " ", long + "x", long, "ab. Ab. Ba"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, id int").repartition(3)
    assert sorted(map(tuple, exact_duplicates(docs, identifier).collect())) == expected(rows)


def test_corpus_sample(spark, small_folder):
    docs = spark.read.parquet(os.path.join(small_folder, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
