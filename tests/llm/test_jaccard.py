"""The Jaccard join against a comparison of all pairs."""

import os
import random
import re

import pytest

from ledgerlens.llm.jaccard import similar_documents


def brute_force(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((d, len(sets[d]), find(d)) for d in sets)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of edits, exact copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = ["w%d" % i for i in range(400)]
    common = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.randint(3, 120)) + common * rng.randint(0, 1)
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 3)):
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    texts += [" ".join(common), " ".join(common).upper(), "a b", "A  b", "b a", "", None, " \n", "one"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 60)])
def test_matches_all_pairs(spark, rows, n, percent):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, size int")
    assert sorted(map(tuple, similar_documents(docs, n, percent).collect())) == brute_force(rows, n, percent)


def test_corpus_sample(spark, small_folder):
    docs = spark.read.parquet(os.path.join(small_folder, "documents.parquet"))
    got = sorted(map(tuple, similar_documents(docs, 4, 85).collect()))
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
