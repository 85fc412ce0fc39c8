"""Benchmark leaks against planted items, whole and paraphrased."""

import os
import random

import numpy as np
import pytest

from ledgerlens.llm.leaks import benchmark_leaks, common_subsequence


def test_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(0, 30)), rng.integers(0, 6, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_planted_items(spark):
    """Made-up questions in made-up texts; a fifth of the words of every other copy is changed."""
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.4 else "".join(rng.choices("abcdefghijkl", k=6))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.randint(15, 90)) for i in range(300)}
    rows, wanted = [(1000, None), (1001, ""), (1002, "the of and")], set()
    for doc in range(400):
        words = text(rng.randint(0, 500))
        if doc % 4 == 0:
            item, at = rng.randrange(300), rng.randint(0, len(words))
            copy = list(items[item])
            for k in rng.sample(range(len(copy) - 5), len(copy) // 8) if doc % 8 == 0 else []:
                copy[k] = word()
            words[at:at] = copy
            wanted.add((doc, item))
        rows.append((doc, " ".join(words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, word int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(None, None), (999, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == wanted


def test_short_and_long_copies(spark):
    """Made-up items of 5 and of 500 words, copied word for word into made-up texts."""
    rng = random.Random(3)
    text = lambda n: ["".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n)]
    items = {i: text(5 if i % 2 else 500) for i in range(40)}
    rows = [(i, " ".join(text(rng.randint(50, 200)) + items[i] + text(rng.randint(50, 200)))) for i in items]
    docs = spark.createDataFrame(rows + [(100 + i, " ".join(text(200))) for i in range(40)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(i, i) for i in items}


@pytest.mark.parametrize("fitted", [300, 1 << 18])
def test_cosines_are_those_of_whole_vectors(spark, fitted):
    """Made-up texts of frequent and rare words: the latent space keeps every item, however small the sample it is fitted on."""
    rng = np.random.default_rng(2)
    text = lambda n: (3000 * rng.random(n) ** 3).astype(int).tolist()
    items = [text(32) for _ in range(256)]
    texts = [text(200) + (items[i] if i < 256 else []) + text(50) for i in range(2500)]
    counts = np.bincount(np.concatenate(texts), minlength=3000)
    idf = np.log(1 + counts.sum() / 32 / (counts + 1))
    plain = lambda words: np.bincount(words, idf[words], 3000)
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(f"w{w}" for w in t)) for i, t in enumerate(rows)], f"{key} long, text string")
    got = benchmark_leaks(frame(texts, "doc_id"), frame(items, "item_id"), fitted_passages=fitted).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(256)}
    for r in got:
        words = texts[r.doc_id][r.word:r.word + 32]
        a, b = plain(words), plain(items[r.item_id])
        # The length of a passage counts repeated words one by one.
        assert abs(r.cosine - a @ b / np.linalg.norm(idf[words]) / np.linalg.norm(b)) < 0.03


def test_corpus_sample(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, benchmark = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    plain = {(d.doc_id, b.item_id) for b in benchmark.collect() for d in docs.collect() if b.text in d.text}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == plain


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert benchmark_leaks(nothing, items).collect() == []
    assert benchmark_leaks(items.toDF("doc_id", "text"), items.limit(0)).collect() == []
