"""Spelling variants against a comparison of all words with each other."""

import os
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.variants import letter_runs, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words, count=5, letters=6, ratio=5):
    known = {w: n for w, n in Counter(words).items() if w and len(w) >= letters and n >= count}
    rows, forms = {}, {}
    for word, n in known.items():
        near = sorted(((-known[o], o) for o in known if one_apart(word, o)))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        forms[word], rows[word] = form, (n, len(near), known.get(form))
    root = lambda w: root(forms[w]) if forms[w] else w
    return sorted((w, forms[w], root(w), *rows[w]) for w in known)


def found(spark, words, **kw):
    rows = spark.createDataFrame([(w, 1, 2) for w in words], "word string, id int, n int").repartition(3)
    return sorted(map(tuple, spelling_variants(rows, **kw).collect()))


@pytest.mark.parametrize("alphabet", ["ab", "abcé", "aÿ🙂"])
def test_matches_all_pairs(spark, alphabet):
    """Many made-up neighbours, repeated letters, ties and chains of forms."""
    rng = random.Random(3)
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(5, 9))) for _ in range(250)]
    words = [w for w in words for _ in range(int(4 * 6 ** rng.choice([0, 0.2, 1, 2])))]
    assert found(spark, words) == expected(words)


def test_long_words_and_missing_ones(spark):
    long = "x" * 150_000
    words = [long] * 5 + [long + "x"] * 30 + [long[1:] + "y"] * 5 + [None, ""] * 9 + ["letter"] * 900 + ["leter"] * 10 + ["lettter"] * 6 + ["lettters"] * 5
    assert found(spark, words, least_letters=5) == expected(words, letters=5)
    assert found(spark, []) == []


def test_letter_runs(spark, small_folder):
    texts = ["Größe GROSSE x-rayed Ünder÷score", None, "", "a" * 100_000 + "1abcde abcdefG", "ABCDEFĀGHIJKLM"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.read.parquet(os.path.join(small_folder, "documents.parquet")).select("doc_id", "text"))
    lower = {ord(c): ord(c) + 32 for c in map(chr, range(65, 91))}
    runs = sorted((d, w.translate(lower)) for d, t in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert sorted(map(tuple, letter_runs(docs).collect())) == runs
