"""Merkle manifests against trees built in plain Python."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import folded_root, leaf_digest, merkle_manifest, proof_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, arity):
    """The root of some digests, and each one's siblings from the bottom up."""
    nodes, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % arity
            path += [n for j, n in enumerate(nodes[first:first + arity], first) if j != i]
        nodes, at = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)], [i // arity for i in at]
    return nodes[0], paths


def expected(rows, arity):
    """(doc_id, leaf, subroot, root, proof) of rows (doc_id, lang, text)."""
    spelled = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(*map(spelled, (doc_id, lang, text))), doc_id))
    subs = {}
    for lang, leaves in groups.items():
        leaves.sort(key=lambda r: r[:3])
        subs[lang] = tree([r[2] for r in leaves], arity)
    order = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    root, upper = tree([subs[lang][0] for lang in order], arity)
    return sorted(((r[3] is not None, r[3] or 0, r[2], subs[lang][0], root, sha(*path, *above)) for lang, above in zip(order, upper)
                   for r, path in zip(groups[lang], subs[lang][1])))


def found(docs, arity):
    rows = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = merkle_manifest(rows, arity=arity)
    assert got.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    changed = F.sha2(F.concat("leaf", F.lit("changed")), 256)
    assert got.where(folded_root(changed, F.col("proof")) == F.col("root")).count() == 0
    return sorted((r[0] is not None, r[0] or 0, *r[1:]) for r in got.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect())


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_matches_plain_trees(spark, arity):
    """Groups of 1 to 600 rows, a missing group, missing and repeated ids, and columns with the manifest's own names."""
    rng = random.Random(arity)
    rows = [(i * 7 % 1000 if i % 50 else None, rng.choice([None, "é", "z", "a", "a", "a", "a"]), f"text {i % 400}") for i in range(900)]
    rows += [(5, "alone", None), (6, "", ""), (7, "two", "x" * 100_000), (8, "two", "ü"), (9, "a", "text 1"), (9, "a", "text 1")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, lang string, text string, root string, place int")
    assert found(docs.repartition(5), arity) == expected(rows, arity)


def test_more_groups_than_a_run(spark):
    rows = [(i, f"group {i % 70}", str(i)) for i in range(300)]
    assert found(spark.createDataFrame(rows, "doc_id long, lang string, text string"), 8) == expected(rows, 8)


def test_corpus(spark, small_folder):
    docs = spark.read.parquet(os.path.join(small_folder, "documents.parquet")).select("doc_id", "lang", "text")
    assert found(docs, 8) == expected([tuple(r) for r in docs.collect()], 8)


def test_one_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    assert found(one, 8) == expected([(1, None, None)], 8)
    assert found(one.limit(0), 8) == []
