"""Mixing: targets against repeated sharing, taken words against targets."""

import os
import random

from ledgerlens.llm.mixing import mix_sources


def shared_out(sizes, most):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target | {s: most * sizes[s] for s in full}
        full |= over


def check(spark, docs, tolerance):
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        size[s], taken[s], target[s] = size.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 3 * r.size and (r.taken % r.size == 0 if r.size else r.taken == 0)
    wanted = shared_out(size, 3)
    for s in size:
        assert abs(target[s] - wanted[s]) < 1e-6 * max(1, wanted[s])
        largest = max([r.size for r in got if source[r.doc_id] == s])
        assert abs(taken[s] - target[s]) <= max(tolerance * target[s], 1.0 * largest)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_made_up_sources(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(int(rng.paretovariate(1) * 5) % 3000)),
             rng.choice(["big"] * 12 + ["a", "b", "ü", None]), 7) for i in range(3000)]
    rows += [(9001, None, "a", 7), (9002, "", "only empty", 7), (9003, "one", "tiny", 7)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), 0.02)


def test_corpus_sample(spark, data_dir):
    check(spark, spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), 0.05)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
