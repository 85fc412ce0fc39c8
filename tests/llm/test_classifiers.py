"""Held-out accuracy of the classifiers, and the effect of identity-term twins."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.toxicity import IDENTITY_TERMS, fit_toxicity, score_toxicity, swapped_features, toxicity_features


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", 0.97), (score_toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_dir, score, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    got = score(docs, labels)
    rows = got.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert np.mean([r[0] == r[1] for r in rows]) >= least
    assert got.count() == docs.count()


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_odd_rows(spark, score, label):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (2, "x", 0.0), (None, "a" * 100_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], f"doc_id long, {label} int")
    assert all(0 <= r.score <= 1 for r in score(docs, labels).collect())
    assert score(docs, labels.limit(0)).count() == 4
    assert score(docs.limit(0), labels).collect() == []


def test_twins_keep_neutral_mentions_clean():
    """Made-up comments in which one group is mostly mentioned with insults."""
    rng = random.Random(1)
    filler = lambda: " ".join("".join(rng.choices("bcdfg", k=4)) for _ in range(8))
    texts, labels = [], []
    for _ in range(600):
        toxic, group = rng.random() < 0.5, rng.choice(["women", "elderly"])
        named = rng.random() < (0.9 if toxic == (group == "women") else 0.1)
        insult = "vile" if toxic and rng.random() < 0.8 else ""
        texts.append(f"{filler()} {group if named else ''} {insult} {filler()}")
        labels.append(int(toxic))
    rows = list(toxicity_features(pa.array(texts)))
    twins = list(swapped_features(pa.array(texts), IDENTITY_TERMS))
    neutral = [list(toxicity_features(pa.array([f"the {g} here"])))[0] for g in ("women", "men")]
    gap = {}
    for name, other in (("plain", [np.zeros(0, int)] * len(rows)), ("steady", twins)):
        model = fit_toxicity(rows, np.array(labels), other)
        gap[name] = abs(model.margin(neutral[0]) - model.margin(neutral[1]))
    assert gap["steady"] < 0.2 * gap["plain"]


def test_fitting_makes_no_wide_copy_of_the_features():
    rng = np.random.default_rng(0)
    toxic = np.arange(4_000) % 2
    rows = [np.flatnonzero(rng.random(600) < 0.1 + 0.2 * t) for t in toxic]
    tracemalloc.start()
    fit_toxicity(rows, toxic, [np.zeros(0, int)] * len(rows), steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * 4 * 600 * len(rows) + (4 << 20)
