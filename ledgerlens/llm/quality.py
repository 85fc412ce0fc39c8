"""Text quality by a support vector machine on naive-Bayes-scaled n-grams.

Features are indicators of n-grams: character shapes (four classes in a row,
with letters and digits generalised), words, and runs of one repeated word.
Each indicator is scaled by the log ratio of its smoothed frequencies in the
two classes; a linear hinge-loss model on the scaled indicators is fitted by
dual coordinate descent and its margins are calibrated to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.labelled import LinearModel, distinct_buckets, score_texts, training_rows
from ledgerlens.llm.words import find_words, hash_words, text_slices

BITS = 17
#: At most so many labelled documents are used for fitting.
TRAINING_ROWS = 8_000

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97


def quality_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram buckets of each text."""
    half = np.uint32(1 << (BITS - 1))

    def groups() -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(texts):
            shape = _SHAPE[data]
            code = shape.copy()
            for _ in range(3):
                code[1:] = code[:-1] * np.uint32(0x01000193) + shape[1:]
            grams = (code * np.uint32(0x9E3779B1)) >> np.uint32(33 - BITS)
            starts, first = find_words(data, offsets)
            words = hash_words(data, starts)
            same = np.zeros(len(words), np.uint32)
            same[1:] = words[1:] == words[:-1]
            for _ in range(2):
                same[1:] += same[:-1] * (same[1:] > 0)
            word = (words >> np.uint64(65 - BITS)).astype(np.uint32) + half
            word = np.where(same > 0, same + half, word)
            ends = offsets.tolist()
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                yield np.concatenate([grams[ends[i] + 3:ends[i + 1]], word[a:b]])

    return distinct_buckets(groups(), 1 << BITS)


def fit_quality(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1,
                epochs: int = 12) -> LinearModel:
    """The calibrated linear model. One class alone gives a constant score."""
    y = np.where(labels == 1, 1.0, -1.0)
    counts = {s: np.ones(1 << BITS) for s in (1.0, -1.0)}
    for found, side in zip(rows, y):
        counts[side][found] += 1
    ratio = np.log(counts[1.0] / (np.sum(y > 0) + 2)) - np.log(counts[-1.0] / (np.sum(y < 0) + 2))
    ratio[counts[1.0] + counts[-1.0] < 4] = 0
    weights, bias = np.zeros(1 << BITS), 0.0
    if np.any(y > 0) and np.any(y < 0):
        dual, order = np.zeros(len(rows)), np.random.default_rng(0)
        values = [ratio[r] for r in rows]
        norms = [float(np.sqrt(v @ v)) or 1.0 for v in values]
        values = [v / n for v, n in zip(values, norms)]
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                gradient = y[i] * (values[i] @ weights[rows[i]] + bias) - 1
                new = min(max(dual[i] - gradient / 2, 0), cost * len(rows))
                step = (new - dual[i]) * y[i]
                if step:
                    weights[rows[i]] += step * values[i]
                    bias += step
                    dual[i] = new
    return LinearModel(weights * ratio, ratio * ratio, bias).calibrated(rows, labels)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  training_rows_limit: int = TRAINING_ROWS) -> DataFrame:
    """Quality of every document as (doc_id, held_out, score, predicted).

    ``docs`` has (doc_id, text), ``labels`` has (doc_id, quality); other
    columns are ignored. A higher score means that label 1 is likelier. Rows
    are kept as they are, repeated ids included; null and empty texts get the
    score of a text without features. Without labels every score is 0.5.
    """
    rows, marks, _ = training_rows(docs, labels, "quality", quality_features, training_rows_limit)
    return score_texts(docs, quality_features, fit_quality(rows, marks), threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` of a folder with a model learnt from its ``labels``."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
