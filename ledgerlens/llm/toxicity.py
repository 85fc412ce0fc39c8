"""Toxicity by a logistic model that is held steady under swaps of identity terms.

Features are the distinct words of a text and their beginnings, so inflected
and compounded insults count too. For each labelled text that names a group
of people, a counterfactual twin names another group instead; the fit adds a
penalty on the squared difference of the two scores. A neutral mention of a
group therefore gains no weight from the company it kept in the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.labelled import LinearModel, distinct_buckets, score_texts, training_rows
from ledgerlens.llm.words import BYTE_VALUES, find_words, hash_words, mix, text_slices

BITS = 18
#: At most so many labelled documents are used for fitting.
TRAINING_ROWS = 10_000
#: Terms that name groups of people; each is swapped for the next one.
IDENTITY_TERMS = ("women", "men", "muslims", "christians", "jews", "hindus", "gay", "straight", "black", "white",
                  "asian", "latino", "immigrants", "refugees", "disabled", "elderly", "transgender", "atheists")
_PREFIXES = (4, 5)
#: Labelled documents whose features are widened at a time.
_PART = 512
#: Bytes that end a word's beginning: all but letters, digits and UTF-8 sequences.
_PLAIN = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_TRIM = np.arange(256, dtype=np.uint8)
_TRIM[65:91] += 32
_TRIM[~_PLAIN] = 32


def toxicity_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct buckets of the words of each text and of their first characters.

    Upper case and punctuation don't matter.
    """

    def groups() -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(texts):
            data = _TRIM[data]
            starts, first = find_words(data, offsets)
            found = [hash_words(data, starts)]
            begun, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
            for k in range(max(_PREFIXES)):
                byte = data[np.minimum(starts + k, len(data) - 1)]
                inside &= byte != 32
                begun = begun * np.uint64(0x9E3779B97F4A7C15) + BYTE_VALUES[byte] * inside
                if k + 1 in _PREFIXES:
                    found.append(mix(begun + np.uint64(k)))
            numbers = np.stack(found, axis=1) >> np.uint64(64 - BITS)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                yield numbers[a:b].ravel().astype(np.int64)

    return distinct_buckets(groups(), 1 << BITS)


def swapped_features(texts: pa.Array, terms: tuple[str, ...]) -> Iterator[np.ndarray]:
    """Features of each text with every identity term swapped for the next; empty if it has none."""
    following = dict(zip(terms, terms[1:] + terms[:1]))
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, terms)) + r")\b", re.IGNORECASE)
    swapped = [pattern.subn(lambda m: following[m[0].lower()], t or "") for t in texts.to_pylist()]
    return toxicity_features(pa.array([t if n else "" for t, n in swapped], pa.string()))


def telling_features(rows: list[np.ndarray], toxic: np.ndarray, least: float) -> np.ndarray:
    """Flags of the features whose share of toxic texts is at least ``least`` standard errors off the overall share."""
    seen, among = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for found, label in zip(rows, toxic):
        seen[found] += 1
        among[found] += label
    rate = toxic.mean() if len(toxic) else 0.0
    return np.abs(among - rate * seen) >= least * np.sqrt(rate * (1 - rate) * seen + 0.5)


def fit_toxicity(rows: list[np.ndarray], labels: np.ndarray, twins: list[np.ndarray], steady: float = 10.0,
                 ridge: float = 1e-4, least: float = 3.5, steps: int = 200) -> LinearModel:
    """Logistic model over the telling features, fitted by Adam steps.

    ``twins`` has the features of each text's counterfactual, or none;
    ``steady`` weighs the penalty on the mean squared difference of their
    scores. ``ridge`` is the penalty on squared weights.
    """
    toxic = (labels == 1).astype(float)
    kept = np.flatnonzero(telling_features(rows, toxic, least))
    weights = np.zeros(1 << BITS)
    if not len(kept):
        return LinearModel(weights, None, 0.0).calibrated(rows, labels)

    column = np.full(1 << BITS, len(kept))
    column[kept] = np.arange(len(kept))

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(kept) + 1), np.float32)
        for row, found in zip(out, texts):
            row[column[found]] = 1
        out[:, -1] = 1
        return out

    def added(weight: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The sum of rows by weight. A part at a time, as the product makes 64-bit copies of them."""
        return sum((weight[at:at + _PART] @ x[at:at + _PART] for at in range(0, len(x), _PART)), np.zeros(x.shape[1]))

    x = matrix(rows)
    named = [i for i, twin in enumerate(twins) if len(twin)]
    change = matrix([twins[i] for i in named])
    np.subtract(x[named], change, out=change)
    inner, speed, second = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ inner, -30, 30))) - toxic
        gradient = added(error, x) / len(rows) + 2 * ridge * inner
        if named:
            gradient += 2 * steady * ((change @ inner) @ change) / len(named)
        speed = 0.9 * speed + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        inner = (inner - 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    weights[kept] = inner[:-1]
    return LinearModel(weights, None, float(inner[-1])).calibrated(rows, labels)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                   training_rows_limit: int = TRAINING_ROWS,
                   identity_terms: tuple[str, ...] = IDENTITY_TERMS) -> DataFrame:
    """Toxicity of every document as (doc_id, held_out, score, predicted).

    ``docs`` has (doc_id, text), ``labels`` has (doc_id, toxic); other columns
    are ignored. A higher score means that label 1 is likelier. Rows are kept
    as they are, repeated ids included; null and empty texts get the score of
    a text without features. Without labels every score is 0.5.
    """
    rows, marks, twins = training_rows(docs, labels, "toxic", toxicity_features, training_rows_limit,
                                       lambda texts: swapped_features(texts, identity_terms))
    return score_texts(docs, toxicity_features, fit_toxicity(rows, marks, twins), threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` of a folder with a model learnt from its ``labels``."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
