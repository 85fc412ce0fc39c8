"""Shared steps of the text classifiers: training rows, features, scoring.

A classifier is a weight for each hashed feature plus an offset. Its weights
are fitted on a bounded sample of the labelled rows; every document is scored
inside Spark tasks, whole text by whole text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns texts into the sorted distinct feature numbers of each text.
Features = Callable[[pa.Array], Iterator[np.ndarray]]


def is_held_out(doc_id: str):
    """Rows kept for measuring: a fifth of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def distinct_buckets(groups: Iterable[np.ndarray], buckets: int) -> Iterator[np.ndarray]:
    """Sorted distinct numbers of each array, by marking them in a table of ``buckets`` flags."""
    marks = np.zeros(buckets, bool)
    for numbers in groups:
        if len(numbers) < buckets >> 6:
            yield np.unique(numbers)
            continue
        marks[numbers] = True
        found = np.flatnonzero(marks)
        marks[found] = False
        yield found


def training_rows(docs: DataFrame, labels: DataFrame, label: str, features: Features, most: int,
                  twins: Features | None = None) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Features, labels and twins' features of at most ``most`` labelled documents outside the held-out fifth.

    The rows with the smallest id hashes are taken, so reruns agree. Only
    feature numbers reach the driver, never texts. Null labels are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out("doc_id"))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text"))
    packed = lambda found: pa.array([f.astype(np.uint32).tobytes() for f in found], pa.binary())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = packed(features(batch["text"]))
            other = packed(twins(batch["text"])) if twins else pa.array([b""] * len(own), pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["label"], own, other], ["doc_id", "label", "own", "other"])

    table = rows.mapInArrow(extract, "doc_id long, label int, own binary, other binary").toArrow()
    order = pc.sort_indices(table, sort_keys=[("doc_id", "ascending")])  # a sorted table would be a second copy
    numbers = {k: [np.frombuffer(table[k][i].as_buffer(), np.uint32) for i in order.to_pylist()] for k in ("own", "other")}
    return numbers["own"], table["label"].take(order).to_numpy(), numbers["other"]


@dataclass(frozen=True)
class LinearModel:
    """Margin of a text: the sum of its features' weights over the root of the sum of their squares, plus an offset."""

    weights: np.ndarray
    squares: np.ndarray | None
    offset: float

    def margin(self, found: np.ndarray) -> float:
        total = float(self.weights[found].sum())
        if self.squares is not None and len(found):
            total /= math.sqrt(float(self.squares[found].sum())) or 1.0
        return total + self.offset

    def calibrated(self, rows: list[np.ndarray], labels: np.ndarray) -> LinearModel:
        """The model with margins whose logistic function is the probability of label 1."""
        scale, shift = calibrate(np.array([self.margin(r) for r in rows]), labels)
        return LinearModel((self.weights * scale).astype(np.float32), self.squares, self.offset * scale + shift)


def score_texts(docs: DataFrame, features: Features, model: LinearModel, threshold: float) -> DataFrame:
    """Every document with ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Null and empty texts have no features, so their score is that of the offset.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = shared.value.margin
        for batch in batches:
            margins = np.fromiter(map(margin, features(batch["text"])), np.float64, batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))],
                                  ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn margins into probabilities (Platt's method, by Newton steps)."""
    if not len(labels):
        return 1.0, 0.0
    positive, negative = (labels == 1).sum(), (labels != 1).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margins, np.ones_like(margins)])
    ab = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(ab @ x, -30, 30)))
        hessian = (x * np.maximum(p * (1 - p), 1e-6)) @ x.T + 1e-3 * np.eye(2)
        ab = ab + np.linalg.solve(hessian, x @ (target - p) - 1e-3 * ab)
    return float(ab[0]), float(ab[1])
