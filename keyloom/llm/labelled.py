"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.words import carried, pieces, unpacked


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, *, label: str, learn: Column, doc_id: str, text: str, per_class: int, max_chars: int) -> DataFrame:
    """At most ``per_class`` documents of each label, 0 and 1, as ``text, label, weight``.

    Only labels for which ``learn`` holds are used, in the order of a hash of the id, so the sample
    is the same on every run. ``weight`` restores the share of each label. Texts that are null or
    longer than ``max_chars`` are left out. Contradicting labels of one id count as 1.
    """
    usable = labels.where(learn & F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(F.col(label).cast("int")).alias("label")).where("_id is not null")
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    chosen = None
    for value in sorted(counts):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        part = part.withColumn("weight", F.lit(max(1.0, counts[value] / per_class)))
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        chosen = usable.withColumn("weight", F.lit(1.0)).limit(0)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "_id").select("text", "label", "weight")


def scored(docs: DataFrame, scorer: Callable[[], Callable[[pa.Array], np.ndarray]], *, carry: Sequence[str], text: str) -> DataFrame:
    """The ``carry`` columns of every row and the ``score`` of its text; each task makes one scorer."""
    rows = carried(docs, carry, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(score(batch.column("text")), pa.float64())], names=["carried", "score"])

    return unpacked(rows.mapInArrow(run, rows.select("carried").schema.add("score", "double")), "score")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) / weight.sum() + ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
