"""A factorisation machine that scores the quality of texts.

Features are hashed words by their share of the text, and statistics of structure and length by
the range they fall in. Every feature has a weight and a short vector; two features interact by
the product of their vectors. All interactions together cost linear time, as half the difference
between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from keyloom.llm.labelled import sample, scored, sigmoid
from keyloom.llm.words import SPACED, mix, pieces, text_bytes, word_spans

_WORDS = 1 << 14  # places for hashed words
_RANGES = 12  # ranges of each statistic
_RANK = 6
_STATISTICS = 13


class Sparse(NamedTuple):
    """Features of several texts in rows; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    places: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[65:91] = 1  # capitals
    kinds[48:58] = 2  # digits
    kinds[list(b"#*$%&|<>=_~^")] = 3
    kinds[list(b"!?")] = 4
    kinds[list(b".,;:")] = 5
    kinds[10] = 6
    kinds[128:] = 7
    return kinds


def _distinct(hashes: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each text has."""
    first = np.unique(mix(text.astype(np.uint64)) ^ hashes, return_index=True)[1]
    return np.bincount(text[first], minlength=count)


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of each text, and the hash and the text number of each word."""
    raw, offsets = text_bytes(texts)
    count, size = len(texts), np.maximum(np.diff(offsets), 1)
    hashes, starts, ends = word_spans(raw, offsets, SPACED)
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    text = np.repeat(np.arange(count), words)
    some = np.maximum(words, 1)
    kinds = _kinds()[raw]
    columns = [np.log1p(words), np.log1p(np.diff(offsets)), np.bincount(text, ends - starts, count) / some]
    for kind in range(1, 8):
        total = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int32)])
        columns.append(np.diff(total[offsets]) / size)
    columns.append(_distinct(hashes, text, count) / some)
    pairs = mix(hashes[:-1]) + hashes[1:]
    inside = text[:-1] == text[1:]
    columns.append(_distinct(pairs[inside], text[:-1][inside], count) / some)
    columns.append(np.bincount(text[:-1][inside & (hashes[:-1] == hashes[1:])], minlength=count) / some)
    return np.column_stack(columns), hashes, text


def features(texts: pa.Array, edges: np.ndarray) -> Sparse:
    """Hashed words by their share of the text, then one place for the range of each statistic."""
    found, hashes, text = statistics(texts)
    keys, counts = np.unique(text * _WORDS + (hashes >> np.uint64(40)).astype(np.int64) % _WORDS, return_counts=True)
    row, place = keys // _WORDS, keys % _WORDS
    value = np.sqrt(counts / np.bincount(text, minlength=len(texts))[row])
    ranges = np.stack([np.searchsorted(edges[:, k], found[:, k], "right") for k in range(found.shape[1])], axis=1)
    ranges += _WORDS + np.arange(found.shape[1]) * _RANGES
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), found.shape[1])])
    order = np.argsort(rows, kind="stable")
    values = np.concatenate([value, np.full(ranges.size, found.shape[1] ** -0.5)])
    return Sparse(np.concatenate([place, ranges.ravel()])[order], values[order], np.searchsorted(rows[order], np.arange(len(texts) + 1)))


def joined(parts: Sequence[Sparse]) -> Sparse:
    """The texts of several parts in one."""
    sizes = np.concatenate([np.diff(x.bounds) for x in parts])
    return Sparse(np.concatenate([x.places for x in parts]), np.concatenate([x.values for x in parts]), np.concatenate([[0], np.cumsum(sizes)]))


class Machine:
    """Weights and vectors of the features."""

    def __init__(self, size: int) -> None:
        self.bias = np.zeros(1)
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (size, _RANK))

    def sums(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each text and its sum of vectors."""
        scaled = self.vectors[x.places] * x.values[:, None]
        total = np.add.reduceat(scaled, x.bounds[:-1])
        squares = np.add.reduceat(scaled**2, x.bounds[:-1])
        linear = np.add.reduceat(self.weights[x.places] * x.values, x.bounds[:-1])
        return self.bias[0] + linear + 0.5 * (total**2 - squares).sum(axis=1), total

    def fit(self, x: Sparse, y: np.ndarray, weight: np.ndarray, epochs: int = 12, batch: int = 200, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Adam steps on the logistic loss."""
        draw = np.random.default_rng(11)
        state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (self.bias, self.weights, self.vectors)]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(y))
            for rows in np.array_split(order, max(1, len(y) // batch)):
                size = np.diff(x.bounds)[rows]
                bounds = np.concatenate([[0], np.cumsum(size)])
                at = np.repeat(x.bounds[rows] - bounds[:-1], size) + np.arange(bounds[-1])
                part = Sparse(x.places[at], x.values[at], bounds)
                margin, total = self.sums(part)
                slope = weight[rows] * (sigmoid(margin) - y[rows]) / weight[rows].sum()
                each = np.repeat(slope, size) * part.values
                inner = np.repeat(total, size, axis=0) - self.vectors[part.places] * part.values[:, None]
                slopes = [np.array([slope.sum()]), np.bincount(part.places, each, len(self.weights)) + decay * self.weights,
                          np.stack([np.bincount(part.places, each * inner[:, k], len(self.weights)) for k in range(_RANK)], axis=1) + decay * self.vectors]
                step += 1
                for (value, mean, square), g in zip(state, slopes, strict=True):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def score_quality(docs: DataFrame, labels: DataFrame, *, learn: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  per_class: int = 1500, max_chars: int = 50_000, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns and ``score`` for every row, from 0 to 1; higher is better.

    The machine learns from at most ``per_class`` documents of each label for which ``learn`` holds,
    none longer than ``max_chars``. Null and blank texts have no words and are scored by their
    statistics. Without any label all scores are 0.5.
    """
    known = sample(docs, labels, label=label, learn=learn, doc_id=doc_id, text=text, per_class=per_class, max_chars=max_chars).toArrow().combine_chunks()
    parts = [x.column("text") for x in pieces(iter(known.to_batches()), "text")]
    found = np.concatenate([np.zeros((0, _STATISTICS)), *(statistics(x)[0] for x in parts)])
    edges = np.quantile(found, np.linspace(0, 1, _RANGES + 1)[1:-1], axis=0) if len(found) else np.zeros((_RANGES - 1, found.shape[1]))
    machine = Machine(_WORDS + edges.shape[1] * _RANGES)
    if len(found):
        machine.fit(joined([features(x, edges) for x in parts]), np.asarray(known["label"], float), np.asarray(known["weight"]))
    else:
        machine.vectors[:] = 0
    sent = docs.sparkSession.sparkContext.broadcast((machine, edges))

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        machine, edges = sent.value
        return lambda texts: sigmoid(machine.sums(features(texts, edges))[0])

    return scored(docs, scorer, carry=carry, text=text)
