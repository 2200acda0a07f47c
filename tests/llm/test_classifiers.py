"""The quality and toxicity models: held-out accuracy, a plain form of the factorisation machine, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import labelled
from keyloom.llm.quality_model import Machine, Sparse, score_quality
from keyloom.llm.toxicity import score_toxicity
from keyloom.sources.tables import read_table
from table_checks import data_root


def _auc(scores, marks):
    ranks = {s: np.mean(np.flatnonzero(np.sort(scores) == s)) + 1 for s in set(scores)}
    up = sum(ranks[s] for s, m in zip(scores, marks) if m)
    n = sum(marks)
    return (up - n * (n + 1) / 2) / (n * (len(marks) - n))


def test_machine_equals_a_sum_over_all_pairs():
    draw = np.random.default_rng(2)
    machine = Machine(50)
    machine.weights, machine.bias = draw.normal(size=50), draw.normal(size=1)
    rows = [draw.choice(50, size, replace=False) for size in (1, 2, 9)]
    values = [draw.normal(size=len(r)) for r in rows]
    margins, _ = machine.sums(Sparse(np.concatenate(rows), np.concatenate(values), np.cumsum([0, *map(len, rows)])))
    for row, value, margin in zip(rows, values, margins):
        want = machine.bias[0] + machine.weights[row] @ value
        for i in range(len(row)):
            for j in range(i + 1, len(row)):
                want += machine.vectors[row[i]] @ machine.vectors[row[j]] * value[i] * value[j]
        assert margin == pytest.approx(want)


@pytest.mark.parametrize(("score", "label", "least"), [(score_quality, "quality", 0.8), (score_toxicity, "toxic", 0.8)])
def test_held_out_documents_are_told_apart(spark, score, label, least):
    # The small tables have too few toxic documents to learn from.
    docs, labels = (read_table(spark, os.path.join(data_root(), "sf0.1"), name) for name in ("documents", "labels"))
    held_out = labelled.fold("doc_id", 4) == 2
    found = score(docs, labels, learn=~held_out).join(labels, "doc_id").where(held_out).select("score", label).collect()
    assert len(found) > 500 and _auc([r.score for r in found], [r[label] for r in found]) > least


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_odd_rows_have_scores(spark, score):
    # Words and labels are made up for the test.
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["good", "fine", "text"] if i % 2 else ["vile", "nasty", "text"], k=30)), "x") for i in range(60)]
    rows += [(100, None, None), (101, "", "x"), (102, " \n", "x"), (103, "word " * 200_000, "x"), (None, "text", "x"), (1, "text", "x"), (1, "text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    found = score(docs, labels, learn=F.lit(True)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), labels, learn=F.lit(True)).collect() == []
    assert len({r.score for r in score(docs, labels.limit(0), learn=F.lit(True)).collect()}) == 1
