"""The language model against a plain one, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm.elias_fano import Ascending
from keyloom.llm.language_model import Block, _block_scores, _blocks, _opened, _questions, score_texts
from keyloom.llm.ngrams import pack, unpack


@pytest.mark.parametrize("size, top", [(0, 1), (1, 0), (1, 5), (10, 3), (1000, 1), (1000, 10**6), (5000, 2**45), (300, 299)])
def test_ascending_numbers_are_found_again(size, top):
    draw = np.random.default_rng(size)
    values = np.sort(draw.integers(0, top + 1, size))
    packed = Ascending.of(values)
    assert (packed.get(np.arange(size)) == values).all()
    asked = np.concatenate([values, values + 1, draw.integers(0, 2 * top + 3, 500), [top * 1000 + 7]])
    places, equal = packed.successor(asked)
    assert (places == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()
    assert all((x == values[i:][: size - 1]).all() for i, x in enumerate(packed.neighbours(np.arange(size - 1)))) if size else True


def _plain(rows, learn, prior):
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"] for i, text in rows}
    f = Counter(tuple(t[i : i + n]) for d, t in tokens.items() if learn(d) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(c for k, c in f.items() if len(k) == 1), sum(len(k) == 1 for k in f)
    out = {}
    for d, t in tokens.items():
        base = score = 0.0
        for i, w in enumerate(t):
            p = (f[w,] + 1) / (total + distinct + 1)
            base += math.log10(p)
            if i:
                p = (f[t[i - 1], w] + prior * p) / (f[t[i - 1],] + prior)
            if i > 1:
                p = (f[t[i - 2], t[i - 1], w] + prior * p) / (f[t[i - 2], t[i - 1]] + prior)
            score += math.log10(p)
        out[d] = (len(t), sum(f[w,] > 0 for w in t), total, base, score)
    return out


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_scores_equal_a_plain_model(spark, block_bytes):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["É", "The", "a\x00b", "x" * 300]
    rows = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(80)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "never seen before"), (207, "never learned"), (204, "The end\nof the line " * 500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    found = score_texts(docs, learn=F.col("doc_id") % 9 != 0, prior=2.0, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    want = _plain(rows, lambda d: d % 9 != 0, 2.0)
    found = found.collect()
    assert len(found) == len(want)
    for r in found:
        n, known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert abs(r.score - score) <= 0.05 * n  # one-byte values


def test_nothing_to_learn_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    found = score_texts(docs, learn=F.col("doc_id") > 5).collect()
    assert sorted(r.n_tokens for r in found) == [2, 3] and all(r.score == r.base_score == r.train_tokens == 0 for r in found)
    assert score_texts(docs.limit(0), learn=F.lit(True)).collect() == []


def test_a_task_holds_one_block_at_a_time():
    none, draw = pa.array([], pa.large_string()), np.random.default_rng(5)
    block = Block.of([pa.array([" ".join(f"w{i}" for i in draw.integers(0, 3000, 100_000))])], none)
    counts = block.counts()[0]
    content = pack(words=block.words, ids=block.ids, text=np.diff(block.text, prepend=0), learn=np.ones(1, np.int8))
    answer = pack(one=counts.one, two=np.ones(len(counts.two), np.int64), three=np.ones(len(counts.three), np.int64))

    def peak(blocks: int) -> int:
        tracemalloc.start()
        for _ in range(blocks):
            for _ in _questions(content, none, 1):
                pass
            found = _block_scores(content, [answer], 1, none, 1, 1e6, 2.0)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found.tokens.tolist() == [100_001]
        return most

    assert peak(3) < 1.1 * peak(1)


def test_scoring_a_block_takes_little_memory():
    none, draw = pa.array([], pa.large_string()), np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(30_000)])  # made up for the test
    texts = pa.array([" ".join(words[draw.integers(0, len(words), 50_000)]) for _ in range(45)])
    rows = pa.RecordBatch.from_arrays([pa.array(range(45)), texts, pa.array([True] * 45)], names=["carried", "text", "learn"])
    tokens = 0
    for block in _blocks(iter([rows]), none, score_texts.__kwdefaults__["block_bytes"]):
        size, content = len(block.column("docs")[0].values), block.column("content")[0].as_py()
        counts = _opened(content, none)[0].counts()[0]
        answer = pack(one=counts.one, two=np.ones(len(counts.two), np.int64), three=np.ones(len(counts.three), np.int64))
        del counts
        tracemalloc.start()
        tokens += int(_block_scores(content, [answer], size, none, 1, 1e6, 2.0).tokens.sum())
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 200e6
    assert tokens == 45 * 50_001


def test_packed_arrays_are_small_and_come_back():
    ids = np.random.default_rng(7).zipf(1.3, 100_000) % 60_000
    texts = pa.array(["é", "", "\n", "a\x00b"] * 10, pa.large_string())
    packed = pack(none=pa.array([], pa.large_string()), texts=texts[1:], ids=ids, empty=np.zeros(0, np.int64), large=np.array([0, 2**40]))
    found = unpack(packed)
    assert list(found) == ["none", "texts", "ids", "empty", "large"] and found["none"].to_pylist() == []
    assert found["texts"].equals(texts[1:]) and (found["ids"] == ids).all() and len(found["empty"]) == 0 and found["large"].tolist() == [0, 2**40]
    whole = pa.Codec("zstd").compress(ids.astype(np.uint16).tobytes())
    assert len(packed) < 0.95 * len(whole)
