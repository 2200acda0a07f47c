"""Packed pieces against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import training_sequences
from keyloom.llm.packing import pack, token_pieces
from keyloom.llm.reports import tokenizer_file


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark):
    texts = [None, "", " \n", "It's 3.5 cafés, NOW!! <|endoftext|>", "word " * 70, "a b " * 16 + "end"] + [f"Text {i} " * (i % 9) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pack(token_pieces(docs, tokenizer=tokenizer_file(), length=32), length=32, pieces_per_task=30).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, a // 32, a, len(ids[a : a + 32]), zlib.crc32(ids[a : a + 32])) for a in range(0, len(ids), 32)]
    assert sorted(tuple(r)[:5] for r in found) == want
    ends: dict[int, int] = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 32


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_training_sequences_hold_the_tokens(spark):
    texts = [None, "It's 3.5 cafés, NOW!!", "word " * 5000]
    found = training_sequences(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        ids = [x for row in sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece) for x in row.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
