"""Phrases against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm.collocations import collocations
from keyloom.llm.ngrams import byte_kinds, count_shard, cut, pack_counts, ranges_of, spell, unite_packed


def _plain(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1 << 24, 1])
def test_phrases_equal_a_plain_count(spark, shard_bytes):
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "a\x00b", "é", "È", "new", "york", "city", "in a", "x" * 50]
    rows = [(" ".join(draw.choice(vocabulary) + draw.choice(["", "", "", ".", "\n", "\t", " ,"]) for _ in range(draw.randrange(90))), draw.choice(["en", "de", None])) for _ in range(400)]
    rows += [("", "en"), (None, "en"), (" \t\n", None), ("New York City " * 30, "en"), ("the the the the " * 20, "de"), ("one", "rare")]
    docs = spark.createDataFrame([(t, x, 1) for t, x in rows], "text string, lang string, size int").repartition(3)
    want = _plain(rows, 10, 25)
    assert len(want) > 40
    assert sorted(map(tuple, collocations(docs, most=25, shard_bytes=shard_bytes).collect())) == want


def test_scores_beyond_64_bits_are_exact(spark):
    assert spark.sql("select (4000000001BD * 4000000001BD * 1000000BD) div (4000000003BD * 4000000007BD) as x").first().x == 1_000_000 * 4000000001**2 // (4000000003 * 4000000007)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_cut_and_united_automata_keep_all_counts():
    draw, kinds = np.random.default_rng(1), byte_kinds([0x20])
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.5, 200) % 50) for _ in range(20)]
    parts, want = [], Counter()
    for half in (texts[:7], texts[7:]):
        found = spell(pa.array(half), kinds)
        coded = found.words.dictionary_encode()
        counts = count_shard(coded.dictionary, coded.indices.to_numpy().astype(np.int64), found.piece)[0]
        parts += [pack_counts(part) for _, _, part in cut(counts, ranges_of(counts, 5), 5)]
    for text in texts:
        words = text.split()
        want.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    got = Counter()
    c = unite_packed(parts)
    w = c.words.to_pylist()
    got.update({(w[i],): n for i, n in enumerate(c.one.tolist()) if n})
    got.update({(w[a], w[b]): n for a, b, n in zip(c.first, c.second, c.two.tolist())})
    got.update({(w[c.first[p]], w[c.second[p]], w[t]): n for p, t, n in zip(c.parent, c.third, c.three.tolist())})
    assert got == want
