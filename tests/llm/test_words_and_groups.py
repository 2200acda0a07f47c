"""Word hashes, near-duplicate groups and components against plain-Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from keyloom.operators.components import connected_components
from keyloom.llm.near_dups import near_duplicates
from keyloom.llm.words import ALPHANUMERIC, SPACED, words_of

# Invented texts, with odd spaces, long words and characters of several bytes.
ODD = ["Ab c", "", None, "d", "ÉA b\nab", " \t\n", "x" * 600_000 + " ab", "a\x0bb\x0cc\rd  e", "naïve café—bar 3.5"]


@pytest.mark.parametrize(("table", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_equal_exactly_where_their_hashes_do(table, pattern):
    found = words_of(pa.array(ODD), table)
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), x or "") for x in ODD]
    words = [re.findall(pattern, x) for x in lower]
    assert np.diff(found.bounds).tolist() == [len(x) for x in words]
    flat = [y for x in words for y in x]
    assert len(set(found.hashes.tolist())) == len(set(flat))
    assert len(set(zip(flat, found.hashes.tolist(), strict=True))) == len(set(flat))


def _groups(links, nodes):
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (50, 49)]
    nodes = {x for link in links if link[0] != link[1] for x in link}
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.label for r in found.collect()} == _groups(links, nodes)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for family in range(6):  # an original and copies with more and more changed words
        base = [draw.choice(vocabulary) for _ in range(60 + 40 * family)]
        for copy in range(30):
            own = list(base)
            for _ in range(draw.randint(0, 9)):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), texts[5] + " \n", "", None, "  ", "one two", "One  two", "one", "one two three four five"]
    rows = [(i, x, "extra") for i, x in enumerate(texts)] + [(3, texts[3], "extra"), (None, texts[0], "x"), (None, "alone without id", "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string"), shingle=4).collect()
    sets = {i: _shingles(x, 4) for i, x in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(links, sets)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)
    assert sorted(str((r.component_id, r.kept)) for r in found if r.doc_id is None) == ["(0, False)", "(None, True)"]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
