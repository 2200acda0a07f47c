"""Proofs of the manifest against a plain tree, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from keyloom.llm.merkle import ascii_lower, digest, prove_rows


def _hash(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _plain_tree(nodes):
    """The root of a list of digests, and for each the digests beside its way up, as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i // 16 * 16
            way.append((nodes[start:i], nodes[i + 1 : start + 16]))
        nodes, at = [_hash(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], ways


def _plain_proofs(rows):
    """doc_id -> leaf, subroot, root, proof, folded root of the altered text."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: _plain_tree([_hash(map(_field, r)) for r in trees[name]]) for name in names}
    root, over = _plain_tree([built[name][0] for name in names])
    out = []
    for name, above in zip(names, over):
        for row, way in zip(trees[name], built[name][1]):
            way = way + above
            folded = _hash(map(_field, (row[0], row[1], None if row[2] is None else "".join(c.lower() if c.isascii() else c for c in row[2]))))
            for before, after in way:
                folded = _hash([*before, folded, *after])
            out.append((row[0], _hash(map(_field, row)), built[name][0], root, _hash(x for b, a in way for x in b + a), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 1, "a": 300, "é": 16, "b": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    texts = ["Some Text", "lower only", "", None, "ÄÖ É", "É a"]
    rows, doc = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((doc, source, texts[doc % 6]))
            doc = doc + 1
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string").repartition(3)
    leaf = lambda text: digest(F.col("doc_id"), F.col("source"), text)
    docs = docs.select("*", leaf(F.col("text")).alias("leaf"), leaf(ascii_lower(F.col("text"))).alias("shown"), F.lit("x").alias("root"), F.lit(1).alias("tree"))
    found = prove_rows(docs, str(tmp_path / "all"), group="source", order="doc_id", leaf="leaf", claimed="shown")
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(_plain_proofs(rows))


def test_rows_without_keys_and_repeated_rows(spark, tmp_path):
    rows = [(None, None, "a"), (None, None, "b"), (7, None, "c"), (7, None, "c")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", digest(F.col("doc_id"), F.col("text")))
    found = prove_rows(docs, str(tmp_path / "some"), group="source", order="doc_id", leaf="leaf").collect()
    assert len(found) == 36 and all(r.verified for r in found)


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert prove_rows(docs, str(tmp_path / "none"), group="source", order="doc_id", leaf="leaf").collect() == []
