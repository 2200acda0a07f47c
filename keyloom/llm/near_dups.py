"""Near-duplicate documents by b-bit MinHash.

Each text becomes a set of word shingles and 96 MinHash minima. Groups of four minima form the
bands that find candidates. Of each minimum only four low bits are kept; two packed signatures are
compared by counting equal groups of bits, corrected for the one in sixteen that agree by chance.
Pairs that pass are confirmed on their full sets.

A link at the limit of 0.8 shares no band with a probability of 3 in a million. Equal sets are one
node of the graph from the start, so exact copies make no pairs. A large bucket of near copies
does not make all pairs either: its members are compared with the bucket's most central member,
its hub. Members that are not similar to the hub can only be similar to others that differ from it
in much the same shingles; bit maps of those differences find such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.words import SPACED, pieces, window_hashes, words_of
from keyloom.operators.components import connected_components
from keyloom.session import work_root

HASHES = 96
BAND = 4
BITS = 4
_LONGS = HASHES * BITS // 64
_LOW_BITS = 0x1111111111111111
_SPREAD = 6.0  # standard deviations below which the estimate rules a pair out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = words_of(texts, SPACED)
    windows = window_hashes(words.hashes, size)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= size:
            yield np.unique(windows[start : end - size + 1])
        else:
            yield window_hashes(words.hashes[start:end], end - start) if end > start else windows[:0]


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``row, doc_id, n_shingles, node, bands, signature`` of ``docs(row, doc_id, text)``; node stands for the set."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales = _multipliers()
        shifts = (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))[None, None, :]
        for batch in pieces(batches, "text"):
            count = batch.num_rows
            sizes, nodes = np.zeros(count, np.int64), np.zeros(count, np.uint64)
            minima = np.zeros((count, HASHES), np.uint32)
            for i, found in enumerate(shingle_sets(batch.column("text"), shingle)):
                if len(found):
                    sizes[i] = len(found)
                    nodes[i] = window_hashes(np.array([found.sum(), np.bitwise_xor.reduce(found), len(found)], np.uint64), 3)[0]
                    for part in range(0, len(found), 1 << 14):
                        short = (found[part : part + (1 << 14)] >> np.uint64(32)).astype(np.uint32)
                        low = (scales * short).min(axis=1)
                        minima[i] = np.minimum(minima[i], low) if part else low
            low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(count, _LONGS, -1)
            packed = np.bitwise_or.reduce(low << shifts, axis=2)
            groups = minima.reshape(count, -1, BAND).astype(np.uint64)
            number = np.arange(HASHES // BAND, dtype=np.uint64)[None, :]
            keys = window_hashes(np.concatenate([groups.reshape(-1, BAND), np.tile(number, (count, 1)).reshape(-1, 1)], axis=1).ravel(), BAND + 1)[:: BAND + 1]
            lists = lambda x, n: pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * n), pa.array(x.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes), pa.array(nodes.view(np.int64)), lists(keys, HASHES // BAND), lists(packed.ravel(), _LONGS)],
                names=["row", "doc_id", "n_shingles", "node", "bands", "signature"])

    return docs.mapInArrow(run, f"row long, doc_id {kind}, n_shingles long, node long, bands array<long>, signature array<long>")


def similarity(x: str, y: str) -> Column:
    """Estimated Jaccard similarity of two packed signatures, corrected for groups that agree by chance."""
    def differing(i: int) -> Column:
        other = F.col(x)[i].bitwiseXOR(F.col(y)[i])
        folded = reduce(Column.bitwiseOR, (F.shiftrightunsigned(other, k) for k in range(1, BITS)), other)
        return F.bit_count(folded.bitwiseAND(F.lit(_LOW_BITS)))

    unequal = reduce(Column.__add__, (differing(i) for i in range(_LONGS)))
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _likely(limit: float) -> Column:
    """Pairs that the estimate and the set sizes do not rule out."""
    chance = 2.0**-BITS
    agree = limit + (1 - limit) * chance
    margin = _SPREAD * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)
    sizes = F.least("n_x", "n_y") >= F.greatest("n_x", "n_y") * limit - 1e-6
    return sizes & (similarity("sig_x", "sig_y") >= limit - margin)


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``row, doc_id, n_shingles, component_id, kept`` for every input row. ``component_id`` is
    the smallest id reachable over links, ``kept`` marks that document. ``row`` is
    :func:`row_key` of the row. Null and blank texts have no shingles and link with nothing. Rows
    that repeat an id are separate rows with that id. A null id never names a group: a document
    without id that is linked with nothing has a null ``component_id`` and is kept.
    """
    work_root(docs.sparkSession)
    rows = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = fingerprints(rows, shingle).checkpoint()
    filled = marks.where("n_shingles > 0")

    keyed = filled.select(F.explode("bands").alias("band"), "node")
    shared = keyed.groupBy("band").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count("*").alias("size")).where("lo != hi").select("band", "size")
    members = keyed.join(shared, "band").distinct().checkpoint()
    signed = members.groupBy("node").agg(F.sum("size").alias("weight"))
    about = filled.groupBy("node").agg(F.min("row").alias("row")).join(signed, "node")
    about = about.join(filled.select("row", F.col("signature").alias("sig"), F.col("n_shingles").alias("n")), "row").dropDuplicates(["node"]).checkpoint()

    central = members.join(about.select("node", "weight"), "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("top")).select("band", F.col("top.node").alias("hub"))
    spokes = members.join(central, "band").where("node != hub").select(F.col("node").alias("x"), F.col("hub").alias("y")).distinct()
    spokes = spokes.join(spokes.groupBy("y").agg((F.count("*") > 1).alias("star")), "y")
    stars = _compared(_estimated(spokes, about, percent, F.col("star")), about, rows, shingle, percent).checkpoint()
    links = stars.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    found = connected_components(links)

    rest = _estimated(_past_the_hub(stars, found, percent), about, percent)
    more = _compared(rest.withColumn("star", F.lit(False)), about, rows, shingle, percent)
    links = links.union(more.where("linked").select("x", "y").toDF("a", "b"))
    found = connected_components(links)

    ids = filled.groupBy("node").agg(F.min("doc_id").alias("first")).join(found, "node")
    ids = ids.join(ids.groupBy("label").agg(F.min("first").alias("component_id")), "label").select("node", "component_id")
    alone = filled.groupBy("node").agg(F.min("doc_id").alias("own"))
    ids = alone.join(ids, "node", "left").select("node", F.coalesce("component_id", "own").alias("component_id"), F.lit(True).alias("linked"))
    joined = marks.join(ids, (marks.node == ids.node) & (marks.n_shingles > 0), "left")
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return joined.select("row", "doc_id", "n_shingles", component).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def row_key(doc_id: str, text: str) -> Column:
    """A hash of a document's id and text: fully repeated rows share it, others do not."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def _estimated(pairs: DataFrame, about: DataFrame, percent: int, keep: Column | None = None) -> DataFrame:
    """The pairs that the signatures do not rule out, and those to ``keep`` anyway."""
    side = lambda k: about.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("sig").alias(f"sig_{k}"))
    likely = _likely(percent / 100)
    return pairs.join(side("x"), "x").join(side("y"), "y").where(likely if keep is None else keep | likely).select(*pairs.columns)


def _past_the_hub(stars: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one star that may be similar though one of them is not similar to the hub.

    With D(x) for the shingles in which x and the hub differ, x and y are similar exactly if D(x)
    and D(y) share enough. Bit maps of the two sets give an upper bound of what they share.
    """
    share = percent / (100 + percent)
    label = found.select(F.col("node").alias("x"), "label")
    known = stars.where("star").join(label, "x", "left").withColumn("label", F.coalesce("label", "x"))
    slack = F.col("differing") - F.aggregate("map", F.lit(0), lambda total, word: total + F.bit_count(word))
    side = lambda k: known.select(F.col("y").alias("hub"), F.col("x").alias(k), F.col("label").alias(f"label_{k}"), F.col("linked").alias(f"linked_{k}"), F.col("n").alias(f"n_{k}"), F.col("common").alias(f"common_{k}"), F.col("map").alias(f"map_{k}"), slack.alias(f"slack_{k}"), F.col("hub_n").alias(f"hub_{k}"))
    needed = (F.col("n_x") + F.col("n_y")) * share + F.col("hub_x") - F.col("common_x") - F.col("common_y")
    both = F.aggregate(F.zip_with("map_x", "map_y", lambda p, q: F.bit_count(p.bitwiseAND(q))), F.lit(0), lambda total, bits: total + bits)
    apart = (F.col("label_x") != F.col("label_y")) & (F.col("linked_y") | (F.col("x") < F.col("y")))
    sizes = F.least("n_x", "n_y") * 100 >= F.greatest("n_x", "n_y") * percent
    return side("x").where("!linked_x").join(side("y"), "hub").where(apart & sizes & (both + F.least("slack_x", "slack_y") >= needed - 1e-6)).select("x", "y").distinct()


def _compared(pairs: DataFrame, about: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Compare the full sets of ``pairs(x, y, star)``: ``x, y, star, linked, n, hub_n, common, differing, map``.

    ``n`` and ``hub_n`` are the sizes of x and y, ``common`` is what they share and ``differing`` what
    only one of them has; for a star, ``map`` marks the latter in a bit map that fits the size of y.
    """
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("x").alias("node")).union(pairs.select(F.col("y").alias("node"))).distinct()
    texts = rows.select("row", "text").join(about.select("node", "row").join(wanted, "node"), "row").dropDuplicates(["row"]).select("node", "text")
    both = pairs.join(texts.select(F.col("node").alias("x"), F.col("text").alias("text_x")), "x")
    both = both.join(texts.select(F.col("node").alias("y"), F.col("text").alias("text_y")), "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None
        kinds = [pa.bool_(), *[pa.int64()] * 4, pa.list_(pa.int64())]
        for batch in pieces(batches, "text_x"):
            found = []
            ys, stars = batch.column("y").to_pylist(), batch.column("star").to_pylist()
            for i, own in enumerate(shingle_sets(batch.column("text_x"), shingle)):
                if ys[i] != last:
                    last, hub = ys[i], next(shingle_sets(batch.column("text_y").slice(i, 1), shingle))
                at = np.searchsorted(hub, own)
                at[at == len(hub)] = 0
                shared = hub[at] == own
                count = int(shared.sum())
                differing = len(own) + len(hub) - 2 * count
                bits = []
                if stars[i]:
                    missing = np.ones(len(hub), bool)
                    missing[at[shared]] = False
                    marked = np.zeros(64 << max(len(hub) // 16, 1).bit_length(), np.uint8)
                    marked[np.concatenate([own[~shared], hub[missing]]) & np.uint64(len(marked) - 1)] = 1
                    bits = np.packbits(marked).view(np.int64)
                linked = 100 * count >= percent * (len(own) + len(hub) - count)
                found.append((linked, len(own), len(hub), count, differing, bits))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y"), batch.column("star"), *columns],
                                             names=["x", "y", "star", "linked", "n", "hub_n", "common", "differing", "map"])

    return both.mapInArrow(run, "x long, y long, star boolean, linked boolean, n long, hub_n long, common long, differing long, map array<long>")
