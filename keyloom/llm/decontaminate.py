"""Benchmark passages in training documents, found by hashed windows of words.

Every run of 13 words of a benchmark item is a window; a shorter item is one window. Document words
inside any occurrence of a window are hit. Windows are found by one 64-bit hash and verified by a
second, independent one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.llm.words import ALPHANUMERIC, carried, mix, pieces, text_bytes, unpacked, window_hashes, word_spans, words_of
from keyloom.session import work_root

#: More windows than this are joined instead of sent to every executor (24 bytes each).
MAX_SENT_WINDOWS = 2_000_000


def find_benchmark_text(docs: DataFrame, items: DataFrame, *, carry: Sequence[str] = ("doc_id",), text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = 13, max_sent: int = MAX_SENT_WINDOWS) -> DataFrame:
    """Return the ``carry`` columns and ``n_words, n_hit, spans, items`` for every row of ``docs``.

    ``spans`` holds the hit runs of words as ``(start, end)``, ``items`` the sorted distinct ids of
    the items with occurring windows. Null and wordless texts have no words and no hits. Items
    without words match nothing; an item without id marks words but is not listed.
    """
    work_root(docs.sparkSession)
    kind = dict(items.dtypes)[item_id]
    known = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    known = known.mapInArrow(_windows_of(window), f"size int, hash long, proof long, item_id {kind}").distinct().checkpoint()
    rows = carried(docs, carry, text)
    sizes = [row.size for row in known.select("size").distinct().collect()]
    found = _scanned(rows, known, kind) if known.count() <= max_sent else _joined(rows, known, sizes, kind)
    found = found.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]))
    return unpacked(found, "n_words", "n_hit", "spans", "items")


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def without_spans(found: DataFrame, *, text: str = "text") -> DataFrame:
    """``found``, with its ``text`` carried along, less the hit words; what stands between words stays."""
    rows = carried(found, [x for x in found.columns if x != text], text, spans=F.col("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = []
            raw, offsets = text_bytes(batch.column("text"))
            _, starts, ends = word_spans(raw, offsets, ALPHANUMERIC)
            bounds = np.searchsorted(starts, offsets)
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                kept, at = [], int(offsets[i])
                for span in spans:
                    kept.append(raw[at : starts[bounds[i] + span["start"]]].tobytes())
                    at = int(ends[bounds[i] + span["end"] - 1])
                kept.append(raw[at : offsets[i + 1]].tobytes())
                texts.append(b"".join(kept).decode() if batch.column("text")[i].is_valid else None)
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(texts, pa.string())], names=["carried", "text"])

    return unpacked(rows.mapInArrow(run, rows.select("carried", "text").schema), "text").withColumnRenamed("text", text).select(*found.columns)


def _proofs(hashes: np.ndarray, size: int) -> np.ndarray:
    return window_hashes(mix(hashes + np.uint64(0x5851F42D4C957F2D)), size)


def _windows_of(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                if end > start:
                    own, size = words.hashes[start:end], int(min(window, end - start))
                    hashes = window_hashes(own, size)
                    ids = pa.array([batch.column("item_id")[i].as_py()] * len(hashes), batch.column("item_id").type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), size, np.int32)), pa.array(hashes.view(np.int64)), pa.array(_proofs(own, size).view(np.int64)), ids],
                        names=["size", "hash", "proof", "item_id"])

    return run


class _Window:
    """The windows of one size: sorted hashes, proofs and item numbers behind a bit map."""

    def __init__(self, size: int, hashes: np.ndarray, proofs: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.size, self.hashes, self.proofs, self.items = size, hashes[order], proofs[order], items[order]
        bits = max(16, (16 * len(hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.map = np.zeros(1 << bits, bool)
        self.map[hashes >> self.shift] = True

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item number of every occurrence."""
        found = window_hashes(words, self.size)
        at = np.flatnonzero(self.map[found >> self.shift])
        low, high = np.searchsorted(self.hashes, found[at]), np.searchsorted(self.hashes, found[at], "right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return at, at
        starts = np.repeat(at, count)
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        proofs = _proofs(words[(at[:, None] + np.arange(self.size)).ravel()], self.size)[:: self.size]
        true = np.repeat(proofs, count) == self.proofs[which]
        return starts[true], self.items[which[true]]


def _scanned(rows: DataFrame, known: DataFrame, kind: str) -> DataFrame:
    """Hold every document against the whole set of windows, which is small enough to send."""
    table = known.toArrow()
    listed = pa.chunked_array(table["item_id"].chunks, table["item_id"].type).combine_chunks().dictionary_encode("encode")
    names, numbers = listed.dictionary, np.asarray(listed.indices)
    column = lambda name: np.asarray(table[name]).astype(np.int64).view(np.uint64)
    sizes = np.asarray(table["size"])
    parts = [_Window(int(s), column("hash")[sizes == s], column("proof")[sizes == s], numbers[sizes == s]) for s in np.unique(sizes)]
    sent = rows.sparkSession.sparkContext.broadcast((parts, names.to_pylist()))
    item_type = table["item_id"].type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names = sent.value
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            items: dict[int, set] = {}
            for part in parts:
                starts, which = part.places(words.hashes)
                docs = np.searchsorted(words.bounds, starts, "right") - 1
                inside = starts + part.size <= words.bounds[docs + 1]
                starts, which, docs = starts[inside], which[inside], docs[inside]
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + part.size, -1)
                for doc, item in set(zip(docs.tolist(), which.tolist(), strict=True)):
                    items.setdefault(doc, set()).add(names[item])
            hit = np.concatenate([[0], np.cumsum(edge)[:-1] > 0, [0]]).astype(np.int8)
            spans: dict[int, list] = {}
            for doc in items:
                start, end = words.bounds[doc], words.bounds[doc + 1]
                own = np.diff(np.concatenate([[0], hit[start + 1 : end + 1], [0]]))
                spans[doc] = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist(), strict=True)]
            every = range(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(np.diff(words.bounds)),
                 pa.array([spans.get(i, []) for i in every], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(items.get(i, set()) - {None}) for i in every], pa.list_(item_type))],
                names=["carried", "n_words", "spans", "items"])

    new = StructType.fromDDL(f"n_words long, spans array<struct<start: long, end: long>>, items array<{kind}>")
    return rows.mapInArrow(run, StructType([*rows.select("carried").schema, *new]))


def _joined(rows: DataFrame, known: DataFrame, sizes: list[int], kind: str) -> DataFrame:
    """The same for a benchmark of any size: join the windows of the documents with those of the items."""
    rows = rows.withColumn("row", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            row = np.asarray(batch.column("row"))
            number = np.arange(len(words.hashes))
            doc = np.searchsorted(words.bounds, number, "right") - 1
            for size in [0, *sizes]:  # size 0 counts the words
                if not size:
                    yield _rows(row, np.zeros(len(row), np.int64), np.diff(words.bounds), np.zeros(len(row), np.int64), 0)
                    continue
                at = number[: max(len(number) - size + 1, 0)]
                at = at[at + size <= words.bounds[doc[at] + 1]]
                yield _rows(row[doc[at]], window_hashes(words.hashes, size)[at].view(np.int64), at - words.bounds[doc[at]], _proofs(words.hashes, size)[at].view(np.int64), size)

    windows = rows.select("row", "text").dropDuplicates(["row"]).mapInArrow(run, "row long, hash long, start long, proof long, size int")
    hits = windows.join(known, ["size", "hash", "proof"]).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    counts = windows.where("size = 0").select(F.col("row"), F.col("start").alias("n_words"))
    merged = F.aggregate("spans", F.array().cast("array<struct<start long, end long>>"), lambda done, span: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"))))))
    found = rows.join(counts, "row", "left").join(hits.withColumn("spans", merged), "row", "left")
    return found.select("carried", "n_words", F.coalesce("spans", F.array().cast("array<struct<start long, end long>>")).alias("spans"), F.coalesce("items", F.array().cast(f"array<{kind}>")).alias("items"))


def _rows(row: np.ndarray, hashes: np.ndarray, start: np.ndarray, proof: np.ndarray, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(hashes), pa.array(start.astype(np.int64)), pa.array(proof), pa.array(np.full(len(row), size, np.int32))],
                                      names=["row", "hash", "start", "proof", "size"])
