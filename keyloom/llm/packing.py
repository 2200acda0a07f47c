"""Token sequences of fixed length, packed by bounded-space online best-fit.

Documents are cut into pieces of at most one sequence. Each piece goes to the open sequence with
the least room that still fits; a bit set keyed by free space finds it in one step. Only a fixed
number of sequences is open at a time, and the fullest closes first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.llm.words import Numbered, pieces, text_bytes, word_spans
from keyloom.session import work_root

#: Bytes as they are; ASCII white space separates.
_CHUNKS = np.arange(256, dtype=np.uint8)
_CHUNKS[[0x20, *range(0x09, 0x0E)]] = 0
#: ASCII letters and the ASCII signs that tokenizers always part from them; no sign of ``<|...|>`` or ``'s``.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KINDS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = 2
_CACHED_CHUNKS = 3_000_000
#: Pieces that one task packs. A task leaves at most a few sequences half full.
PIECES_PER_TASK = 20_000


class ChunkTokens:
    """Token ids of white-space-separated chunks, each encoded once and then looked up by hash.

    This holds for tokenizers that drop white space and never join what it separates, nor letters
    with punctuation. At ``_CACHED_CHUNKS`` entries the cache starts anew.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = all(self._whole([x])[0] == self._letters(x) for x in ("Ab", "wOrDs"))
        self.clear()

    def clear(self) -> None:
        self.known = Numbered()
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _whole(self, chunks: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _letters(self, chunk: str) -> list[int]:
        """Ids of ASCII letters from the model alone, for a tokenizer that only folds their case before."""
        return [x.id for x in self.tokenizer.model.tokenize(chunk.lower())]

    def _new(self, chunks: list[str]) -> list[list[int]]:
        if not self.folds:
            return self._whole(chunks)
        others = iter(self._whole([x for x in chunks if not (x.isascii() and x.isalpha())]))
        return [self._letters(x) if x.isascii() and x.isalpha() else next(others) for x in chunks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and where each text's ids start and end."""
        raw, offsets = text_bytes(texts)
        hashes, starts, ends = word_spans(raw, offsets, _CHUNKS, _KINDS)
        if len(self.known) > _CACHED_CHUNKS:
            self.clear()
        numbers, new = self.known(hashes)
        if len(new):
            ids = self._new([raw[starts[i] : ends[i]].tobytes().decode() for i in new])
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, np.fromiter((y for x in ids for y in x), np.uint32, counts.sum())])
        counts = self.counts[numbers]
        before = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(self.starts[numbers] - before, counts) + np.arange(counts.sum())]
        return ids, np.append(before, counts.sum())[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, *, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Encode each document, end it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``. A null or blank
    text is one piece that holds the end id alone. ``tokenizer`` is a file that all executors see.
    """
    kind = dict(docs.dtypes)[doc_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = ChunkTokens(tokenizer)
        end = np.array([end_id], np.uint32)
        for batch in pieces(batches, "text"):
            ids, bounds = tokens.encode(batch.column("text"))
            rows, found, kept = [], [], []
            for i, (a, z) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                own = np.concatenate([ids[a:z], end])
                for start in range(0, len(own), length):
                    part = own[start : start + length]
                    rows.append(i)
                    found.append((start // length, start, len(part), zlib.crc32(part.astype("<u4"))))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch.column("doc_id").take(pa.array(rows)), *map(pa.array, zip(*found, strict=True))]
            columns[1] = columns[1].cast(pa.int32())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


class OpenSequences:
    """At most ``most`` open sequences; bit f of ``rooms`` is set while one with f free places is open."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.rooms, self.open, self.made = 0, 0, 0
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open >= self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence = self.size, self.made
            self.made += 1
        if room > length:
            self.by_room[room - length].append(sequence)
            self.rooms |= 1 << (room - length)
            self.open += 1
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        self.open -= 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence


def pack(found: DataFrame, *, length: int = 4096, open_sequences: int = 4096, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length``; offsets leave no gap.

    Tasks pack equal shares of the pieces, each from the longest down: an order that wastes least
    and that a repeated task finds again.
    """
    work_root(found.sparkSession)
    found = found.checkpoint()
    tasks = max(1, -(-found.count() // pieces_per_task))
    order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    dealt = found.repartition(tasks).withColumn("task", F.spark_partition_id()).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(length, open_sequences)
        for batch in batches:
            if batch.num_rows:
                placed = np.array([sequences.place(x) for x in batch.column("length").to_pylist()], np.int64)
                numbers = (np.asarray(batch.column("task")).astype(np.int64) << 40) + placed[:, 0]
                kept = batch.drop_columns(["task"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(numbers), pa.array(placed[:, 1])], names=[*kept.schema.names, "sequence_id", "offset"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in found.dtypes)
    return dealt.mapInArrow(run, f"{fields}, sequence_id long, offset long")
