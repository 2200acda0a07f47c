"""Words of Arrow text columns as 64-bit hashes, computed over whole batches with NumPy.

A text is its UTF-8 bytes. A 256-entry table folds each byte to the byte that is hashed, or to
0 where the byte separates words; A-Z fold to a-z. Separators are ASCII, so no character is cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 18
_PIECE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _table(separators: list[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of several texts in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _scales(count: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < count:
        size = max(count, _BLOCK + 1)
        _POWERS.update(up=powers(_BASE, size), down=powers(pow(_BASE, -1, 1 << 64), size))
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]] if len(offsets) else raw[:0], offsets - offsets[:1]


def word_spans(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word; a word never runs on into the next text.

    ``kinds`` may give bytes a kind; a word then also ends between bytes of kinds 1 and 2.
    """
    hashes, starts, ends, at = [], [], [], 0
    cuts = offsets[1:-1]
    while at < len(raw):
        size = _BLOCK
        while True:
            folded = table[raw[at : at + size]]
            if at + size >= len(raw):
                break
            gaps = np.flatnonzero(folded == 0)
            if len(gaps):
                folded = folded[: gaps[-1] + 1]
                break
            size *= 2  # one word fills the block
        inside = folded != 0
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        edge = cuts[np.searchsorted(cuts, at) : np.searchsorted(cuts, at + len(folded))] - at
        if kinds is not None:
            kind = kinds[raw[at : at + len(folded)]]
            edge = np.concatenate([edge, np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1])
        before[edge] = False
        after[edge[edge > 0] - 1] = False
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = _scales(len(folded) + 1)
        total = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * up[: len(folded)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at += len(folded)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """The word hashes of each text."""
    raw, offsets = text_bytes(texts)
    hashes, starts, _ = word_spans(raw, offsets, table)
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_of(words: list[str]) -> np.ndarray:
    """Hashes of given lower-case words, as :func:`words_of` computes them."""
    raw, offsets = text_bytes(pa.array(words, pa.string()))
    return word_spans(raw, offsets, SPACED)[0]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, scale in enumerate(powers(_BASE, size + 1)[1:]):
        total += hashes[i : i + count] * scale
    return mix(total)


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds a few megabytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + _PIECE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def arrow_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of batches one by one, for rows that are large themselves."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def carried(docs: DataFrame, columns: Sequence[str], text: str, **more: Column) -> DataFrame:
    """``docs`` as ``carried, text`` and ``more``: the columns to hand through are one struct, whatever their names."""
    return docs.select(F.struct(*(F.col(f"`{x}`") for x in columns)).alias("carried"), F.col(text).alias("text"), *(v.alias(k) for k, v in more.items()))


def unpacked(found: DataFrame, *new: str) -> DataFrame:
    """The carried columns and the ``new`` ones, which replace carried ones of the same name."""
    names = [x for x in found.schema["carried"].dataType.names if x not in new]
    return found.select(*(F.col("carried")[x].alias(x) for x in names), *new)


class Numbered:
    """Numbers hashes in order of arrival, so that work on a word is done once per worker."""

    def __init__(self) -> None:
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each hash, and where the new ones first stand, in order of their numbers."""
        codes, found = pd.factorize(hashes)
        at = np.searchsorted(self.keys, found)
        new = self.keys[np.minimum(at, len(self) - 1)] != found if len(self) else np.ones(len(found), bool)
        numbers = np.empty(len(found), np.int64)
        numbers[~new] = self.numbers[at[~new]]
        numbers[new] = len(self) + np.arange(new.sum())
        first = np.empty(len(found), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        order = np.argsort(found[new])
        self.keys = np.insert(self.keys, at[new][order], found[new][order])
        self.numbers = np.insert(self.numbers, at[new][order], numbers[new][order])
        return numbers[codes], first[new]
