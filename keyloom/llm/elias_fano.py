"""Ascending whole numbers in little more room than their entropy, searched without unpacking.

The low bits of each number are stored as they are; the high bits are ones in a bit vector, a zero
ending each value of the high part. All work is done for many numbers at once with NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


_STEP = 1 << 16
#: Where the ones of each byte stand, in order.
_PLACES = np.argsort(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0, axis=1, kind="stable")


def _words(*packed: np.ndarray) -> np.ndarray:
    """Packed bytes as 64-bit words, with a spare word at the end."""
    packed = np.concatenate(packed)
    out = np.zeros((len(packed) + 7) // 8 + 1, "<u8")
    out.view(np.uint8)[: len(packed)] = packed
    return out


class Ascending(NamedTuple):
    """Numbers in ascending order, repeats allowed. ``ones`` counts the ones before each word of ``high``."""

    size: int
    width: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> Ascending:
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(size, 1)).bit_length() - 1)
        raw = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        low = [np.packbits(np.unpackbits(raw[i : i + _STEP], axis=1, count=width, bitorder="little"), bitorder="little") for i in range(0, max(size, 1), _STEP)]
        flags = np.zeros(size + (top >> width) + 1, np.uint8)
        flags[(values >> width) + np.arange(size)] = 1
        high = _words(np.packbits(flags, bitorder="little"))
        return Ascending(size, width, _words(*low), high, np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)]))

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Where the ``rank``-th one (or zero) stands, counted from 0."""
        before = self.ones if bit else 64 * np.arange(len(self.ones)) - self.ones
        word = np.searchsorted(before, rank, "right") - 1
        rest, left = self.high[word] if bit else ~self.high[word], rank - before[word]
        place = word * 64
        for half in (32, 16, 8):
            below = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left = left - np.where(up, below, 0)
            rest = np.where(up, rest >> np.uint64(half), rest)
            place = place + np.where(up, half, 0)
        return place + _PLACES[(rest & np.uint64(255)).astype(np.int64), left]

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.int64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        # The second shift is split, as a shift by 64 bits is undefined.
        value = self.low[word] >> shift | self.low[word + 1] << (np.uint64(63) - shift) << np.uint64(1)
        return (value & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def _next(self, place: np.ndarray, bit: int) -> np.ndarray:
        """The next one (or zero) after each place."""
        place = place + 1
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        rest = (self.high[word] if bit else ~self.high[word]) >> shift
        out = place + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
        far = np.flatnonzero(rest == 0)
        while len(far):
            word[far] += 1
            rest = self.high[word[far]] if bit else ~self.high[word[far]]
            out[far] = (word[far] << 6) + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
            far = far[rest == 0]
        return out

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the places ``at``."""
        return (self._select(at, 1) - at) << self.width | self._low(at)

    def neighbours(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at the places ``at`` and those after them."""
        place = self._select(at, 1)
        return (place - at) << self.width | self._low(at), (self._next(place, 1) - at - 1) << self.width | self._low(at + 1)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is ``values`` or more (``size`` where none is), and whether they are equal."""
        if not self.size:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        part, low = values >> self.width, values & ((1 << self.width) - 1)
        # Zeros of the bit vector end the runs of numbers with one high part.
        inside = part < 64 * len(self.high) - int(self.ones[-1])
        part = np.where(inside, part, 0)
        before = np.where(part > 0, self._select(np.maximum(part - 1, 0), 0), -1)
        start, last = before + 1 - part, np.minimum(self._next(before, 0) - part, self.size)
        end, far = last.copy(), np.flatnonzero(start < last)
        while len(far):
            middle = start[far] + end[far] >> 1
            less = self._low(middle) < low[far]
            start[far] = np.where(less, middle + 1, start[far])
            end[far] = np.where(less, end[far], middle)
            far = far[start[far] < end[far]]
        start = np.where(inside, np.minimum(start, self.size), self.size)
        return start, inside & (start < last) & (self._low(np.minimum(start, self.size - 1)) == low)
