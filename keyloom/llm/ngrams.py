"""Counts of word sequences as weighted automata, built by shard and summed by ranges of prefixes.

A shard is a few megabytes of text. Its sequences of one to three words are sorted and become an
automaton without cycles: a state for each prefix, an arc for each next word, and on each arc how
often the sequence up to there occurs. The automaton is cut into ranges of the hashed first two
words, so that no frequent first word fills a range alone, and ranges of all shards are united.
Words stay texts throughout, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyloom.llm.words import mix, powers, text_bytes

SHARD_BYTES = 10 << 20
_PENDING = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_kinds(spaces: Sequence[int], stops: Sequence[int] = ()) -> np.ndarray:
    """What each byte does: 0 belongs to a word, 1 stands between words, 2 also ends a piece of text."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)] = 1
    kinds[list(stops)] = 2
    return kinds


class Spelled(NamedTuple):
    """The words of texts in order, with the number of the text and of the piece that each stands in."""

    words: pa.Array
    text: np.ndarray
    piece: np.ndarray


def spell(texts: pa.Array, kinds: np.ndarray) -> Spelled:
    """The words of texts, A-Z in lower case; null counts as empty."""
    raw, offsets = text_bytes(texts)
    kind = kinds[raw]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = offsets[1:-1]
    edge = edge[edge < len(raw)]
    first[edge] = inside[edge]
    starts = np.flatnonzero(first)
    ends = np.cumsum(inside)
    bounds = np.append(ends[starts] - 1, ends[-1:] if len(starts) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[inside]])])
    text = np.searchsorted(offsets, starts, "right") - 1
    return Spelled(words, text, text + np.cumsum(kind == 2)[starts])


class Counts(NamedTuple):
    """An automaton of sequences of up to three words.

    ``one`` has the count of each word of the alphabet ``words``. Pair i is the words ``first[i]`` and
    ``second[i]`` and occurs ``two[i]`` times; pairs are sorted. Triple j follows pair ``parent[j]`` with
    the word ``third[j]`` and occurs ``three[j]`` times; triples are sorted too.
    """

    words: pa.Array
    one: np.ndarray
    first: np.ndarray
    second: np.ndarray
    two: np.ndarray
    parent: np.ndarray
    third: np.ndarray
    three: np.ndarray


def _summed(codes: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct codes, their summed weights, and the place of each code among them."""
    found, at = np.unique(codes, return_inverse=True)
    return found, np.bincount(at, weights, len(found)).astype(np.int64), at


def automaton(words: pa.Array, one: np.ndarray, first: np.ndarray, second: np.ndarray, two: np.ndarray | None, parent: np.ndarray, third: np.ndarray, three: np.ndarray | None) -> tuple[Counts, np.ndarray, np.ndarray]:
    """The automaton of pairs and triples in any order, repeated ones summed, and where each went."""
    size = max(len(words), 1)
    pairs, two, pair_at = _summed(first.astype(np.int64) * size + second, two)
    triples, three, triple_at = _summed(pair_at[parent] * size + third, three)
    return Counts(words, one, pairs // size, pairs % size, two, triples // size, triples % size, three), pair_at, triple_at


def count_shard(words: pa.Array, ids: np.ndarray, piece: np.ndarray, weight: np.ndarray | None = None) -> tuple[Counts, np.ndarray, np.ndarray]:
    """The automaton of running words ``ids``; sequences stay within a piece.

    Each sequence counts with the ``weight`` of its first word, by default 1. Also returns the pair
    that starts at each word, and the triple; -1 where the piece ends before.
    """
    joined = piece[1:] == piece[:-1]
    pair, triple = np.flatnonzero(joined), np.flatnonzero(joined[:-1] & joined[1:])
    one = np.bincount(ids, weight, len(words)).astype(np.int64)
    counts, pair_at, triple_at = automaton(words, one, ids[pair], ids[pair + 1], None if weight is None else weight[pair], (np.cumsum(joined) - 1)[triple], ids[triple + 2], None if weight is None else weight[triple])
    pair_of, triple_of = np.full(len(ids), -1), np.full(len(ids), -1)
    pair_of[pair], triple_of[triple] = pair_at, triple_at
    return counts, pair_of, triple_of


class Places(NamedTuple):
    """Where the words, pairs and triples of an automaton stand in another."""

    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray


def unite(parts: list[Counts]) -> tuple[Counts, list[Places]]:
    """One automaton of all sequences of ``parts``, their counts added up, and the places of each part in it."""
    coded = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    cuts = np.cumsum([0, *(len(p.words) for p in parts)])
    own = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    pairs = np.cumsum([0, *(len(p.first) for p in parts)])
    joined = lambda columns: np.concatenate(list(columns))
    one = np.bincount(ids, joined(p.one for p in parts), len(coded.dictionary)).astype(np.int64)
    counts, pair_at, triple_at = automaton(coded.dictionary, one, joined(i[p.first] for i, p in zip(own, parts)), joined(i[p.second] for i, p in zip(own, parts)), joined(p.two for p in parts),
                       joined(p.parent + a for a, p in zip(pairs, parts)), joined(i[p.third] for i, p in zip(own, parts)), joined(p.three for p in parts))
    triples = np.cumsum([0, *(len(p.third) for p in parts)])
    return counts, [Places(i, pair_at[a:b], triple_at[c:d]) for i, a, b, c, d in zip(own, pairs, pairs[1:], triples, triples[1:])]


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, none of them empty."""
    raw, offsets = text_bytes(words)
    if not len(words):
        return np.zeros(0, np.uint64)
    sizes = np.diff(offsets)
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], sizes)
    return mix(np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * powers(0x9E3779B97F4A7C15, int(sizes.max()))[place], offsets[:-1]))


class Ranges(NamedTuple):
    """How an automaton is dealt to ranges: the range of each word and pair, and the order of pairs and triples by range."""

    word: np.ndarray
    pair: np.ndarray
    pair_order: np.ndarray
    triple_order: np.ndarray


def word_ranges(words: pa.Array, ranges: int) -> np.ndarray:
    """The range, below ``ranges``, that counts each word."""
    return _place(_word_hashes(words), ranges)


def _place(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Small numbers where they do, as NumPy sorts these much faster."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))


def ranges_of(counts: Counts, ranges: int) -> Ranges:
    """The ranges, below ``ranges``, of the hashed words and first two words."""
    own = _word_hashes(counts.words)
    pair = _place(mix(own[counts.first] * np.uint64(3) + own[counts.second]), ranges)
    return Ranges(_place(own, ranges), pair, np.argsort(pair, kind="stable"), np.argsort(pair[counts.parent], kind="stable"))


def cut(counts: Counts, dealt: Ranges, ranges: int) -> Iterator[tuple[int, np.ndarray, Counts]]:
    """The part of each range, as an automaton with an alphabet of its own; empty ones are left out.

    Words, pairs and triples keep their order. Also gives the places of its words in the whole alphabet.
    """
    pair_cuts = np.searchsorted(dealt.pair[dealt.pair_order], np.arange(ranges + 1))
    triple_cuts = np.searchsorted(dealt.pair[counts.parent][dealt.triple_order], np.arange(ranges + 1))
    rank = np.empty(len(counts.first), np.int64)
    rank[dealt.pair_order] = np.arange(len(rank))
    word_order = np.argsort(dealt.word, kind="stable")
    word_cuts = np.searchsorted(dealt.word[word_order], np.arange(ranges + 1))
    local = np.zeros(len(counts.words), np.int64)
    for r in range(ranges):
        pairs, triples = dealt.pair_order[pair_cuts[r] : pair_cuts[r + 1]], dealt.triple_order[triple_cuts[r] : triple_cuts[r + 1]]
        alone = word_order[word_cuts[r] : word_cuts[r + 1]]
        first, second, third = counts.first[pairs], counts.second[pairs], counts.third[triples]
        used = np.zeros(len(local), bool)
        for ids in (alone, first, second, third):
            used[ids] = True
        used = np.flatnonzero(used)
        if not len(used):
            continue
        local[used] = np.arange(len(used))
        one = np.zeros(len(used), np.int64)
        one[local[alone]] = counts.one[alone]
        yield r, used, Counts(counts.words.take(pa.array(used)), one, local[first], local[second], counts.two[pairs], rank[counts.parent[triples]] - pair_cuts[r], local[third], counts.three[triples])


_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd")


def pack(**arrays: pa.Array | np.ndarray) -> bytes:
    """Texts and whole numbers from 0 on as compressed bytes.

    Texts become their bytes and their lengths. Numbers take as many bytes as their largest needs; the
    first bytes of all of them come first, then the second ones, as alike bytes compress better.
    """
    numbers, columns, widths = {}, [], {}
    for name, x in arrays.items():
        if isinstance(x, pa.Array):
            numbers[f"{name} bytes"], offsets = text_bytes(x) if len(x) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
            x = np.diff(offsets)
        numbers[name] = x
    for name, x in numbers.items():
        x = x.astype(np.min_scalar_type(int(x.max(initial=0))))
        widths[name] = str(x.itemsize)
        column = pa.array(x.view(np.uint8).reshape(-1, x.itemsize).T.ravel())
        columns.append(pa.LargeListArray.from_arrays(pa.array([0, len(column)], pa.int64()), column))
    batch = pa.RecordBatch.from_arrays(columns, names=list(numbers)).replace_schema_metadata(widths)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_OPTIONS) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes | pa.Buffer) -> dict[str, pa.Array | np.ndarray]:
    """The arrays of :func:`pack`: texts as they were, numbers with 64 bits."""
    batch = pa.ipc.open_stream(packed).read_next_batch()
    found, raw = {}, None
    for name, column in zip(batch.schema.names, batch.columns):
        width = int(batch.schema.metadata[name.encode()])
        values = np.ascontiguousarray(column.values.to_numpy().reshape(width, -1).T).view(f"u{width}").ravel()
        if name.endswith(" bytes"):
            raw = values
            continue
        found[name] = values.astype(np.int64)
        if raw is not None:
            offsets = np.concatenate([[0], np.cumsum(found[name])])
            found[name], raw = pa.Array.from_buffers(pa.large_string(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]), None
    return found


def pack_counts(counts: Counts, known: np.ndarray | None = None) -> bytes:
    """The automaton as bytes; sorted numbers are kept as their steps.

    ``known`` has the places, in a list that the reader has too, of the first words of the alphabet.
    """
    known = np.zeros(0, np.int64) if known is None else known
    steps = {name: np.diff(values, prepend=0) for name, values in (("first", counts.first), ("parent", counts.parent), ("known", known))}
    return pack(**counts._replace(words=counts.words[len(known) :])._asdict() | steps)


def unpack_counts(packed: bytes, common: pa.Array | None = None) -> Counts:
    """The automaton of :func:`pack_counts`; ``common`` is the list of known words."""
    found = unpack(packed)
    known = np.cumsum(found.pop("known"))
    if len(known):
        found["words"] = pa.concat_arrays([common.take(pa.array(known)), found["words"]])
    return Counts(**found | {name: np.cumsum(found[name]) for name in ("first", "parent")})


def unite_packed(parts: Iterable[bytes]) -> Counts:
    """Unite packed automata as they come: beside the distinct sequences only a fixed number of others is held."""
    held, pending = [], 0
    for packed in parts:
        held.append(unpack_counts(packed))
        pending += len(held[-1].first) + len(held[-1].third)
        if pending > _PENDING and len(held) > 1:
            held, pending = [unite(held)[0]], 0
    return unite(held)[0]
