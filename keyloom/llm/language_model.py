"""Scores texts with a three-word language model of the corpus itself.

The model is an n-gram trie that is dealt to many tasks. Each holds the sequences whose first two
words fall into its range: the words, the pairs and the triples are levels of ascending numbers in
Elias-Fano form with one-byte values, in a file that the task maps into memory. A level is searched
within the range of a context, where a word is a number relative to the end of the context before.

Nobody holds the whole model. Documents are written in blocks; each block asks every range about its
own sequences once, gets one byte for each, and adds up the probabilities of its documents. So the
model may grow with the corpus, and a frequent word costs each block one question.

Smoothing puts each estimate on top of the shorter one: with a prior weight m, the word w after u v has
(f(uvw) + m * P(w after v)) / (f(uv) + m), and likewise after v alone, on top of (c(w) + 1) / (N + V + 1).
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keyloom.llm.elias_fano import Ascending
from keyloom.llm.ngrams import Counts, byte_kinds, count_shard, cut, pack, pack_counts, ranges_of, spell, unite, unpack, unpack_counts, word_ranges
from keyloom.llm.words import arrow_rows, carried, pieces, unpacked
from keyloom.session import fresh_dir

#: Words stand between white space.
SPACED_BYTES = byte_kinds([0x20, *range(0x09, 0x0E)])
#: Ends every text; no word contains a line end.
END = "\n"
#: One-byte values are steps of a twentieth of a power of ten, and 0 for what never occurs.
STEPS = 20
#: Texts come in pieces of up to 4 MB, so a block has up to 8 MB: a task that scores one needs 20 times that.
BLOCK_BYTES = 6 << 20
_NEW = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_REPLY = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())


def _coded(values: np.ndarray) -> np.ndarray:
    """Numbers from 1 on as bytes."""
    return np.minimum(1 + np.rint(STEPS * np.log10(values)), 255).astype(np.uint8)


def _decoded(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((codes.astype(np.float64) - 1) / STEPS), 0.0)


class Level(NamedTuple):
    """The next words of all contexts, with a byte for each.

    The words of a context are numbers relative to its start, which is where the context before ends;
    so all numbers of the level ascend. ``starts`` has the start of each context and the end of the last.
    """

    starts: Ascending
    words: Ascending
    codes: np.ndarray

    @staticmethod
    def of(contexts: int, context: np.ndarray, words: np.ndarray, codes: np.ndarray) -> Level:
        """``context`` and the ``words`` of each are sorted."""
        last = np.zeros(contexts + 1, np.int64)
        final = np.flatnonzero(np.diff(context, append=-1))
        last[context[final] + 1] = words[final] + 1
        starts = np.cumsum(last)
        return Level(Ascending.of(starts), Ascending.of(starts[context] + words + 1), codes)

    def find(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each word after its context; -1 where the context is -1, the word is, or they never meet."""
        known = np.flatnonzero((context >= 0) & (words >= 0))
        start, end = self.starts.neighbours(context[known])
        wanted = start + words[known] + 1
        known, wanted = known[wanted <= end], wanted[wanted <= end]
        at, met = self.words.successor(wanted)
        found = np.full(len(context), -1)
        found[known[met]] = at[met]
        return found


class Trie(NamedTuple):
    """The count of each word of a range, and what follows each word and each pair."""

    one: np.ndarray
    pairs: Level
    triples: Level

    @staticmethod
    def of(counts: Counts, prior: float) -> Trie:
        """Sequences that only stand in texts without weight are left out."""
        pair, triple = counts.two > 0, counts.three > 0
        place = np.cumsum(pair) - 1
        two, parent = counts.two[pair], place[counts.parent[triple]]
        share = counts.three[triple] / (two[parent] + prior)
        pairs = Level.of(len(counts.words), counts.first[pair], counts.second[pair], _coded(two))
        return Trie(counts.one, pairs, Level.of(len(two), parent, counts.third[triple], _coded(1 / share)))

    def mapped(self) -> Trie:
        """The same trie with its levels in a file that is mapped into memory and goes with the trie."""
        levels = (self.pairs, self.triples)
        arrays = [x for level in levels for x in (*level.starts[2:], *level.words[2:], level.codes)]
        with tempfile.TemporaryFile() as file:
            at = []
            for x in arrays:
                at.append(file.tell())
                file.write(x.tobytes() + bytes(-x.nbytes % 8))
            file.write(bytes(8))
            file.flush()
            held = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        views = iter([np.frombuffer(held, x.dtype, len(x), a) for x, a in zip(arrays, at)])
        take = lambda old: Ascending(old.size, old.width, next(views), next(views), next(views))
        return self._replace(**{name: Level(take(level.starts), take(level.words), next(views)) for name, level in zip(("pairs", "triples"), levels)})

    def codes(self, asked: Counts) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the pairs and triples of ``asked``, whose words are those of this trie."""
        pairs = self.pairs.find(asked.first, asked.second)
        triples = self.triples.find(pairs[asked.parent], asked.third)
        codes = lambda level, at: np.where(at >= 0, level.codes[np.maximum(at, 0)] if len(level.codes) else 0, 0).astype(np.uint8)
        return codes(self.pairs, pairs), codes(self.triples, triples)


class Block(NamedTuple):
    """The running words of some documents, an end after each."""

    words: pa.Array
    ids: np.ndarray
    text: np.ndarray

    @staticmethod
    def of(texts: list[pa.Array], common: pa.Array) -> Block:
        """The ``common`` words come first in the alphabet, then the others in order, as like words compress better side by side."""
        found = [spell(x, SPACED_BYTES) for x in texts]
        coded = pa.concat_arrays([common, *(f.words for f in found), pa.array([END], pa.large_string())]).dictionary_encode()
        order = np.concatenate([np.arange(len(common)), len(common) + pc.sort_indices(coded.dictionary[len(common) :]).to_numpy().astype(np.int64)])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids = place[coded.indices.to_numpy()[len(common) :]]
        sizes = np.concatenate([np.bincount(f.text, minlength=len(x)) for f, x in zip(found, texts)])
        return Block(coded.dictionary.take(pa.array(order)), np.insert(ids[:-1], np.cumsum(sizes), ids[-1]), np.repeat(np.arange(len(sizes)), sizes + 1))

    def counts(self, learn: np.ndarray | None = None) -> tuple[Counts, np.ndarray, np.ndarray]:
        return count_shard(self.words, self.ids, self.text, None if learn is None else learn[self.text].astype(np.float64))


def _blocks(batches: Iterator[pa.RecordBatch], common: pa.Array, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of about ``block_bytes`` of text: the documents, whether to learn from each, and their words."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).select(["carried", "learn"]).combine_chunks().to_batches()[0]
        block = Block.of([b.column("text") for b in held], common)
        content = pack(words=block.words[len(common) :], ids=block.ids, text=np.diff(block.text, prepend=0), learn=rows.column("learn").cast(pa.int8()).to_numpy())
        docs = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("carried"))
        return pa.RecordBatch.from_arrays([docs, pa.array([content], pa.binary())], names=["docs", "content"])

    for batch in pieces(batches, "text"):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= block_bytes:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _opened(content: bytes | pa.Buffer, common: pa.Array) -> tuple[Block, np.ndarray]:
    found = unpack(content)
    return Block(pa.concat_arrays([common, found["words"]]), found["ids"], np.cumsum(found["text"])), found["learn"]


def _log_probabilities(block: Block, pair_at: np.ndarray, triple_at: np.ndarray, one: np.ndarray, two: np.ndarray, three: np.ndarray, outcomes: float, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each running word by itself, and by the model."""
    count = one[block.ids].astype(np.float64)
    alone = (count + 1) / outcomes
    best = alone.copy()
    after_one = np.flatnonzero(pair_at >= 0) + 1
    seen = _decoded(two)[pair_at[after_one - 1]]
    best[after_one] = np.minimum((seen + prior * alone[after_one]) / (count[after_one - 1] + prior), 1)
    after_two = np.flatnonzero(triple_at >= 0) + 2
    code, context = three[triple_at[after_two - 2]], _decoded(two)[pair_at[after_two - 2]]
    share = np.where(code > 0, 1 / np.maximum(_decoded(code), 1), 0)
    best[after_two] = np.minimum(share + prior / (context + prior) * best[after_two], 1)
    return np.log10(alone), np.log10(best)


def _questions(content: bytes, common: pa.Array, ranges: int) -> Iterator[tuple[int, bytes]]:
    """The sequences of a block that each range is asked about. Nothing of the block is held afterwards."""
    block, learned = _opened(content, common)
    counts = block.counts(learned)[0]
    del block, learned
    for at, used, part in cut(counts, ranges_of(counts, ranges), ranges):
        yield at, pack_counts(part, used[used < len(common)])


def _received(counts: Counts, answers: Iterable[bytes | pa.Buffer], ranges: int) -> dict[str, np.ndarray]:
    """The answers of all ranges, in the order of the words, pairs and triples of ``counts``."""
    dealt, found, got = ranges_of(counts, ranges), [unpack(a) for a in answers], {}
    for name, order in (("one", np.argsort(dealt.word, kind="stable")), ("two", dealt.pair_order), ("three", dealt.triple_order)):
        got[name] = np.empty(len(order), np.int64)
        got[name][order] = np.concatenate([f.pop(name) for f in found])
    return got


class Scores(NamedTuple):
    """Figures of the documents of a block."""

    tokens: np.ndarray
    known: np.ndarray
    base: np.ndarray
    score: np.ndarray


def _block_scores(content: bytes | pa.Buffer, answers: Iterable[bytes | pa.Buffer], size: int, common: pa.Array, ranges: int, outcomes: float, prior: float) -> Scores:
    """Scores the ``size`` documents of a block. Only the scores are held afterwards, so a task holds one block at a time."""
    block = _opened(content, common)[0]
    counts, pair_at, triple_at = block.counts()
    got = _received(counts, answers, ranges)
    del counts
    base, best = _log_probabilities(block, pair_at, triple_at, **got, outcomes=outcomes, prior=prior)
    known = np.bincount(block.text, got["one"][block.ids] > 0, size).astype(np.int64)
    return Scores(np.bincount(block.text, minlength=size), known, np.bincount(block.text, base, size), np.bincount(block.text, best, size))


def _common_words(rows: DataFrame, texts: int = 4000, most: int = 100_000) -> pa.Array:
    """Frequent words of the first ``texts`` rows, which all tasks get, so that these words need not be sent about.

    Only the size of what is sent depends on the list, not the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = spell(batch.column("text"), SPACED_BYTES).words.value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    # In one partition the limit stops reading early; else every partition would send that many texts to a single task.
    words = rows.select("text").coalesce(1).limit(texts).mapInArrow(count, "word string, n long").where(F.length("word") < 30)
    found = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()
    return pa.array([row["word"] for row in found], pa.large_string())


def score_texts(docs: DataFrame, *, learn: Column, carry: Sequence[str] = ("doc_id",), text: str = "text", prior: float = 30.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The probability of every text in a model of the texts for which ``learn`` holds.

    Returns the ``carry`` columns, ``n_tokens`` (words and one end), ``n_known`` (tokens that the model
    learned), ``train_tokens`` (all that it learned from), ``base_score`` and ``score``: the log10
    probability of the text, word by word and in the model. Such columns of ``docs`` are replaced.

    Null texts are empty and consist of their end. Repeated rows are learned from and scored each time.
    Where nothing can be learned, every token is certain and scores are 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # each task holds the trie of its range
    path = fresh_dir(spark, "language-model")
    rows = carried(docs, carry, text, learn=F.coalesce(learn, F.lit(False)))
    kind, common = rows.schema["carried"].dataType, _common_words(rows)
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, common, block_bytes), StructType().add("docs", ArrayType(kind)).add("content", "binary"))
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, content in arrow_rows(batches):
            for at, packed in _questions(content, common, ranges):
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([number], pa.int64()), pa.array([packed], pa.binary())], names=["at", "block", "part"])

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(at: int, asked: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            counts, places = unite([unpack_counts(packed, common) for _, packed in asked])
            totals = [int(counts.one.sum()), int((counts.one > 0).sum())]
            mine = word_ranges(counts.words, ranges) == at
            two, three = Trie.of(counts, prior).mapped().codes(counts)  # once for each sequence, however many blocks have it
            for (number, _), place in zip(asked, places):
                answer = pack(one=counts.one[place.words[mine[place.words]]], two=two[place.pairs], three=three[place.triples])
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((number, at, answer, *totals), _REPLY)], names=["block", "at", "answer", "tokens", "words"])
                totals = [0, 0]  # each range reports its totals once

        for at, rows in groupby(arrow_rows(batches), lambda row: row[0]):
            yield from answers(at, [row[1:] for row in rows])

    asked = blocks.select("block", "content").mapInArrow(ask, "at int, block long, part binary")
    dealt = asked.repartitionById(ranges, "at").sortWithinPartitions("at", "block")
    dealt.mapInArrow(reply, "block long, at int, answer binary, tokens long, words long").write.parquet(f"{path}/answers")
    answers = spark.read.parquet(f"{path}/answers")
    learned = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    tokens, outcomes = learned["tokens"], float(learned["tokens"] + learned["words"] + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents = batch.column("docs")[i].values
                received = (a.as_buffer() for a in batch.column("answers")[i].values.field("answer"))
                found = _block_scores(batch.column("content")[i].as_buffer(), received, len(documents), common, ranges, outcomes, prior)
                columns = [found.tokens, found.known, np.full(len(documents), tokens), found.base, found.score]
                yield pa.RecordBatch.from_arrays([documents, *map(pa.array, columns)], names=["carried", *_NEW])

    # Blocks are large rows, and a task gets all of its rows at once: so they are dealt to as many tasks as there are ranges.
    replies = answers.repartition(ranges, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "answer"))).alias("answers"))
    scored = blocks.repartition(ranges, "block").join(replies, "block").select("docs", "content", "answers")
    schema = StructType().add("carried", kind)
    for name in _NEW:
        schema = schema.add(name, "double" if name.endswith("score") else "long")
    return unpacked(scored.mapInArrow(score, schema), *_NEW)
