"""Phrases whose words stand together more often than chance would have it.

Sequences of up to three words are counted by weighted automata (``ngrams``). A candidate of two or
three words is cut into two parts at each place; its score holds its count against those of the
parts, which are looked up by composing the candidates with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.ngrams import SHARD_BYTES, Counts, byte_kinds, count_shard, cut, pack_counts, ranges_of, spell, unite_packed
from keyloom.llm.words import arrow_rows, pieces
from keyloom.session import fresh_dir

#: Words stand between spaces and tabs; sentence marks and line ends also end a piece.
PHRASE_BYTES = byte_kinds([0x20, 0x09], [*b".,;:!?", *range(0x0A, 0x0E)])
#: Scores are whole numbers of millionths.
SCALE = 1_000_000
_SHARES = 64
_COUNTS = "lang string, size int, phrase string, n long"


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[str, Counts]]:
    """The automaton of each language in each shard."""
    held, size = {}, 0

    def flush() -> Iterator[tuple[str, Counts]]:
        for lang, parts in held.items():
            coded = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
            # Pieces of different batches have different numbers.
            ends = np.cumsum([0, *(p.piece[-1] + 1 for p in parts)])
            yield lang, count_shard(coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.concatenate([p.piece + a for a, p in zip(ends, parts)]))[0]
        held.clear()

    for batch in pieces(batches, "text"):
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            found = spell(batch.column("text").filter(pc.equal(langs, lang)), PHRASE_BYTES)
            if len(found.words):
                held.setdefault(lang, []).append(found)
        size += batch.column("text").nbytes
        if size >= shard_bytes:
            yield from flush()
            size = 0
    yield from flush()


def _frequent(lang: str, counts: Counts, least: int) -> pa.RecordBatch:
    """Sequences that occur ``least`` times or more, and the number of all words as that of the empty one."""
    words = counts.words
    one, two, three = (np.flatnonzero(x >= least) for x in (counts.one, counts.two, counts.three))
    ids = lambda x: words.take(pa.array(x))
    parent, space = counts.parent[three], pa.scalar(" ", pa.large_string())
    phrases = [pa.array([""], pa.large_string()), ids(one), pc.binary_join_element_wise(ids(counts.first[two]), ids(counts.second[two]), space),
               pc.binary_join_element_wise(ids(counts.first[parent]), ids(counts.second[parent]), ids(counts.third[three]), space)]
    sizes = np.repeat(np.arange(4, dtype=np.int32), [len(x) for x in phrases])
    n = np.concatenate([[counts.one.sum()], counts.one[one], counts.two[two], counts.three[three]])
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(sizes), pa.concat_arrays(phrases).cast(pa.string()), pa.array(n, pa.int64())], names=["lang", "size", "phrase", "n"])


def phrase_counts(docs: DataFrame, *, text: str, lang: str, least: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang, size, phrase, n`` of all sequences of one to three words that occur ``least`` times or more.

    The rows of size 0, one for each range of phrases, sum up to the number of all words of the
    language. Null languages are ``und``.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, counts in _shards(batches, shard_bytes):
            for at, _, part in cut(counts, ranges_of(counts, ranges), ranges):
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([name], pa.string()), pa.array([pack_counts(part)], pa.binary())], names=["at", "lang", "counts"])

    def unite_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, name), parts in groupby(arrow_rows(batches), lambda row: row[:2]):
            yield _frequent(name, unite_packed(part for *_, part in parts), least)

    shards = rows.mapInArrow(build, "at int, lang string, counts binary")
    dealt = shards.repartitionById(ranges, "at").sortWithinPartitions("at", "lang")
    return dealt.mapInArrow(unite_ranges, _COUNTS)


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, most: int = 2000, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the
    number ``n`` of words of the language, and ``score``, the floor of a million times a * a / (l * r). Of several
    cuts the lowest score counts, then the shorter first part. Candidates occur ``least`` times or more. A
    candidate inside a longer one that makes up half of its occurrences is left out.

    Counts are exact for shards of any size; larger ones need more memory and less shuffling. Null texts
    are empty and null languages ``und``. Copies of a document count as often as they are there. An
    empty table gives no rows.
    """
    path = fresh_dir(docs.sparkSession, "phrase-counts")
    phrase_counts(docs, text=text, lang=lang, least=least, shard_bytes=shard_bytes).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words, size = F.split("phrase", " "), F.col("size")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    # Composition with the counts: once by the first part of each cut, once by the rest.
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, size - F.col("k")), " ").alias("rest"))
    known = counts.where("size > 0 and size < 3")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Integer division of decimals is exact: a * a * 10^6 may pass 64 bits, but not 38 digits.
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alr"}
    cuts = cuts.select("*", (exact["a"] * exact["a"]).alias("aa"), (exact["l"] * exact["r"]).alias("lr"))
    cuts = cuts.withColumn("score", F.expr(f"(aa * {SCALE}BD) div lr"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # What the longest phrases hold, and how often the most frequent of those occurs.
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    inside = candidates.where("size = 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    # First the best of each share of a language, then the best of those: no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES)).alias("share"))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
