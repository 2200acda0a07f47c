"""Timed panes: per key, a pane opens at the first element not yet in a pane
and holds every element of that key arriving in [t, t + delay).

Later elements never extend a pane, so these are neither tumbling nor
session windows, and the cut is sequential by nature: each pane start
depends on the previous one.  To keep a hot key from serialising the job,
the cut runs in three distributed phases over the distinct (key, time)
pairs, split into time blocks of ``BLOCK_PANES`` pane lengths:

1. Per (key, block), in parallel: the block is summarised as a step
   function from its entry (the earliest time a new pane may open there,
   set by the pane carried in from the previous block) to its exit (the end
   of its last pane).  All possible entries are followed at once.
2. Per key, over those small summaries in block order: each block's true
   entry and the start of the pane it inherits.
3. Per (key, block), in parallel: the block's panes are cut from its true
   entry, and every time gets its pane start.

The assignment is then joined back to the rows on (key, time).  The result
equals a plain sequential cut (tests check this against one).

All joins here sort and merge.  Spark guesses the size of decoded rows from
the compressed files, so it would take large tables for small ones, collect
them and send them to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BLOCK_PANES = 32


def _runs(batches: Iterator[pd.DataFrame], by: list[str], cols: list[str]
          ) -> Iterator[tuple[bool, dict[str, np.ndarray]]]:
    """Runs of equal ``by`` values in a sorted partition, as column arrays.

    Yields ``(batch_done, run)``: ``run`` maps each of ``cols`` to its slice;
    ``batch_done`` is true on the last complete run of an input batch, so
    callers can emit one output frame per input batch.  A run that continues
    into the next batch is held back and joined with its continuation.
    """
    pieces: list[dict[str, np.ndarray]] = []
    held_key = None
    for pdf in batches:
        n = len(pdf)
        if not n:
            continue
        arrays = {c: pdf[c].to_numpy() for c in cols}
        by_arrays = [pdf[c].to_numpy() for c in by]
        change = np.zeros(n - 1, dtype=bool)
        for arr in by_arrays:
            change |= arr[1:] != arr[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), n]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(arr[a] for arr in by_arrays)
            if pieces and key != held_key:
                yield b == n, _joined(pieces)
                pieces = []
            pieces.append({c: arr[a:b] for c, arr in arrays.items()})
            held_key = key
    if pieces:
        yield True, _joined(pieces)


def _joined(pieces: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Columns cut into pieces -> whole columns."""
    return pieces[0] if len(pieces) == 1 else {c: np.concatenate([p[c] for p in pieces]) for c in pieces[0]}


def _summarise_blocks(batches: Iterator[pd.DataFrame], delay_us: int,
                      block_us: int) -> Iterator[pd.DataFrame]:
    """Phase 1: per (key, block), the step function entry -> exit.

    An entry e matters only through the first time c >= e, and e is below
    the block start plus one delay, so the candidates are the times in that
    first stretch plus the first time after it.  Each candidate's chain of
    pane starts is followed to the block's end (all candidates together,
    vectorised); runs of candidates with equal exits are kept as
    (last candidate of the run, exit) pairs.
    """
    rows = []
    for done, run in _runs(batches, ["k", "b"], ["k", "b", "t"]):
        ts = np.unique(run["t"].astype(np.int64))
        b = int(run["b"][0])
        bs = b * block_us
        n_cand = min(int(np.searchsorted(ts, bs + delay_us, "left")) + 1, len(ts))
        cand = ts[:n_cand]
        cur = cand.copy()
        alive = np.ones(n_cand, dtype=bool)
        while alive.any():
            live = np.flatnonzero(alive)
            idx = np.searchsorted(ts, cur[live] + delay_us, "left")
            ok = idx < len(ts)
            cur[live[ok]] = ts[idx[ok]]
            alive[live[~ok]] = False
        exits = cur + delay_us
        last_of_run = np.flatnonzero(np.r_[exits[1:] != exits[:-1], True])
        rows.append((run["k"][0], b, cand[last_of_run], exits[last_of_run]))
        if done:
            yield pd.DataFrame(rows, columns=["k", "b", "run_ends", "exits"])
            rows = []


def _resolve_entries(batches: Iterator[pd.DataFrame], delay_us: int,
                     block_us: int) -> Iterator[pd.DataFrame]:
    """Phase 2: walk each key's block summaries in block order.

    The input is sorted by (key, block), so the walk streams row by row,
    carrying the end of the last pane from block to block (reset at each new
    key) and holding one block summary at a time.  Yields each block's true
    entry and the start of the pane carried into it (NULL when no earlier
    pane reaches into the block).
    """
    cur_key: object = object()
    carry_exit = None
    for pdf in batches:
        keys, entries, inherited = [], [], []
        for k, b, ends, exits in zip(pdf["k"].tolist(), pdf["b"].tolist(),
                                     pdf["run_ends"].tolist(), pdf["exits"].tolist()):
            if k != cur_key:
                cur_key, carry_exit = k, None
            bs = int(b) * block_us
            reaches = carry_exit is not None and carry_exit > bs
            e = carry_exit if reaches else bs
            keys.append(k)
            entries.append(e)
            inherited.append(carry_exit - delay_us if reaches else None)
            j = int(np.searchsorted(np.asarray(ends, dtype=np.int64), e, "left"))
            if j < len(ends):
                carry_exit = int(exits[j])
        if keys:
            yield pd.DataFrame({"k": keys, "b": pdf["b"].to_numpy(), "entry": entries,
                                "inherited": pd.array(inherited, dtype="Int64")})


def _cut_blocks(batches: Iterator[pd.DataFrame], delay_us: int) -> Iterator[pd.DataFrame]:
    """Phase 3: per (key, block), cut panes from the block's true entry.

    Emits one row per distinct time: its pane start and how many input
    rows share it.
    """
    pieces = []
    for done, run in _runs(batches, ["k", "b"], ["k", "t", "entry", "inherited"]):
        ts, counts = np.unique(run["t"].astype(np.int64), return_counts=True)
        starts = np.empty(len(ts), dtype=np.int64)
        at = int(np.searchsorted(ts, int(run["entry"][0]), "left"))
        if at:
            starts[:at] = int(run["inherited"][0])
        while at < len(ts):
            end = int(np.searchsorted(ts, ts[at] + delay_us, "left"))
            starts[at:end] = ts[at]
            at = end
        pieces.append({"k": np.repeat(run["k"][:1], len(ts)), "t": ts, "s": starts, "n": counts})
        if done:
            yield pd.DataFrame(_joined(pieces))
            pieces = []


def _blocked(df: DataFrame, key: str, ts: str, delay_us: int, block_panes: int, *more: Column) -> DataFrame:
    """``k, t`` (microseconds), the time block ``b`` and ``more`` of the rows with a key and a time.

    Naming all three as not null here leaves joins nothing to add, so every
    branch that reads these rows has the same plan and Spark runs it once.
    """
    t = F.unix_micros(F.col(ts))
    block = F.floor(t / F.lit(delay_us * max(int(block_panes), 1))).cast("bigint")
    return (df.select(F.col(key).alias("k"), t.alias("t"), block.alias("b"), *more)
              .where(F.col("k").isNotNull() & F.col("t").isNotNull() & F.col("b").isNotNull()))


def _assign_starts(times: DataFrame, delay_us: int, block_panes: int) -> DataFrame:
    """``(k, b, t)`` rows (repeats allowed) -> one ``(k, t, s, n)`` row per distinct pair.

    ``s`` is the pane start and ``n`` the number of input rows at that time.
    The times are hash-partitioned by (key, block) once, for phases 1 and 3
    alike; the small per-block table is joined to them in between.
    """
    block_us = delay_us * max(int(block_panes), 1)
    key_type = times.schema["k"].dataType.simpleString()
    blocked = times.select("k", "b", "t").repartition("k", "b")
    summaries = blocked.sortWithinPartitions("k", "b", "t").mapInPandas(
        lambda it: _summarise_blocks(it, delay_us, block_us),
        f"k {key_type}, b bigint, run_ends array<bigint>, exits array<bigint>")
    resolved = (summaries.repartition("k").sortWithinPartitions("k", "b")
                .mapInPandas(lambda it: _resolve_entries(it, delay_us, block_us),
                             f"k {key_type}, b bigint, entry bigint, inherited bigint"))
    # A join keeps no row order (and may become a broadcast join at run
    # time), so the (key, block) runs are re-sorted within their partitions.
    located = (blocked.join(resolved.hint("merge"), ["k", "b"]).select("k", "b", "t", "entry", "inherited")
               .sortWithinPartitions("k", "b", "t"))
    return located.mapInPandas(lambda it: _cut_blocks(it, delay_us),
                               f"k {key_type}, t bigint, s bigint, n bigint")


def pane_starts(df: DataFrame, key: str, ts: str, delay_seconds: float,
                out: str = "pane_start", block_panes: int = BLOCK_PANES) -> DataFrame:
    """Add the start of each row's pane (``out``, a timestamp) to ``df``.

    Rows whose key or time is NULL are dropped.  The pane starts are joined
    back to the rows on (key, time).
    """
    delay_us = int(round(delay_seconds * MICROS_PER_SECOND))
    rows = _blocked(df, key, ts, delay_us, block_panes, F.struct("*").alias("row"))
    cut = _assign_starts(rows, delay_us, block_panes).select("k", "t", "s")
    return rows.join(cut.hint("merge"), ["k", "t"]).select("row.*", F.timestamp_micros("s").alias(out))


def timed_panes(df: DataFrame, key: str, ts: str, delay_seconds: float,
                values: dict[str, str], sort_values: bool = True,
                distinct_by: str | None = None, block_panes: int = BLOCK_PANES) -> DataFrame:
    """One row per pane: key, pane_start, pane_end and one sorted bag per value column.

    ``values`` maps an output bag name to the column it collects.  Rows are
    first grouped per (key, time) with a map-side partial step; with
    ``distinct_by`` (an id whose repeats are copies) that grouping collects
    a set and so also removes copies.  The pane cut runs on the (key, time)
    pairs, its narrow result is joined onto the grouped rows, and the per-time
    bags are merged per pane.  The input is read and grouped once: no group is
    empty, but asking for that makes the cut read the same grouped rows.
    """
    delay_us = int(round(delay_seconds * MICROS_PER_SECOND))
    member = F.struct(*[F.col(c).alias(n) for n, c in values.items()],
                      *([F.col(distinct_by).alias("__id")] if distinct_by else []))
    collect = F.collect_set if distinct_by else F.collect_list
    rows = _blocked(df, key, ts, delay_us, block_panes, member.alias("member"))
    per_time = rows.groupBy("k", "b", "t").agg(collect("member").alias("bag")).where(F.size("bag") > 0)
    placed = per_time.join(_assign_starts(per_time, delay_us, block_panes).hint("merge"), ["k", "t"])
    merged = placed.groupBy("k", "s").agg(F.flatten(F.collect_list("bag")).alias("bag"))
    bags = []
    for name in values:
        bag = F.col("bag")[name]
        bags.append((F.sort_array(bag) if sort_values else bag).alias(name))
    return merged.select(F.col("k").alias(key), F.timestamp_micros("s").alias("pane_start"),
                         F.timestamp_micros(F.col("s") + F.lit(delay_us)).alias("pane_end"), *bags)


def pane_counts(df: DataFrame, key: str, ts: str, delay_seconds: float,
                out: str = "messages", block_panes: int = BLOCK_PANES) -> DataFrame:
    """Rows per pane without building the bags.

    Counts travel with the cut (rows per distinct time), so no join back to
    the rows is needed.
    """
    delay_us = int(round(delay_seconds * MICROS_PER_SECOND))
    cut = _assign_starts(_blocked(df, key, ts, delay_us, block_panes), delay_us, block_panes)
    return cut.groupBy("k", "s").agg(F.sum("n").alias(out)).select(
        F.col("k").alias(key), F.timestamp_micros("s").alias("pane_start"), out)
