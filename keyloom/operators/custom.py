"""User-defined row functions, reducers and mergeable aggregates.

These let a user run their own logic over a table.  Python runs only inside
``mapInArrow`` tasks; Spark partitions and shuffles the work.  Values reach
user code with their own types: integers stay exact and null is ``None``, also
where a column holds both.  Aggregates run in two stages: every task folds its
own rows into partial accumulators, and only those partials are shuffled and
merged, so a hot key costs a few small partials per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Output rows that a task holds before it hands them on.
ROWS_PER_BATCH = 20_000
#: Keys that a task holds before it hands on their partial accumulators.
KEYS_HELD = 100_000
#: Most tasks whose accumulators meet in the last one of a reducer.
MERGE_TASKS = 16


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict | tuple]],
             schema: StructType | str) -> DataFrame:
    """Apply a user function that turns each row into zero or more rows.

    ``fn`` receives one row as a dict and returns rows of ``schema`` (dicts or
    tuples in schema order); the outputs of all rows are concatenated.
    """
    out_schema = _schema(schema)
    names, arrow = out_schema.fieldNames(), to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for batch in batches:
            for rec in batch.to_pylist():
                for out in fn(rec):
                    rows.append(tuple(out[n] for n in names) if isinstance(out, dict) else tuple(out))
                if len(rows) >= ROWS_PER_BATCH:
                    yield _batch(rows, arrow)
                    rows = []
        if rows:
            yield _batch(rows, arrow)

    return df.mapInArrow(run, out_schema)


def register_flat_map(spark: SparkSession, name: str, fn: Callable[..., Iterable[dict | tuple]], schema: StructType | str) -> None:
    """Make a user function callable from SQL, with columns of another table as its arguments.

    ``fn`` receives one row's arguments and returns rows of ``schema``, as in :func:`flat_map`:
    ``SELECT t.id, f.* FROM t, LATERAL name(t.line) f``.
    """
    out_schema = _schema(schema)
    names = out_schema.fieldNames()

    class Rows:
        def eval(self, *values: Any) -> Iterator[tuple]:
            for out in fn(*values):
                yield tuple(out[n] for n in names) if isinstance(out, dict) else tuple(out)

    spark.udtf.register(name, F.udtf(Rows, returnType=out_schema))


def flat_map_tagged(df: DataFrame, fn: Callable[[dict], Iterable[tuple[str, dict | tuple]]],
                    schema: StructType | str, tags: Sequence[str], tag: str = "tag") -> DataFrame:
    """Apply a user function that emits rows under declared tags.

    ``fn`` yields ``(tag, row)`` pairs; the result carries a ``tag`` column so
    each tag can be selected with :func:`tagged_output` or written on its own.
    An undeclared tag fails the task.
    """
    out_schema = _schema(schema)
    allowed = set(tags)

    def tagged(rec: dict):
        for t, row in fn(rec):
            if t not in allowed:
                raise ValueError(f"undeclared output tag {t!r}")
            values = row if isinstance(row, dict) else dict(zip(out_schema.fieldNames(), row))
            yield {**values, tag: t}

    full = StructType(list(out_schema.fields)).add(tag, "string")
    return flat_map(df, tagged, full)


def tagged_output(df: DataFrame, name: str, tag: str = "tag") -> DataFrame:
    """The rows of one tag of a tagged result, without the tag column."""
    return df.where(F.col(tag) == name).drop(tag)


def reduce_custom(df: DataFrame, column: str, reducer: Callable[[Any, Any], Any],
                  identity: Any, result_type: str = "bigint", out: str = "result") -> DataFrame:
    """Reduce all rows with a user associative, commutative reducer.

    Nulls are left out and empty input gives the identity.  Each task reduces
    its rows to one partial.  Partials are merged in a tree: first in as many
    tasks as their size asks for, then in at most ``MERGE_TASKS``, and one
    task merges what those leave.  A NumPy ufunc such as ``np.add`` runs
    vectorised.
    """
    out_schema = _schema(f"{out} {result_type}")
    arrow = to_arrow_schema(out_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc, seen = identity, False
        for batch in batches:
            values = batch.column(0).drop_null()
            if not len(values):
                continue
            seen = True
            if isinstance(reducer, np.ufunc):
                acc = reducer(acc, reducer.reduce(values.to_numpy(zero_copy_only=False)))
            else:
                for v in values.to_pylist():
                    acc = reducer(acc, v)
        if seen:
            yield pa.RecordBatch.from_pydict({"acc": [pickle.dumps(acc)]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Any:
        # One accumulator is unpacked at a time.
        return reduce(reducer, (pickle.loads(blob.as_buffer()) for batch in batches for blob in batch.column("acc")), identity)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield pa.RecordBatch.from_pydict({"acc": [pickle.dumps(merged(chain([first], batches)))]})

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _batch([(merged(batches),)], arrow)

    partials = df.select(column).mapInArrow(partial, "acc binary")
    for number in (F.spark_partition_id(), F.spark_partition_id() % MERGE_TASKS):
        partials = partials.withColumn("task", number).repartition("task").mapInArrow(merge, "acc binary")
    seed = df.sparkSession.range(1).select(F.lit(pickle.dumps(identity)).alias("acc"))
    return partials.unionByName(seed).repartition(1).mapInArrow(final, out_schema)


class CombineFn:
    """A mergeable aggregate: create, add, merge and extract.

    Override ``add_batch`` for a vectorised add over a NumPy array of values.
    """

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, value: Any) -> Any:
        raise NotImplementedError

    def add_batch(self, acc: Any, values: np.ndarray) -> Any:
        for v in values:
            acc = self.add(acc, v)
        return acc

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def extract(self, acc: Any) -> Any:
        raise NotImplementedError


class MeanFn(CombineFn):
    """Mean as a mergeable aggregate: (integer sum, count), then one division."""

    def create(self):
        return (0, 0)

    def add(self, acc, value):
        return (acc[0] + int(value), acc[1] + 1)

    def add_batch(self, acc, values):
        return (acc[0] + int(values.astype("int64").sum()), acc[1] + int(len(values)))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def extract(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def combine_custom(df: DataFrame, key: str, value: str, fn: CombineFn,
                   result_type: str = "double", out: str = "result",
                   keys_held: int = KEYS_HELD) -> DataFrame:
    """Per-key user aggregate with partial results; rows without a value are left out.

    Each task folds its rows into one pickled accumulator per key and hands
    them on whenever it holds ``keys_held`` of them.  The partials are
    hash-partitioned and sorted by key, so the merging task holds one
    accumulator at a time, however many keys there are.
    """
    key_field = df.select(key).schema[0]
    partial_schema = StructType([key_field]).add("acc", "binary")
    out_schema = StructType([key_field, *_schema(f"{out} {result_type}").fields])
    partial_arrow, out_arrow = to_arrow_schema(partial_schema), to_arrow_schema(out_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            if not batch.num_rows:
                continue
            keys = batch.column(0).dictionary_encode(null_encoding="encode")
            codes = keys.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            values = batch.column(1).to_numpy(zero_copy_only=False)[order]
            ends = np.cumsum(np.bincount(codes, minlength=len(keys.dictionary))).tolist()
            for k, start, end in zip(keys.dictionary.to_pylist(), [0, *ends[:-1]], ends, strict=True):
                accs[k] = fn.add_batch(accs[k] if k in accs else fn.create(), values[start:end])
            if len(accs) >= keys_held:
                yield _batch([(k, pickle.dumps(acc)) for k, acc in accs.items()], partial_arrow)
                accs = {}
        if accs:
            yield _batch([(k, pickle.dumps(acc)) for k, acc in accs.items()], partial_arrow)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            done = []
            for k, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                acc = pickle.loads(blob)
                if held is None:
                    held = k, acc
                elif k == held[0] or (k != k and held[0] != held[0]):  # NaN is one key
                    held = k, fn.merge(held[1], acc)
                else:
                    done.append((held[0], fn.extract(held[1])))
                    held = k, acc
            if done:
                yield _batch(done, out_arrow)
        if held is not None:
            yield _batch([(held[0], fn.extract(held[1]))], out_arrow)

    partials = df.select(key, value).mapInArrow(partial, partial_schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInArrow(final, out_schema)
