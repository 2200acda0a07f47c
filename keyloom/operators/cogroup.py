"""Co-grouping and whole-table comparisons.

A co-group is one row per key found in any input, with one bag per input.
It is built as a union of the inputs, each carrying its own position, and a
single aggregation by key: one shuffle, no join and no cross product.  The
per-input bags are collected with a map-side partial step, so a hot key is
pre-merged on every task before its values meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup_many(inputs: Sequence[DataFrame], key: str = "key", value: str = "value",
                 names: Sequence[str] | None = None, sort_values: bool = True,
                 distinct_by: str | None = None) -> DataFrame:
    """Full-outer co-group of N ``(key, value)`` inputs.

    Returns ``key`` and one array column per input (named by ``names``).
    Every value is kept, an absent side is an empty array, and each array is
    sorted so the result does not depend on arrival order.  Values are
    wrapped in a struct while collected, so a NULL value survives.

    With ``distinct_by`` (an id column of every input), redelivered copies
    (rows repeating an id within one input) are removed inside the same
    aggregation: each side collects a set of (value, id) pairs, so no
    separate de-duplication shuffle is needed.
    """
    names = list(names or [f"values_{i}" for i in range(len(inputs))])
    tagged = None
    for i, df in enumerate(inputs):
        fields = [F.col(value).alias("v")] + ([F.col(distinct_by).alias("id")] if distinct_by else [])
        part = df.select(F.col(key).alias("__key"), F.lit(i).alias("__side"),
                         F.struct(*fields).alias("__val"))
        tagged = part if tagged is None else tagged.unionByName(part)
    collect = F.collect_set if distinct_by else F.collect_list
    aggs = []
    for i, name in enumerate(names):
        bag = collect(F.when(F.col("__side") == i, F.col("__val")))
        if sort_values:
            bag = F.array_sort(bag)
        aggs.append(F.transform(bag, lambda s: s["v"]).alias(name))
    return tagged.groupBy("__key").agg(*aggs).withColumnRenamed("__key", key)


def cogroup(left: DataFrame, right: DataFrame, key: str = "key", value: str = "value",
            names: Sequence[str] = ("left", "right")) -> DataFrame:
    """Co-group two ``(key, value)`` inputs: one row per key, two bags."""
    return cogroup_many([left, right], key, value, names)


def cogroup_counts(inputs: Sequence[DataFrame], key: str = "key",
                   names: Sequence[str] | None = None) -> DataFrame:
    """Sizes of a co-group's bags without building them: counts per input."""
    names = list(names or [f"count_{i}" for i in range(len(inputs))])
    tagged = None
    for i, df in enumerate(inputs):
        part = df.select(F.col(key).alias("__key"), F.lit(i).alias("__side"))
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [F.count(F.when(F.col("__side") == i, 1)).alias(n) for i, n in enumerate(names)]
    return tagged.groupBy("__key").agg(*aggs).withColumnRenamed("__key", key)


def filter_by_scalar(df: DataFrame, column: str | Column, aggregate: Column,
                     compare=lambda c, s: c == s) -> DataFrame:
    """Compare each row with one whole-table aggregate (a scalar subquery).

    The aggregate is computed with a partial step on every task; the single
    resulting value is what the rows are compared with, so no row is
    collected to the driver or shuffled by key.
    """
    col = F.col(column) if isinstance(column, str) else column
    scalar = df.agg(aggregate.alias("__s")).scalar()
    return df.where(compare(col, scalar))
