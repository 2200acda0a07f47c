"""Routing: first-match keyword rules, N-way partitions, fan-out and union."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keyword rules, in order: the first rule whose word occurs in the line wins.
# Tests are case-sensitive substring tests anywhere in the line.
DEFAULT_KEYWORD_RULES = (("God", "good"), ("Jesus", "good"), ("Judas", "bad"))


def keyword_route(line: str | Column, rules: Sequence[tuple[str, str]] = DEFAULT_KEYWORD_RULES) -> Column:
    """The tag of the first rule whose keyword the line contains, else NULL."""
    col = F.col(line) if isinstance(line, str) else line
    expr = None
    for word, tag in rules:
        cond = col.contains(word)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr if expr is not None else F.lit(None).cast("string")


def route_by_keyword(df: DataFrame, line: str = "line",
                     rules: Sequence[tuple[str, str]] = DEFAULT_KEYWORD_RULES,
                     route: str = "route", keep_unmatched: bool = False) -> DataFrame:
    """Tag each line by the first matching rule; unmatched lines are dropped."""
    tagged = df.withColumn(route, keyword_route(line, rules))
    return tagged if keep_unmatched else tagged.where(F.col(route).isNotNull())


def parity_route(n: str | Column) -> Column:
    """'even' or 'odd' by mathematical modulo, so -1 is odd and 0 even."""
    col = F.col(n) if isinstance(n, str) else n
    return F.when(F.pmod(col, F.lit(2)) == 0, "even").otherwise("odd")


def partition_by(df: DataFrame, index: Column, num_partitions: int, out: str = "partition") -> DataFrame:
    """Put every row in exactly one of ``num_partitions`` logical outputs.

    ``index`` is a user expression; an index outside [0, n) fails the job.
    This is a logical split into outputs, unrelated to ``repartition``.
    """
    checked = F.when(index.between(0, num_partitions - 1), index).otherwise(
        F.raise_error(F.concat(F.lit("partition index out of range: "), index.cast("string"))))
    return df.withColumn(out, checked.cast("int"))


def fan_out(df: DataFrame, key: str, fields: Sequence[str], tag: str = "tag",
            value: str = "value") -> DataFrame:
    """Turn each row into one ``(other columns, tag, value)`` row per field.

    ``key`` and every column not in ``fields`` are carried on each output row.
    """
    ids = [c for c in df.columns if c not in fields]
    if key not in ids:
        raise ValueError(f"key column {key!r} must not be one of the fanned-out fields")
    return df.unpivot(ids, list(fields), tag, value)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union of same-shaped DataFrames by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
