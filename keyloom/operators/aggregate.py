"""Global and per-key aggregates, all with a map-side partial step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_global(df: DataFrame, n: str = "n", out: str = "total") -> DataFrame:
    """Sum of all rows as a 64-bit integer; empty input gives one row, 0."""
    return df.agg(F.coalesce(F.sum(F.col(n).cast("bigint")), F.lit(0).cast("bigint")).alias(out))


def max_global(df: DataFrame, n: str = "n", out: str = "max") -> DataFrame:
    """Maximum of all rows (NULL when empty)."""
    return df.agg(F.max(n).alias(out))


def sum_per_key(df: DataFrame, key: str = "key", n: str = "value", out: str = "total") -> DataFrame:
    """Sum per key as a 64-bit integer, never wrapping."""
    return df.groupBy(key).agg(F.sum(F.col(n).cast("bigint")).alias(out))


def mean_per_key(df: DataFrame, key: str = "key", n: str = "value", out: str = "mean") -> DataFrame:
    """Mean per key: exact integer sum over count, one double division."""
    return df.groupBy(key).agg(
        (F.sum(F.col(n).cast("bigint")).cast("double") / F.count(n).cast("double")).alias(out))
