"""Per-row transforms over integer columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_even(df: DataFrame, n: str = "n") -> DataFrame:
    """Keep rows whose value is even (zero and negative evens included)."""
    return df.where(F.pmod(F.col(n), F.lit(2)) == 0)


def add_parameter(df: DataFrame, n: str = "n", adder: int = 10, out: str | None = None) -> DataFrame:
    """Add a signed run-time parameter as 64-bit arithmetic, never wrapping."""
    return df.withColumn(out or n, F.col(n).cast("bigint") + F.lit(int(adder)).cast("bigint"))


def add_constant(df: DataFrame, n: str = "n", out: str | None = None) -> DataFrame:
    """Add 10 to every row (64-bit result)."""
    return add_parameter(df, n, 10, out)


def with_key(df: DataFrame, key: Column | str = "000", name: str = "key") -> DataFrame:
    """Attach a key column: a literal string or any column expression."""
    col = key if isinstance(key, Column) else F.lit(key)
    return df.withColumn(name, col)
