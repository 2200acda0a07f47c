"""Rendering of results as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_values(value: str | Column) -> Column:
    """One decimal line per number; doubles print as Java does (5.0, 1.0E7)."""
    return _col(value).cast("string")


def render_pairs(key: str | Column, value: str | Column, sep: str = ": ") -> Column:
    """``key<sep>value``: 'key: value' for aggregates, 'key : value' for merges."""
    return F.concat(_col(key), F.lit(sep), _col(value).cast("string"))


def render_groups(key: str | Column, *arrays: str | Column, sep: str = " : ") -> Column:
    """``key : [a, b] : [c]`` with ``[]`` for an empty bag."""
    parts = [_col(key)] + [_col(a).cast("string") for a in arrays]
    return F.concat_ws(sep, *parts)
