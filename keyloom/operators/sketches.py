"""Approximate distinct counts, heavy keys and quantiles.

All three merge small per-task summaries instead of moving rows: HyperLogLog
sketches for distinct counts, exact per-key counts pre-aggregated on every
task for heavy keys, and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers give about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct_by_group(df: DataFrame, value: str, group: str,
                             out: str = "distinct_keys") -> DataFrame:
    """Estimated distinct values per group, plus a NULL-group row for all rows.

    A group with null values only has an estimate of 0.

    One pass builds one HLL sketch per group; the overall estimate is the
    union of those sketches.  Both outputs read the same per-group
    aggregation, whose exchange the planner reuses, so the data is not
    shuffled twice.  The
    sketch library skips empty strings, so values get a one-character prefix
    that keeps '' countable without changing which values are distinct.
    """
    tagged = F.concat(F.lit("k"), F.col(value))
    per_group = (df.groupBy(group).agg(F.hll_sketch_agg(tagged, HLL_LG_K).alias("sk")))
    groups = per_group.select(F.col(group), F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("double").alias(out))
    total = per_group.agg(F.hll_union_agg("sk", True).alias("sk")).select(
        F.lit(None).cast(df.schema[group].dataType).alias(group),
        F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("double").alias(out))
    return groups.unionByName(total)


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, out: str = "est_lines") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact: each task pre-aggregates its rows per key, so only one
    small row per key and task is shuffled; the total is a scalar subquery
    over those counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = counts.agg(F.sum(out)).scalar()
    return (counts.where(F.col(out) >= F.lit(share) * total)
                  .select(key, F.col(out).cast("double").alias(out)))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], group: str | None = None,
                     out: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy of the row count) as rows.

    Returns ``[group,] q, out`` with one row per quantile.
    """
    qs = [float(q) for q in qs]
    agg = F.percentile_approx(F.col(value), qs, accuracy).alias("__qv")
    grouped = df.groupBy(group).agg(agg) if group else df.agg(agg).where(F.col("__qv").isNotNull())
    keys = [group] if group else []
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__qv").alias("v"))
    return (grouped.select(*keys, F.explode(zipped).alias("__z"))
                   .select(*keys, F.col("__z.q").alias("q"), F.col("__z.v").alias(out)))
