"""Event-time windows and batching within windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import work_root


def with_timestamps(df: DataFrame, expr: Column | None = None, name: str = "ts") -> DataFrame:
    """Set each row's event time from an expression (default: the query's clock).

    ``current_timestamp()`` is constant within one query, so the default puts
    every row at the same instant.
    """
    return df.withColumn(name, (expr if expr is not None else F.current_timestamp()).cast("timestamp"))


def tumbling_windows(df: DataFrame, ts: str = "ts", length: str = "1 second",
                     start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """Assign epoch-aligned, half-open [start, start + length) windows."""
    w = F.window(F.col(ts), length)
    out = df.withColumn(start, w.start)
    return out.withColumn(end, w.end) if end else out


def batch_sizes(counts: DataFrame, count: str, batch_size: int, out: str = "size") -> DataFrame:
    """Sizes of batches of up to ``batch_size`` for groups of ``count`` rows.

    A group of c rows has floor(c / n) batches of n and one of c mod n when
    that is positive.  Only counts are needed, so the rows themselves are
    never sorted or gathered: a hot group costs one row here.
    """
    n = F.lit(int(batch_size))
    idx = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count) - 1) / n).cast("bigint")))
    keys = [c for c in counts.columns if c != count]
    exploded = counts.where(F.col(count) > 0).select(*keys, count, idx.alias("__i"))
    return exploded.select(*keys, F.least(n, F.col(count) - F.col("__i") * n).cast("int").alias(out))


def group_into_batches(df: DataFrame, keys: list[str], order: str, batch_size: int,
                       value: str | None = None, batch_no: str = "batch_no",
                       members: str = "members") -> DataFrame:
    """Cut each group, in ascending ``order``, into consecutive batches.

    Batch b holds ranks (b-1)*n+1 .. b*n; the last may be short.  Returns one
    row per batch with its members in ascending order.

    ``order`` may have any sortable type and must be unique within a group.
    Rows are dealt by ranges of key and order, so a hot group spreads over many
    partitions.  Only the first group of a range can have begun in an earlier
    one, so the table of continued groups has at most one row per partition and
    is broadcast at any size of the input.  With it a continued row's place
    tells its batch.  The other rows, and those that fill the last batch of a
    group's first range, are numbered together.  The ranges are checkpointed,
    since they may be cut elsewhere on a second run.
    """
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order) \
        .withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}).checkpoint()
    runs = ranged.groupBy(*keys, "__part").agg(F.min("__at").alias("__start"), F.count(F.lit(1)).alias("__n"))
    parts = Window.partitionBy(*keys).orderBy("__part")
    continued = runs.select(*[F.col(k).alias(f"__key_{k}") for k in keys], F.col("__part").alias("__key___part"), "__start",
                            F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
                            F.first("__n").over(parts).alias("__first")).where(F.col("__before").isNotNull())
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in (*keys, "__part")]
    batch = F.floor((F.col("__before") + F.col("__at") - F.col("__start")) / batch_size)
    known = F.when(batch > F.floor((F.col("__first") - 1) / batch_size), batch)
    placed = ranged.join(F.broadcast(continued), same, "left").select(*df.columns, known.alias("__known"))
    rank = F.row_number().over(Window.partitionBy(*keys, "__known").orderBy(order))
    numbered = placed.withColumn(batch_no, (F.coalesce("__known", F.floor((rank - 1) / batch_size)) + 1).cast("int"))
    # A batch has one value of __known; naming it keeps the rows where they were numbered.
    return numbered.groupBy(*keys, "__known", batch_no).agg(F.sort_array(F.collect_list(value or order)).alias(members)).drop("__known")
