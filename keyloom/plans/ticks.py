"""Jobs over keyed, timestamped ticks (the seq_ticks table).

Copies of a tick (same tick_id) count once and ticks without a time are
left out.  ``ts`` is the event time and, for panes, the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.render import render_values
from keyloom.operators.panes import timed_panes
from keyloom.operators.transform import with_key
from keyloom.operators.windows import (batch_sizes, group_into_batches, tumbling_windows,
                                       with_timestamps)
from keyloom.sources import generate_sequence, seq_ticks
from keyloom.sources.tables import distinct_copies, read_table
from keyloom.sources.sinks import write_lines, write_table

BATCH_SIZE = 100
WINDOW = "1 second"
PANE_DELAY_SECONDS = 600


def timed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ticks with a time: ``tick_id, source, ts``."""
    return seq_ticks(spark, tables_dir, ("tick_id", "source", "ts")).where(F.col("ts").isNotNull())


def tick_window_counts(spark: SparkSession, tables_dir: str, length: str = WINDOW) -> DataFrame:
    """Ticks per source and tumbling window of event time."""
    ticks = tumbling_windows(timed_ticks(spark, tables_dir), "ts", length)
    return ticks.groupBy("source", "window_start", "window_end").agg(F.count(F.lit(1)).alias("ticks"))


def tick_batch_sizes(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE,
                     length: str = WINDOW) -> DataFrame:
    """Sizes of the batches of up to ``batch_size`` per source and window.

    Built from per-window counts alone (pre-aggregated on every task), so a
    hot source never gathers its rows in one place.
    """
    ticks = tumbling_windows(timed_ticks(spark, tables_dir), "ts", length, end=None)
    counts = ticks.groupBy("source", "window_start").agg(F.count(F.lit(1)).alias("c"))
    return batch_sizes(counts, "c", batch_size, "size")


def window_batch_sizes_by_key(spark: SparkSession, tables_dir: str, key: str | None = None,
                              constant: str = "000", length: str = "1 hour",
                              batch_size: int = BATCH_SIZE) -> DataFrame:
    """Sizes of the batches of ticks per key and window: ``key, window_start, size``.

    ``key`` names a column of the ticks; without it all ticks have the key
    ``constant``.
    """
    columns = dict.fromkeys(("tick_id", "ts", *([key] if key else [])))
    ticks = seq_ticks(spark, tables_dir, tuple(columns)).where(F.col("ts").isNotNull())
    keyed = ticks.select((F.col(key).cast("string") if key else F.lit(constant)).alias("key"), "ts")
    counts = tumbling_windows(keyed, "ts", length, end=None).groupBy("key", "window_start") \
        .agg(F.count(F.lit(1)).alias("c"))
    return batch_sizes(counts, "c", batch_size, "size")


def tick_batches(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE,
                 length: str = WINDOW) -> DataFrame:
    """Batches of up to ``batch_size`` ticks per source and window, by tick_id."""
    ticks = tumbling_windows(timed_ticks(spark, tables_dir), "ts", length, end=None)
    return group_into_batches(ticks, ["source", "window_start"], "tick_id", batch_size,
                              "tick_id", "batch_no", "tick_ids")


def tick_timed_panes(spark: SparkSession, tables_dir: str,
                     delay_seconds: float = PANE_DELAY_SECONDS) -> DataFrame:
    """Per source, panes that open at a tick and close ``delay`` later.

    Copies of a tick are removed inside the per-time grouping of the pane
    job rather than by a separate shuffle.
    """
    ticks = read_table(spark, tables_dir, "seq_ticks", ("tick_id", "source", "ts")) \
        .where(F.col("ts").isNotNull())
    return timed_panes(ticks, "source", "ts", delay_seconds, {"tick_ids": "tick_id"},
                       distinct_by="tick_id")


def hourly_from(ticks: DataFrame) -> DataFrame:
    """Distinct ticks -> one row per source and UTC hour from its first to its last tick.

    Ticks are reduced to one row per source and hour on every task, so a busy
    source costs no more than its hours.  An hour without ticks repeats the
    last value before it; long gaps are filled a thousand hours at a time.
    """
    timed = tumbling_windows(ticks.where("ts IS NOT NULL AND seq IS NOT NULL"), "ts", "1 hour", end=None)
    at = F.struct("ts", "tick_id", "seq")
    hours = timed.groupBy("source", "window_start").agg(
        F.count(F.lit(1)).alias("ticks"), F.min(at)["seq"].alias("first_value"), F.max("seq").alias("highest"),
        F.min("seq").alias("lowest"), F.max(at)["seq"].alias("last_value"))
    start = F.unix_seconds("window_start")
    following = F.lead(start).over(Window.partitionBy("source").orderBy("window_start"))
    spans = hours.withColumn("n", F.coalesce(F.floor((following - start) / 3600), F.lit(1)))
    parts = spans.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(1000).cast("bigint"))))
    filled = parts.withColumn("i", F.explode(F.sequence("part", F.least(F.col("part") + 999, F.col("n") - 1))))
    seen = F.col("i") == 0
    return filled.select("source", F.timestamp_seconds(start + F.col("i") * 3600).alias("hour"),
                         F.when(seen, F.col("ticks")).otherwise(F.lit(0)).alias("ticks"),
                         *[F.when(seen, F.col(c)).otherwise(F.col("last_value")).cast("bigint").alias(c)
                           for c in ("first_value", "highest", "lowest", "last_value")])


def source_hourly_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source an hourly series without holes: ticks, first, highest, lowest and last value."""
    return hourly_from(seq_ticks(spark, tables_dir))


def run_source_hourly_values(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Whole job: write the hourly series of all sources, sorted by source and hour."""
    ticks = distinct_copies(spark.read.parquet(input_path).select("tick_id", "source", "seq", "ts"))
    write_table(hourly_from(ticks).repartitionByRange("source", "hour").sortWithinPartitions("source", "hour"), table_path)
    return spark.read.parquet(table_path)


def window_batch_sizes(spark: SparkSession, start: int = 1, end: int = 10000, key: str = "000",
                       batch_size: int = BATCH_SIZE, length: str = WINDOW,
                       timestamp=None) -> DataFrame:
    """Batch sizes over a generated sequence: the bounded windowed-batching job.

    Values ``start <= v < end`` get one key and an event time from
    ``timestamp`` (a column expression over ``value``; default the query's
    clock, which puts every value in one window), fall into tumbling windows
    and are cut into batches of up to ``batch_size``; one row per batch with
    its size.
    """
    seq = generate_sequence(spark, start, end)
    timed = with_key(with_timestamps(seq, timestamp), key, "key")
    counts = tumbling_windows(timed, "ts", length, end=None).groupBy("key", "window_start") \
        .agg(F.count(F.lit(1)).alias("c"))
    return batch_sizes(counts, "c", batch_size, "size")


def run_window_batch_sizes(spark: SparkSession, output_path: str, **kwargs) -> DataFrame:
    """Whole job: write each batch size as one decimal line."""
    sizes = window_batch_sizes(spark, **kwargs)
    write_lines(sizes, output_path, render_values("size"))
    return sizes
