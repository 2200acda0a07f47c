"""Sinks: text lines, routed outputs and typed tables.

Outputs are folders of part files; what they promise is the multiset of lines
or rows, not the file layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.parsing import RECORD_DELIMITER


def write_lines(df: DataFrame, path: str, line: str | Column = "value",
                mode: str = "overwrite") -> None:
    """Write one text line per row (one string column) into a folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.cast("string").alias("value")).write.mode(mode).text(path)


def write_routed(df: DataFrame, paths: dict[str, str], route: str = "route",
                 line: str | Column = "value", mode: str = "overwrite") -> None:
    """Send each route's lines to its own folder, reading the input once.

    The routed rows are materialised once (persisted), then each route is a
    filter over the cached rows, so unrelated destination paths do not
    re-read or re-parse the source.
    """
    col = F.col(line) if isinstance(line, str) else line
    routed = df.select(F.col(route).alias("__route"), col.cast("string").alias("value")).persist()
    try:
        for tag, path in paths.items():
            routed.where(F.col("__route") == tag).select("value").write.mode(mode).text(path)
    finally:
        routed.unpersist()


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a typed parquet table (overwrite makes a rerun idempotent)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_day_records(df: DataFrame, path: str) -> None:
    """Write ``day, value`` rows as raw record files in one folder per day.

    Small days end up in one file each and large ones are spread over tasks.
    """
    values = df.select("day", F.col("value").cast("string").alias("value")).hint("rebalance", "day")
    (values.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("lineSep", RECORD_DELIMITER).partitionBy("day").text(path))


def write_panes(lines: DataFrame, path: str, shards: int = 1, line: str = "value") -> None:
    """Write one firing's pane lines as ``shards`` files.

    ``repartition`` (not ``coalesce``) keeps the upstream stateful stage
    parallel and only the final write narrow.
    """
    lines.select(F.col(line).cast("string").alias("value")).repartition(shards) \
         .write.mode("overwrite").text(path)
