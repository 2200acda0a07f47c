"""Readers for the raw input tables.

Each reader selects only the columns its callers need, so the parquet scan
reads just those columns, and removes redelivered copies.  In every raw table
two rows with the same id are exact copies, so removing copies is a plain
``distinct`` over the selected columns: a hash aggregate with a map-side
partial step, partitioned by a hash of the whole row, which spreads evenly
however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one parquet table of a table folder, pruned to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def distinct_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows (redelivered copies)."""
    return df.distinct()


def keyed_lines(spark: SparkSession, base_dir: str,
                columns: Sequence[str] = ("line_id", "path", "line_no", "line")) -> DataFrame:
    """``key,value`` text lines, one row per distinct line_id."""
    return distinct_copies(read_table(spark, base_dir, "keyed_lines", columns))


def contact_lines(spark: SparkSession, base_dir: str, kind: str,
                  columns: Sequence[str] = ("line_id", "path", "line_no", "line")) -> DataFrame:
    """``name,email`` (kind 'email') or ``name,phone`` (kind 'phone') lines."""
    table = {"email": "email_lines", "phone": "phone_lines"}[kind]
    return distinct_copies(read_table(spark, base_dir, table, columns))


def text_files(spark: SparkSession, base_dir: str,
               columns: Sequence[str] = ("file_id", "path", "body")) -> DataFrame:
    """Whole text files, one row per distinct file_id."""
    return distinct_copies(read_table(spark, base_dir, "text_files", columns))


def number_files(spark: SparkSession, base_dir: str,
                 columns: Sequence[str] = ("file_id", "path", "body")) -> DataFrame:
    """Integer record files, one row per distinct file_id."""
    return distinct_copies(read_table(spark, base_dir, "number_files", columns))


def txn_messages(spark: SparkSession, base_dir: str,
                 columns: Sequence[str] = ("message_id", "publish_time", "payload")) -> DataFrame:
    """Transaction messages, one row per distinct message_id.

    ``attributes`` is never read: the jobs do not use it, and a map column
    cannot take part in the copy removal.
    """
    return distinct_copies(read_table(spark, base_dir, "txn_messages", columns))


def seq_ticks(spark: SparkSession, base_dir: str,
              columns: Sequence[str] = ("tick_id", "source", "seq", "ts")) -> DataFrame:
    """Keyed, timestamped sequence values, one row per distinct tick_id."""
    return distinct_copies(read_table(spark, base_dir, "seq_ticks", columns))
