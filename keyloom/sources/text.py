"""Readers for plain text inputs and generated sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parsing import RECORD_DELIMITER


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob; blank lines kept.

    Lines end at LF, CR or CRLF.  The text source splits large files, so a
    single big file still spreads over many tasks.
    """
    return spark.read.text(path)


def read_records(spark: SparkSession, path: str, delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """One row (``value``) per record ended by a multi-character delimiter.

    A nonempty rest after the last delimiter is one more record.
    """
    return spark.read.option("lineSep", delimiter).text(path)


def read_day_records(spark: SparkSession, path: str) -> DataFrame:
    """Records written by ``sinks.write_day_records``: ``value, day``; large files are split."""
    recs = read_records(spark, path)
    day = F.col("day") if "day" in recs.columns else F.lit(None)  # no records, no folders of days
    return recs.select("value", day.cast("date").alias("day"))


def generate_sequence(spark: SparkSession, start: int, end: int,
                      num_partitions: int | None = None) -> DataFrame:
    """A bounded range ``start <= value < end`` as ``value BIGINT``."""
    return spark.range(start, end, numPartitions=num_partitions).select(F.col("id").alias("value"))
