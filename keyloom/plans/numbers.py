"""Jobs over integer record files (the number_files table).

A body's records are the pieces that end in comma + LF, plus a nonempty
rest after the last delimiter.  A record is valid when it is an optional sign
and ASCII digits within the 32-bit range.  Copies of a file (same file_id)
count once; copies under other ids count.  Arithmetic is 64-bit and never
wraps.

Row-level jobs remove copies on the (id, path, body) rows and then explode
records.  The per-file and global reports never move bodies at all: each
raw row is reduced to its per-file figures with array functions inside the
scan stage, and only those few small rows are de-duplicated and summed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parsing import int32_value, split_records
from keyloom.functions.render import render_values
from keyloom.operators.aggregate import sum_global
from keyloom.operators.custom import reduce_custom as reduce_rows
from keyloom.operators.ingest import ingest_ints, ingest_records, require_valid
from keyloom.operators.route import parity_route
from keyloom.operators.transform import add_parameter, filter_even
from keyloom.session import fresh_dir, table_path
from keyloom.sources import number_files
from keyloom.sources.sinks import write_day_records, write_lines, write_routed, write_table
from keyloom.sources.tables import distinct_copies, read_table
from keyloom.sources.text import read_day_records, read_records

DEFAULT_ADDER = 10


def records(files: DataFrame) -> DataFrame:
    """Files -> one row per record: ``file_id, path, record_no, record, value, valid``."""
    return ingest_records(files, "body")


def valid_records(spark: SparkSession, tables_dir: str, columns=("file_id", "body")) -> DataFrame:
    return records(number_files(spark, tables_dir, columns)).where("valid")


FIGURES = ("records", "valid", "total", "even_records", "even_total", "odd_records", "odd_total")


def figures_per_file(files: DataFrame, body: str = "body") -> DataFrame:
    """Record counts and sums per file, computed without moving bodies.

    Records are exploded inside the scan stage and aggregated per
    (file_id, path) with a map-side partial step, so only a few numbers per
    file cross the shuffle.  Redelivered copies of a file add exact
    multiples of its figures; every copy has exactly one first record, so
    dividing by the number of first records removes them.  An empty body
    still yields its file with zeros.
    """
    recs = files.where(F.col(body).isNotNull()).select(
        "file_id", "path", F.posexplode_outer(split_records(body)).alias("pos", "record"))
    v = int32_value("record")
    even = F.pmod(v, F.lit(2)) == 0
    zero = F.lit(0).cast("bigint")
    sums = recs.groupBy("file_id", "path").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("copies"),
        F.count("pos").alias("records"),
        F.count(v).alias("valid"),
        F.coalesce(F.sum(v), zero).alias("total"),
        F.count(F.when(even, 1)).alias("even_records"),
        F.coalesce(F.sum(F.when(even, v)), zero).alias("even_total"),
        F.count(F.when(~even, 1)).alias("odd_records"),
        F.coalesce(F.sum(F.when(~even, v)), zero).alias("odd_total"))
    return sums.select("file_id", "path",
                       *[F.expr(f"{c} div greatest(copies, 1)").alias(c) for c in FIGURES])


def file_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct file with a body: its record counts and sums."""
    return figures_per_file(read_table(spark, tables_dir, "number_files", ("file_id", "path", "body")))


def even_plus_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even valid records plus 10: ``file_id, record_no, value BIGINT``."""
    recs = filter_even(valid_records(spark, tables_dir), "value")
    return add_parameter(recs, "value", 10).select("file_id", "record_no", "value")


def offset_numbers(spark: SparkSession, tables_dir: str, adder: int = DEFAULT_ADDER) -> DataFrame:
    """Every valid record plus a signed parameter: ``file_id, record_no, value BIGINT``."""
    recs = valid_records(spark, tables_dir)
    return add_parameter(recs, "value", adder).select("file_id", "record_no", "value")


def number_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of all valid records: exactly one row, 0 when there are none."""
    return sum_global(file_figures(spark, tables_dir), "total", "total")


def split_numbers_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record with its route, 'even' or 'odd'."""
    recs = valid_records(spark, tables_dir)
    return recs.select("file_id", "record_no", "value", parity_route("value").alias("route"))


def land_number_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of valid records: ``file_id, path, record_no, value INT``."""
    recs = valid_records(spark, tables_dir, ("file_id", "path", "body"))
    return recs.select("file_id", "path", "record_no", "value")


def number_record_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with a body: valid and invalid record counts."""
    figs = file_figures(spark, tables_dir)
    return figs.select("file_id", "path", "valid",
                       (F.col("records") - F.col("valid")).cast("bigint").alias("invalid"))


def number_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with at least one valid record: record count and 64-bit sum."""
    figs = file_figures(spark, tables_dir)
    return figs.where(F.col("valid") > 0).select("file_id", F.col("valid").alias("records"), "total")


def parity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of even and of odd records: exactly two rows."""
    figs = file_figures(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    sums = figs.agg(*[F.coalesce(F.sum(c), zero).alias(c)
                      for c in ("even_records", "even_total", "odd_records", "odd_total")])
    both = F.array(
        F.struct(F.lit("even").alias("route"), F.col("even_records").alias("records"),
                 F.col("even_total").alias("total")),
        F.struct(F.lit("odd").alias("route"), F.col("odd_records").alias("records"),
                 F.col("odd_total").alias("total")))
    return sums.select(F.inline(both))


def reduce_custom(spark: SparkSession, tables_dir: str,
                  reducer: Callable[[Any, Any], Any] = np.add, identity: Any = 0,
                  result_type: str = "bigint") -> DataFrame:
    """A user reducer over all valid records, run with per-task partials."""
    recs = valid_records(spark, tables_dir).select(F.col("value").cast("bigint").alias("value"))
    return reduce_rows(recs, "value", reducer, identity, result_type, "result")


def compact_number_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record files merged per day of writing, read back: ``day, value``."""
    return run_compact_number_files(spark, table_path(tables_dir, "number_files"), fresh_dir(spark, "number-days"))


# --- whole jobs -------------------------------------------------------------


def files_from(spark: SparkSession, input_path: str, input_format: str = "table") -> DataFrame:
    """Record files as ``file_id, path, body`` rows.

    ``table``: a parquet table with those columns (copies removed).
    ``files``: raw record files (a folder or glob), one row per file, with
    the id derived from the file's path.
    """
    if input_format == "table":
        return distinct_copies(spark.read.parquet(input_path).select("file_id", "path", "body"))
    whole = spark.read.text(input_path, wholetext=True)
    path = F.input_file_name()
    return whole.select(F.xxhash64(path).alias("file_id"), path.alias("path"),
                        F.col("value").alias("body"))


def file_records(spark: SparkSession, input_path: str) -> DataFrame:
    """Parsed records of raw files, which are split between tasks; so ``record_no`` is null."""
    path = F.input_file_name()
    recs = read_records(spark, input_path).select(F.xxhash64(path).alias("file_id"), path.alias("path"),
                                                  F.lit(None).cast("int").alias("record_no"), F.col("value").alias("record"))
    return ingest_ints(recs, "record", "value")


def _records_for_job(spark, input_path, input_format, quarantine_path, strict):
    recs = file_records(spark, input_path) if input_format == "files" else records(files_from(spark, input_path))
    if strict:
        desc = F.concat_ws(" ", F.lit("file_id"), F.col("file_id").cast("string"),
                           F.lit("record_no"), F.col("record_no").cast("string"))
        return require_valid(recs, desc), None
    recs = recs.persist()
    if quarantine_path:
        write_table(recs.where(~F.col("valid")).select("file_id", "path", "record_no", "record",
                                                       "reason"), quarantine_path)
    return recs.where("valid"), recs


def run_offset_numbers(spark: SparkSession, input_path: str, output_path: str,
                       adder: int = DEFAULT_ADDER, quarantine_path: str | None = None,
                       strict: bool = False, even_only: bool = False,
                       input_format: str = "table") -> DataFrame:
    """Whole job: add ``adder`` to every valid record; one decimal line each.

    ``even_only`` keeps only even records first (the even-plus-ten job).
    Bad records go to ``quarantine_path`` with file_id and record_no; with
    ``strict`` the first bad record fails the job instead.
    """
    good, cached = _records_for_job(spark, input_path, input_format, quarantine_path, strict)
    if even_only:
        good = filter_even(good, "value")
    out = add_parameter(good, "value", adder).select("file_id", "record_no", "value")
    write_lines(out, output_path, render_values("value"))
    if cached is not None:
        cached.unpersist()
    return out


def run_even_plus_ten(spark: SparkSession, input_path: str, output_path: str,
                      quarantine_path: str | None = None, strict: bool = False,
                      input_format: str = "table") -> DataFrame:
    """Whole job: keep even records, add 10, write one decimal line each."""
    return run_offset_numbers(spark, input_path, output_path, 10, quarantine_path, strict,
                              even_only=True, input_format=input_format)


def run_number_total(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str | None = None, strict: bool = False,
                     input_format: str = "table") -> DataFrame:
    """Whole job: the grand total as one decimal line (0 for no records)."""
    good, cached = _records_for_job(spark, input_path, input_format, quarantine_path, strict)
    total = sum_global(good, "value", "total")
    write_lines(total.coalesce(1), output_path, render_values("total"))
    if cached is not None:
        cached.unpersist()
    return total


def run_split_numbers_by_parity(spark: SparkSession, input_path: str, even_path: str,
                                odd_path: str, quarantine_path: str | None = None,
                                strict: bool = False, input_format: str = "table") -> DataFrame:
    """Whole job: even values to one folder, odd values to another.

    The input is scanned and parsed once; all outputs are written from the
    cached records.
    """
    good, cached = _records_for_job(spark, input_path, input_format, quarantine_path, strict)
    routed = good.select("file_id", "record_no", "value", parity_route("value").alias("route"))
    write_routed(routed, {"even": even_path, "odd": odd_path}, "route", render_values("value"))
    if cached is not None:
        cached.unpersist()
    return routed


def run_land_number_records(spark: SparkSession, input_path: str, table_path: str,
                            quarantine_path: str, input_format: str = "table") -> None:
    """Write the typed record table and the quarantine; reruns overwrite."""
    recs = records(files_from(spark, input_path, input_format)).persist()
    try:
        write_table(recs.where("valid").select("file_id", "path", "record_no", "value"), table_path)
        write_table(recs.where(~F.col("valid")).select("file_id", "path", "record_no", "record",
                                                       "reason"), quarantine_path)
    finally:
        recs.unpersist()


def run_compact_number_files(spark: SparkSession, input_path: str, output_path: str,
                             quarantine_path: str | None = None) -> DataFrame:
    """Whole job: merge small record files into clean ones per UTC day of writing.

    Reruns overwrite.  Returns the written files, read record by record.
    """
    files = distinct_copies(spark.read.parquet(input_path).select("file_id", "written_at", "body"))
    recs = records(files)
    if quarantine_path:
        recs = recs.persist()
        write_table(recs.where(~F.col("valid")).select("file_id", "record_no", "record", "reason"), quarantine_path)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    write_day_records(recs.where("valid").select(day.alias("day"), "value"), output_path)
    recs.unpersist()
    return read_day_records(spark, output_path).select("day", F.col("value").cast("int").alias("value"))
