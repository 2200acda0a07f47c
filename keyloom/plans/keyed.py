"""Jobs over ``key,value`` lines with integer values (the keyed_lines table).

A line loses its trailing commas and is split at every comma; it needs two
fields.  Field 1 is the key (exact text: case and spaces matter, '' is a
key) and field 2 a 32-bit integer.  Copies of a line (same line_id) count
once.  Totals are 64-bit and never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.render import render_pairs
from keyloom.operators.aggregate import mean_per_key, sum_per_key
from keyloom.operators.custom import CombineFn, MeanFn, combine_custom as combine_per_key
from keyloom.operators.ingest import ingest_int_pairs, ingest_pairs, require_valid
from keyloom.operators.sketches import approx_distinct_by_group, heavy_keys
from keyloom.sources import contact_lines, keyed_lines as read_keyed_lines
from keyloom.sources.text import read_lines
from keyloom.sources.sinks import write_lines, write_table
from keyloom.sources.tables import distinct_copies, read_table

LINE_COLUMNS = ("line_id", "path", "line_no", "line")


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines -> lines with ``key``, ``value INT``, ``valid`` and ``reason``."""
    return ingest_int_pairs(lines, "line", "key", "value")


def valid_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct lines of the keyed_lines table as ``(line_id, key, value)``."""
    parsed = parse_keyed_lines(read_keyed_lines(spark, tables_dir, ("line_id", "line")))
    return parsed.where("valid").select("line_id", "key", "value")


def keyed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the integer values per key (``key, total BIGINT``)."""
    return sum_per_key(valid_pairs(spark, tables_dir), "key", "value", "total")


def keyed_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the integer values per key: exact sum / count, unrounded."""
    return mean_per_key(valid_pairs(spark, tables_dir), "key", "value", "mean")


def land_keyed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of valid lines: ``line_id, path, line_no, key, value INT``."""
    parsed = parse_keyed_lines(read_keyed_lines(spark, tables_dir, LINE_COLUMNS))
    return parsed.where("valid").select("line_id", "path", "line_no", "key", "value")


def combine_custom(spark: SparkSession, tables_dir: str, fn: CombineFn | None = None,
                   result_type: str = "double") -> DataFrame:
    """A user mergeable aggregate per key, shown with a (sum, count) mean."""
    return combine_per_key(valid_pairs(spark, tables_dir), "key", "value", fn or MeanFn(),
                           result_type, "result")


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per path and overall (the NULL-path row).

    Copies of a line carry the same key, so they need not be removed first:
    the scan feeds the sketches directly.
    """
    raw = read_table(spark, tables_dir, "keyed_lines", ("path", "line"))
    parsed = parse_keyed_lines(raw).withColumn("key", F.when(F.col("valid"), F.col("key")))
    return approx_distinct_by_group(parsed, "key", "path", "distinct_keys")


def approx_top_keys(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the valid distinct lines, with counts."""
    return heavy_keys(valid_pairs(spark, tables_dir), "key", share, "est_lines")


def pair_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid distinct line counts per table and path.

    The keyed table needs an integer value; contact values may be any text.
    """
    keyed = parse_keyed_lines(read_keyed_lines(spark, tables_dir, ("line_id", "path", "line")))
    parts = [keyed.select(F.lit("keyed").alias("source"), "path", "valid")]
    for kind in ("email", "phone"):
        lines = contact_lines(spark, tables_dir, kind, ("line_id", "path", "line"))
        parts.append(ingest_pairs(lines).select(F.lit(kind).alias("source"), "path", "valid"))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.groupBy("source", "path").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"))


# --- whole jobs -------------------------------------------------------------


def lines_from(spark: SparkSession, input_path: str, input_format: str = "table") -> DataFrame:
    """Pair lines as ``line_id, path, line_no, line``.

    ``table``: a parquet table with those columns (copies removed).
    ``text``: plain text files (a file, folder or glob), one row per line;
    every line is its own record, identified by a generated id.
    """
    if input_format == "table":
        return distinct_copies(spark.read.parquet(input_path).select(*LINE_COLUMNS))
    return read_lines(spark, input_path).select(
        F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("path"),
        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def _read_lines_table(spark: SparkSession, input_path: str, input_format: str = "table") -> DataFrame:
    return lines_from(spark, input_path, input_format)


def _run_keyed(spark: SparkSession, input_path: str, output_path: str,
               quarantine_path: str | None, strict: bool, aggregate,
               input_format: str = "table") -> DataFrame:
    parsed = parse_keyed_lines(_read_lines_table(spark, input_path, input_format))
    if strict:
        good = require_valid(parsed, F.concat_ws(" ", F.lit("line_id"), F.col("line_id").cast("string"),
                                                 F.col("line")))
    else:
        parsed = parsed.persist()
        if quarantine_path:
            write_table(parsed.where(~F.col("valid"))
                        .select("line_id", "path", "line_no", "line", "reason"), quarantine_path)
        good = parsed.where("valid")
    result = aggregate(good)
    write_lines(result, output_path, render_pairs(result.columns[0], result.columns[1], ": "))
    if not strict:
        parsed.unpersist()
    return result


def run_keyed_totals(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str | None = None, strict: bool = False,
                     input_format: str = "table") -> DataFrame:
    """Whole job: 'key: total' lines from a keyed-lines table.

    Bad lines go to ``quarantine_path`` (line_id, path, line_no, line,
    reason); with ``strict`` the first bad line fails the job instead.
    """
    return _run_keyed(spark, input_path, output_path, quarantine_path, strict,
                      lambda d: sum_per_key(d, "key", "value", "total"), input_format)


def run_keyed_means(spark: SparkSession, input_path: str, output_path: str,
                    quarantine_path: str | None = None, strict: bool = False,
                    input_format: str = "table") -> DataFrame:
    """Whole job: 'key: mean' lines, doubles printed as Java prints them."""
    return _run_keyed(spark, input_path, output_path, quarantine_path, strict,
                      lambda d: mean_per_key(d, "key", "value", "mean"), input_format)


def run_land_keyed_pairs(spark: SparkSession, input_path: str, table_path: str,
                         quarantine_path: str) -> None:
    """Write the typed table and the quarantine; a rerun overwrites, never duplicates."""
    parsed = parse_keyed_lines(_read_lines_table(spark, input_path)).persist()
    try:
        write_table(parsed.where("valid").select("line_id", "path", "line_no", "key", "value"),
                    table_path)
        write_table(parsed.where(~F.col("valid")).select("line_id", "path", "line_no", "line", "reason"),
                    quarantine_path)
    finally:
        parsed.unpersist()
