"""Jobs over contact pairs: ``name,email`` and ``name,phone`` lines.

Both tables use the pair rule of the keyed lines (trailing commas dropped,
split at every comma, two fields needed, nothing trimmed or case-folded);
values may be any text.  Copies of a line (same line_id) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.render import render_groups, render_pairs
from keyloom.operators.cogroup import cogroup_counts, cogroup_many
from keyloom.operators.ingest import ingest_pairs
from keyloom.operators.route import union_all
from keyloom.sources import contact_lines
from keyloom.operators.components import connected_components
from keyloom.sources.sinks import write_lines, write_table
from keyloom.plans.keyed import lines_from
from keyloom.sources.tables import read_table

KINDS = ("email", "phone")
LINE_COLUMNS = ("line_id", "path", "line_no", "line")


def parse_contacts(lines: DataFrame, kind: str) -> DataFrame:
    """Raw lines of one kind -> ``kind, line_id, path, line_no, line, name, value, valid``."""
    return ingest_pairs(lines, "line", "name", "value").select(F.lit(kind).alias("kind"), "*")


def _parsed(spark: SparkSession, tables_dir: str, columns=LINE_COLUMNS) -> dict[str, DataFrame]:
    return {k: parse_contacts(contact_lines(spark, tables_dir, k, columns), k) for k in KINDS}


def _valid(parsed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {k: df.where("valid").select("line_id", "name", "value") for k, df in parsed.items()}


def book_from(valid: dict[str, DataFrame]) -> DataFrame:
    """Co-group valid pairs: one row per name, sorted email and phone bags.

    Copies of a line (same line_id) are removed inside the co-group, so
    the raw lines are shuffled once.
    """
    return cogroup_many([valid["email"], valid["phone"]], "name", "value", ("emails", "phones"),
                        distinct_by="line_id")


def contact_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name of either table with all its emails and all its phones."""
    raw = {k: parse_contacts(read_table(spark, tables_dir, f"{k}_lines", ("line_id", "line")), k)
           for k in KINDS}
    return book_from(_valid(raw))


def contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, the number of email and phone lines, without building lists."""
    valid = _valid(_parsed(spark, tables_dir, ("line_id", "line")))
    return cogroup_counts([valid["email"], valid["phone"]], "name", ("emails", "phones"))


def names_missing_a_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with only email lines (missing 'phone') or only phone lines ('email')."""
    counts = contact_counts(spark, tables_dir)
    missing = F.when(F.col("phones") == 0, "phone").when(F.col("emails") == 0, "email")
    return counts.select("name", missing.alias("missing")).where(F.col("missing").isNotNull())


def merge_contact_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid pairs of both tables, nothing merged: ``source, line_id, name, value``."""
    parsed = _parsed(spark, tables_dir, ("line_id", "line"))
    return union_all([df.where("valid").select(F.col("kind").alias("source"), "line_id", "name", "value")
                      for df in parsed.values()])


def land_contact_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of valid pairs: ``kind, line_id, path, line_no, name, value``."""
    parsed = _parsed(spark, tables_dir)
    return union_all([df.where("valid").select("kind", "line_id", "path", "line_no", "name", "value")
                      for df in parsed.values()])


def groups_from(pairs: DataFrame) -> DataFrame:
    """Names of valid pairs ``kind, name, value`` by contact: ``name, contact, names``.

    Every name is linked with the smallest name that has the same email or
    phone, so a value shared by n names makes n links, not all pairs.  Empty
    names and values link nothing.
    """
    pairs = pairs.select("kind", "name", "value").distinct()
    filled = pairs.where("name != '' AND value != ''")
    first = filled.groupBy("kind", "value").agg(F.min("name").alias("b"))
    found = connected_components(filled.join(first, ["kind", "value"]).select(F.col("name").alias("a"), "b"))
    named = (pairs.select("name").distinct()
             .join(found.select(F.col("node").alias("name"), "label"), "name", "left")
             .select("name", F.coalesce("label", "name").alias("contact")))
    sizes = named.groupBy("contact").agg(F.count(F.lit(1)).alias("names"))
    return named.join(sizes, "contact").select("name", "contact", "names")


def contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that share an email or a phone, directly or through others, with the smallest of them."""
    raw = [parse_contacts(read_table(spark, tables_dir, f"{k}_lines", ("line",)), k) for k in KINDS]
    return groups_from(union_all([df.where("valid").select("kind", "name", "value") for df in raw]))


# --- whole jobs -------------------------------------------------------------


def _read(spark: SparkSession, path: str, kind: str, input_format: str = "table") -> DataFrame:
    return parse_contacts(lines_from(spark, path, input_format), kind)


def _quarantine(parsed: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.where(~F.col("valid")).select(F.col("kind").alias("table"), "line_id",
                                                        "path", "line_no", "line", "reason")
                      for df in parsed.values()])


def run_contact_book(spark: SparkSession, email_path: str, phone_path: str, output_path: str,
                     quarantine_path: str | None = None, input_format: str = "table") -> DataFrame:
    """Whole job: 'name : [emails] : [phones]' lines, '[]' for an empty side."""
    parsed = {"email": _read(spark, email_path, "email", input_format).persist(),
              "phone": _read(spark, phone_path, "phone", input_format).persist()}
    try:
        if quarantine_path:
            write_table(_quarantine(parsed), quarantine_path)
        book = book_from(_valid(parsed))
        write_lines(book, output_path, render_groups("name", "emails", "phones"))
    finally:
        for df in parsed.values():
            df.unpersist()
    return book


def run_merge_contact_pairs(spark: SparkSession, email_path: str, phone_path: str,
                            output_path: str, quarantine_path: str | None = None,
                            input_format: str = "table") -> DataFrame:
    """Whole job: one 'name : value' line per valid pair of either file."""
    parsed = {"email": _read(spark, email_path, "email", input_format).persist(),
              "phone": _read(spark, phone_path, "phone", input_format).persist()}
    try:
        if quarantine_path:
            write_table(_quarantine(parsed), quarantine_path)
        merged = union_all([df.where("valid").select(F.col("kind").alias("source"), "line_id",
                                                     "name", "value") for df in parsed.values()])
        write_lines(merged, output_path, render_pairs("name", "value", " : "))
    finally:
        for df in parsed.values():
            df.unpersist()
    return merged


def run_land_contact_pairs(spark: SparkSession, email_path: str, phone_path: str,
                           table_path: str, quarantine_path: str) -> None:
    """Write the typed pair table and the quarantine; reruns overwrite."""
    parsed = {"email": _read(spark, email_path, "email").persist(),
              "phone": _read(spark, phone_path, "phone").persist()}
    try:
        write_table(union_all([df.where("valid").select("kind", "line_id", "path", "line_no",
                                                        "name", "value")
                               for df in parsed.values()]), table_path)
        write_table(_quarantine(parsed), quarantine_path)
    finally:
        for df in parsed.values():
            df.unpersist()


def run_contact_groups(spark: SparkSession, email_path: str, phone_path: str, table_path: str,
                       quarantine_path: str | None = None, input_format: str = "table") -> DataFrame:
    """Whole job: write the contact of every name as a table; invalid lines are quarantined."""
    parsed = {"email": _read(spark, email_path, "email", input_format).persist(),
              "phone": _read(spark, phone_path, "phone", input_format).persist()}
    try:
        if quarantine_path:
            write_table(_quarantine(parsed), quarantine_path)
        write_table(groups_from(union_all([df.where("valid").select("kind", "name", "value")
                                           for df in parsed.values()])), table_path)
    finally:
        for df in parsed.values():
            df.unpersist()
    return spark.read.parquet(table_path)
