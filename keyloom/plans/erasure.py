"""Erasure of people from the contact files.

A line goes if it holds a name as a whole word anywhere, valid pair or not.
The job writes both tables anew as one version of a store.  A version counts
from the moment its mark appears, so readers see both old tables or both new
ones, and a run that stopped halfway is simply repeated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.tables import distinct_copies, read_table
from keyloom.streaming.versions import Versions

TABLES = ("email_lines", "phone_lines")
ERASED = "source string, line_id bigint, path string, line_no int"
_IN_WORD = r"[\p{L}\p{Nd}\p{M}]"


def holds_name(line: str | Column, names: Sequence[str]) -> Column:
    """Whether a text holds one of ``names`` with no letter, digit or mark of any script next to it.

    A-Z and a-z are equal.  Blank names match nothing.
    """
    asked = [re.escape(name) for name in dict.fromkeys(names) if name.strip()]
    col = F.col(line) if isinstance(line, str) else line
    return F.coalesce(col.rlike(f"(?i)(?<!{_IN_WORD})(?:{'|'.join(asked)})(?!{_IN_WORD})"), F.lit(False)) if asked else F.lit(False)


def erased_from(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Lines to erase, each once and without its text: ``source, line_id, path, line_no``."""
    found = [df.where(holds_name("line", names)).select(F.lit(name).alias("source"), "line_id", "path", "line_no") for name, df in tables.items()]
    return distinct_copies(found[0].unionByName(found[1]))


def erase_contacts(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("frontdesk",)) -> DataFrame:
    """The lines of both contact tables that a request to erase ``names`` removes."""
    return erased_from({t: read_table(spark, tables_dir, t, ("line_id", "path", "line_no", "line")) for t in TABLES}, names)


def contact_store(spark: SparkSession, email_path: str, phone_path: str, store_path: str) -> Versions:
    """The store of both tables, with the columns of the given ones, and of the report."""
    schemas = {t: spark.read.parquet(path).schema for t, path in zip(TABLES, (email_path, phone_path), strict=True)}
    return Versions(store_path, **schemas, erased=ERASED)


def run_erase_contacts(spark: SparkSession, email_path: str, phone_path: str, store_path: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Whole job: a new version of both tables without the erased lines, and the report of all lines erased so far.

    The first run takes the tables from the given paths, later ones from the
    store.  Those paths and older versions still hold the erased text; remove
    them once no reader needs them.
    """
    store = contact_store(spark, email_path, phone_path, store_path)
    last = store.last(spark)
    held = store.latest(spark)
    tables = {t: held[t] for t in TABLES} if last is not None else dict(zip(TABLES, map(spark.read.parquet, (email_path, phone_path)), strict=True))
    kept = {t: df.where(~holds_name("line", names)) for t, df in tables.items()}
    store.write(spark, 0 if last is None else last + 1, **kept, erased=distinct_copies(held["erased"].unionByName(erased_from(tables, names))))
    return store.latest(spark)
