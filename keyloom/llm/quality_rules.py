"""Rules on words and lines, with lines that many documents of one host share.

All work is done by DataFrame functions. Lines are compared trimmed and in lower case. A line that
many documents of a host have is boilerplate and is taken out; a document that is mostly such lines
is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.session import work_root

_SPACE = " \t\n\x0b\f\r"
_SPACES = "[\\x20\\x09-\\x0D]+"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACE))


def _windows(words: Column) -> Column:
    """A hash of each run of three words."""
    count = F.size(words) - 2
    runs = F.arrays_zip(F.slice(words, 1, count).alias("a"), F.slice(words, 2, count).alias("b"), F.slice(words, 3, count).alias("c"))
    return F.when(count > 0, F.transform(runs, lambda run: F.xxhash64(run))).otherwise(F.array().cast("array<long>"))


def _ordered(windows: Column) -> Column:
    """Windows with their places in sorted order, or null if all are different."""
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))))


def _covered(ordered: Column) -> Column:
    """How many words those windows cover that equal a neighbour in sorted order."""
    count = F.size(ordered) - 1
    pairs = F.arrays_zip(F.slice(ordered, 1, count).alias("x"), F.slice(ordered, 2, count).alias("y"))
    equal = F.filter(pairs, lambda pair: pair["x"]["window"] == pair["y"]["window"])
    places = F.array_distinct(F.flatten(F.transform(equal, lambda pair: F.array(pair["x"]["at"], pair["y"]["at"]))))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2)))))


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at the sorted ``places``: the runs between them, put together."""
    start = lambda i: F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
    return F.flatten(F.transform(F.concat(places, F.array(F.size(lines))), lambda end, i: F.slice(lines, start(i) + 1, end - start(i))))


def text_statistics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``lines`` and counts of words, symbols and repetitions to every row; null counts as an empty text."""
    own = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("words", F.when(_trimmed(own) == "", F.array().cast("array<string>")).otherwise(F.split(_trimmed(own), _SPACES)))
    rows = rows.withColumn("lines", F.split(own, "\n"))
    rows = rows.withColumn("own_lines", F.filter("lines", lambda line: _trimmed(line) != ""))
    rows = rows.select(
        *docs.columns, "lines", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(own, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("own_lines") - F.size(F.array_distinct("own_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("own_lines", "")).cast("long").alias("line_chars"),
        _windows(F.col("words")).alias("windows"))
    rows = rows.withColumn("ordered", _ordered(F.col("windows"))).drop("windows")
    return rows.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(_covered(F.col("ordered"))).cast("long")).drop("ordered")


def shared_lines(rows: DataFrame, *, line_documents: int, line_length: int) -> DataFrame:
    """The places of boilerplate lines in each text, as ``row, places``, for texts that have any."""
    line = lambda x: F.when(F.length(_trimmed(x)) >= line_length, F.xxhash64(F.lower(_trimmed(x))))
    lines = rows.select("row", "host", F.transform(F.split("text", "\n"), line).alias("lines")).checkpoint()
    lines = lines.select("row", "host", F.posexplode("lines").alias("at", "line")).where("line is not null")
    shared = lines.select("host", "line", "row").distinct().groupBy("host", "line").agg(F.count("*").alias("having")).where(F.col("having") >= line_documents)
    return lines.join(shared.select("host", "line"), ["host", "line"]).groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("places"))


def apply_rules(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                line_documents: int = 10, line_length: int = 20, max_lost: float = 0.5) -> DataFrame:
    """Take boilerplate lines out of every text and judge it.

    A line of at least ``line_length`` characters is boilerplate if ``line_documents`` documents of
    a host have it, however large the host is; shorter lines recur by chance. ``text`` comes back
    without these lines, and ``lost_chars`` counts their characters. All other counts are of the
    text as it was. A document is not ``kept`` if it fails a base rule or if more than ``max_lost``
    of its characters are lost. Null hosts and empty names are one host.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.xxhash64(F.col(doc_id), F.col(text), F.col(host)).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text"))
    places = shared_lines(rows, line_documents=line_documents, line_length=line_length).checkpoint()
    found = text_statistics(rows.join(places, "row", "left"))
    lost = F.aggregate("places", F.lit(0).cast("long"), lambda total, at: total + F.length(F.get("lines", at)))
    found = found.withColumn("lost_chars", F.coalesce(lost, F.lit(0).cast("long")))
    found = found.withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(F.col("lines"), F.col("places")), "\n"))).drop("lines", "places")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= F.col("line_chars") * max_lost))
