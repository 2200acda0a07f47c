"""Searches over text files, with a relevance score for every file that matches.

The score is BM25: a word counts more if few files hold it, and less the
longer the file is.  Words are runs of characters between white space and are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parsing import TOKEN_PATTERN
from keyloom.sources.sinks import write_table
from keyloom.sources.tables import distinct_copies, read_table

SEARCHES = ("God", "Jesus", "God Jesus Judas")


def matches_from(files: DataFrame, searches: Sequence[str], saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """Files ``file_id, body`` (copies allowed) -> ``search, file_id, score`` for files with a word of the search.

    Each file is reduced to its length and its searched words where it is
    read, so no text is shuffled.  Only the words of the searches and how many
    files hold them are broadcast.
    """
    wanted = [(search, word) for search in dict.fromkeys(searches) for word in dict.fromkeys(search.split())]
    words = sorted({word for _, word in wanted})
    found = files.select("file_id", F.regexp_extract_all("body", F.lit(TOKEN_PATTERN), F.lit(0)).alias("words"))
    found = distinct_copies(found.select("file_id", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(words)).alias("hits")).where("length > 0"))
    sizes = found.agg(F.struct(F.count(F.lit(1)).alias("files"), F.avg("length").alias("mean")).alias("s")).scalar()
    counts = found.select("file_id", "length", F.explode("hits").alias("word")).groupBy("file_id", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    terms = files.sparkSession.createDataFrame(wanted, "search string, word string").join(holders, "word")
    weight = F.log(1 + (sizes["files"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("f") + saturation * (1 - length_share + length_share * F.col("length") / sizes["mean"])
    scored = counts.join(F.broadcast(terms), "word").select("search", "file_id", (weight * (saturation + 1) * F.col("f") / damped).alias("score"))
    return scored.groupBy("search", "file_id").agg(F.sum("score").alias("score"))


def search_files(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """Every file that holds a word of a search, with its relevance."""
    return matches_from(read_table(spark, tables_dir, "text_files", ("file_id", "body")), searches)


def run_search_files(spark: SparkSession, input_path: str, table_path: str, searches: Sequence[str]) -> DataFrame:
    """Whole job: write the matches of each search, best score first."""
    found = matches_from(spark.read.parquet(input_path).select("file_id", "body"), searches)
    write_table(found.orderBy("search", F.desc("score"), "file_id"), table_path)
    return spark.read.parquet(table_path)
