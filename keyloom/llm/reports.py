"""Reports over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import labelled
from keyloom.llm.collocations import collocations
from keyloom.llm.decontaminate import find_benchmark_text, is_contaminated
from keyloom.llm.html_text import extract_text
from keyloom.llm.language_model import score_texts
from keyloom.llm.licences import scan_licences
from keyloom.llm.merkle import ascii_lower, digest, prove_rows
from keyloom.llm.near_dups import near_duplicates
from keyloom.llm.packing import pack, token_pieces
from keyloom.llm.quality_model import score_quality
from keyloom.llm.quality_rules import apply_rules
from keyloom.llm.surrogates import replace_personal_data
from keyloom.llm.toxicity import score_toxicity
from keyloom.llm.url_filter import LABELLED_URLS, filter_urls
from keyloom.session import fresh_dir
from keyloom.sources.tables import read_table

#: Names the setting with the secret key of the surrogates. The default key serves trials only:
#: who knows the key can undo the surrogates.
SURROGATE_KEY = "spark.keyloom.surrogates.key"


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY, "trial key").encode()


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer that packing uses, in ``folder`` or else the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4).drop("row")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to leave out by their URL."""
    examples = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    return filter_urls(pages, examples, blocked=["net/", "example.com/de/"], allowed=["example.net/en/", "org/fr/"]).select("page_id", "host", "path", "rule", "verdict", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of the benchmark."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.concat_ws(",", F.sort_array(F.transform("items", lambda item: item.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; one fold of five is held out from learning."""
    held_out = F.coalesce(labelled.fold("doc_id", 5) == 0, F.lit(False))
    found = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, and where these stand."""
    return replace_personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), key=surrogate_key(spark), found="entities")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is; one fold of four is held out from learning."""
    held_out = F.coalesce(labelled.fold("doc_id", 4) == 2, F.lit(False))
    found = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many share, and whether they pass the rules on words and lines."""
    found = apply_rules(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars", "text")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer=tokenizer_file(tokenizer_dir)))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document that it is in the dataset, tried with texts altered on purpose.

    Each fifth document, by the CRC-32 of its id, presents its text in lower case. Its proof fails
    unless the text had no capital letter.
    """
    def leaf(text: Column) -> Column:
        return digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.coalesce(labelled.fold("doc_id", 5) == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(ascii_lower(F.col("text")))).alias("altered"))
    docs = docs.select("doc_id", "source", "leaf", F.coalesce("altered", "leaf").alias("presented"))
    return prove_rows(docs, fresh_dir(spark, "manifest"), group="source", order="doc_id", leaf="leaf", claimed="presented").drop("source", "presented")


def phrases_of_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents", ["text", "lang"]))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is in a language model of six sevenths of them."""
    held_out = F.coalesce(labelled.fold("doc_id", 7) == 2, F.lit(False))
    found = score_texts(read_table(spark, tables_dir, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
