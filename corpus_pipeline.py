"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns rows with the columns of ``documents``;
the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontaminate import find_benchmark_text, is_contaminated
from keyloom.llm.labelled import fold
from keyloom.llm.near_dups import near_duplicates, row_key
from keyloom.llm.packing import pack, token_pieces
from keyloom.llm.quality_model import score_quality
from keyloom.llm.reports import surrogate_key, tokenizer_file
from keyloom.llm.surrogates import replace_personal_data
from keyloom.session import fresh_dir
from keyloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.5."""
    learn = F.coalesce(fold("doc_id", 4) != 2, F.lit(False))
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"), learn=learn, carry=docs.columns)
    return scored.where("score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key("doc_id", "text")).join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), carry=docs.columns)
    return found.where(~is_contaminated()).select(*docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    clean = replace_personal_data(docs, key=surrogate_key(spark))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096."""
    return pack(token_pieces(docs, tokenizer=tokenizer_file(), with_ids=True))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
