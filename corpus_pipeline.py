"""A corpus pipeline from raw documents to stored token ids.

Each stage takes what the one before it kept and returns documents with their
columns unchanged; the last one stores token ids and reports them. Between
stages the documents are written as Parquet and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontaminate, language, mixing, near_dups, token_store
from meterlake.llm.queries import vocabulary
from meterlake.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.drop_unidentified(docs, vocabulary("piece_bpe_32k.model"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_dups.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids and report where each one lies."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(docs, vocabulary("word_bpe_49k.json"), path)
    return token_store.read_token_report(spark, path)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("mixing", mix_sources),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; the result is that of the last stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = run_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
