"""Ready-made corpus jobs over a folder of tables (documents, benchmark, pages; one Parquet file or folder each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontaminate, fingerprints, language, line_dedup, mixing, near_dups, ngram_join, ranked_search, secrets, token_counts, token_store, web_archive, whitening
from meterlake.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.token_lengths(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids, written to the shared folder and read back."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), path)
    return token_store.read_token_report(spark, path)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    return language.identify_languages(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_dups.near_duplicate_classes(_table(spark, folder, "documents")).drop("node")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that others hold as well, and what is left without them."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, compared with that of an edited text and of the next document."""
    return fingerprints.fingerprint_report(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds parts of credentials."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archive packages in the shared folder and read back."""
    path = run_dir(spark, "packages")
    return web_archive.read_packages(web_archive.write_packages(_table(spark, folder, "pages"), path), path)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most of their runs of four words, directly or over others."""
    return ngram_join.ngram_components(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the main directions of all, each with variance one."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their words."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
