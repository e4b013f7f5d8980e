"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id, text``."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id, turn, role, text``."""
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")
