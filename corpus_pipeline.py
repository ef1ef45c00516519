"""Turns a raw corpus into token files: filter, remove copies and leaks, mix, encode.

``STAGES`` lists the steps.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame that is written as Parquet and read again for the next.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import hosts, jaccard, leaks, mixing, tokens
from ticketlens.llm.jobs import default_tokenizer
from ticketlens.llm.tables import written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the quality rules accept."""
    return hosts.keep_good(docs, host="source")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return jaccard.one_of_each(docs, shingle_size=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps every document and orders the files' rows by their place in the mix."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes a token file for each file of ``docs``, rows in their order."""
    return tokens.encoded(docs, default_tokenizer(), as_stored=True)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
