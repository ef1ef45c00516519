"""Corpus jobs over a folder of tables: one function a job, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import filter_audit, hosts, jaccard, kernel_quality, language, leaks, mixing, personal, tokens, toxicity, warc, whitening
from ticketlens.session import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def default_tokenizer() -> str:
    """The byte-level definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85 % alike."""
    return jaccard.near_duplicates(_documents(spark, data_dir), shingle_size=4, percent=85)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = _documents(spark, data_dir)
    mixed = mixing.mix(docs, mixing.tempered_weights(docs), carried=["doc_id", "n_chars"])
    return mixed.select("row.doc_id", "source", "row.n_chars", "block", "slot", "start")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that lies in a document, with the document."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return leaks.find_leaks(_documents(spark, data_dir), items)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as token files in ascending ``doc_id`` order, read back by document."""
    return tokens.encoded(_documents(spark, data_dir), default_tokenizer())


def host_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source taken as the host."""
    return hosts.judge(_documents(spark, data_dir), host="source")


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    files = warc.write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), new_run_dir(spark, "warc"))
    return warc.read_warc(files)


def _learnable() -> Column:
    """Four fifths of the documents; the rest is held out to measure models on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether the model could have learnt from it."""
    found = language.identify(_documents(spark, data_dir), _learnable())
    return found.select("doc_id", (~_learnable()).alias("held_out"), "lang_pred", "score")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, and whether the model could have learnt from it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = toxicity.score_toxicity(_documents(spark, data_dir), labels, _learnable())
    return found.select("doc_id", (~_learnable()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data lies in every document: counts and digest of the rules' spans, and all spans."""
    found = personal.find_personal(_documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(*lists: str) -> Column:
        """The spans as text, by kind, then start."""
        order = F.array(*(F.lit(k) for k in personal.KINDS))
        ranked = F.transform(F.concat(*lists), lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
        return F.array_join(F.transform(F.sort_array(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(count(k) for k in personal.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("base", "added").alias("spans"))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their sixteen leading components, with unit variance."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, and whether the model could have learnt from it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = kernel_quality.score_quality(_documents(spark, data_dir), labels, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five usual filters remove in every order, by language."""
    return filter_audit.audit_usual_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
