"""Sentiment and text jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.jobs.common import load_current_tickets, load_merged_tickets
from ticketlens.operators import etl, evaluation, models, sentiment, terms
from ticketlens.operators.current import latest_details
from ticketlens.operators.split import class_weights, train_test_split
from ticketlens.operators.suggestions import answer_suggestions
from ticketlens.operators.topics import ticket_topics
from ticketlens.session import model_dir, new_run_dir
from ticketlens.sources import readers

SENTIMENT_MODEL = "sentiment"


def ticket_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, text): cleaned text of each current ticket."""
    processed = etl.process_tickets(load_current_tickets(spark, data_dir))
    return processed.select("id", F.col("cleaned_text").alias("text"))


def sentiment_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled texts of rated tickets; only these are cleaned."""
    rated = load_merged_tickets(spark, data_dir).where("satisfaction_rating is not null")
    return sentiment.labelled_texts(etl.process_tickets(rated, carried=["satisfaction_rating"]))


def text_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.text_terms(ticket_texts(spark, data_dir))


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.tfidf(ticket_texts(spark, data_dir))


def answer_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that agents can reuse for open tickets, from similar solved ones."""
    details = latest_details(readers.scan_ticket_details(spark, data_dir))
    return answer_suggestions(load_current_tickets(spark, data_dir), tfidf_job(spark, data_dir), details)


def ticket_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers write about: all current tickets in twenty topics."""
    return ticket_topics(tfidf_job(spark, data_dir), new_run_dir(spark, "topics"))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.usable_examples(readers.scan_sentiment_examples(spark, data_dir))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(_examples(spark, data_dir), "id", "label").select("id", "label", "split")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_test_split(_examples(spark, data_dir), "id", "label")
    return class_weights(split.filter(F.col("split") == "train"), "label")


def sentiment_model_dir(spark: SparkSession, data_dir: str) -> str:
    return model_dir(spark, SENTIMENT_MODEL, readers.scan_sentiment_examples(spark, data_dir))


def sentiment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The sentiment model of ``data_dir``'s examples: loaded when saved, else trained and saved."""
    path = sentiment_model_dir(spark, data_dir)

    def train():
        model, _ = sentiment.train_sentiment(readers.scan_sentiment_examples(spark, data_dir))
        return model

    return models.load_or_train(path, train, spark)[0]


def sentiment_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out report of a freshly trained model, which is saved for later scoring."""
    model, split = sentiment.train_sentiment(readers.scan_sentiment_examples(spark, data_dir))
    models.save(model, sentiment_model_dir(spark, data_dir))
    test = sentiment.score(model, split.filter(F.col("split") == "test"))
    pairs = test.select(F.col("label").alias("actual"), F.col("sentiment_label").alias("predicted"))
    return evaluation.classification_report(pairs)


def sentiment_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = sentiment.score(sentiment_model(spark, data_dir), ticket_texts(spark, data_dir))
    return scored.select("id", "sentiment_label", "sentiment_score", "p_positive", "p_negative", "p_neutral")


def sentiment_seed_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every current ticket with the fallback model fitted on the built-in phrases."""
    scored = sentiment.score(sentiment.seed_model(spark), ticket_texts(spark, data_dir))
    return scored.select("id", "sentiment_label", "sentiment_score", "p_positive", "p_negative", "p_neutral")


def lime_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most influential words of each ticket text toward the sentiment model's chosen class."""
    from ticketlens.operators import explain

    return explain.lime_text(sentiment_model(spark, data_dir), ticket_texts(spark, data_dir), sentiment.score, sentiment.CLASSES)


# ---- DuckDB checks over views named like the tables ----

_USABLE = """
usable AS (
  SELECT * FROM (SELECT DISTINCT ON (id) id, text, lower(trim(label)) AS label FROM sentiment_examples)
  WHERE label IN ('positive', 'negative', 'neutral') AND text IS NOT NULL AND NOT regexp_full_match(text, '\\s*')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42' || CAST(id AS VARCHAR)), id) AS rk,
         count(*) OVER (PARTITION BY label) AS n
  FROM usable),
split AS (SELECT id, label, CASE WHEN rk <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ranked)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_USABLE} SELECT * FROM split"

CLASS_WEIGHTS_SQL = f"""WITH {_USABLE},
c AS (SELECT label, count(*) AS class_count FROM split WHERE split = 'train' GROUP BY label)
SELECT label, class_count, sum(class_count) OVER () / (count(*) OVER () * class_count) AS weight FROM c"""
