"""Customer jobs: the churn label, and scores of all customers from the sentiment of their tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import clean_text
from ticketlens.functions.timestamps import iso_sql
from ticketlens.jobs.common import load_current_tickets
from ticketlens.jobs.sentiment import sentiment_model
from ticketlens.operators import features, sentiment
from ticketlens.operators.current import CURRENT_TICKETS_CTE
from ticketlens.operators.etl import process_tickets
from ticketlens.plans.customers import score_customers
from ticketlens.plans.forecast import churn_forecast
from ticketlens.session import model_dir, new_run_dir
from ticketlens.sources import readers


def churn_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_label(load_current_tickets(spark, data_dir))


def customer_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and satisfaction of every customer; tickets are scored by the trained sentiment model."""
    tickets = process_tickets(load_current_tickets(spark, data_dir)).withColumn("text", F.col("cleaned_text"))
    scored = sentiment.score(sentiment_model(spark, data_dir), tickets)
    kept = ["id", "requester_id", "status", "priority", "created_at", "updated_at", "sentiment_label", "sentiment_score"]
    texts = readers.scan_tickets(spark, data_dir).select("id", "description", *kept[1:6], "fetched_at")
    models = model_dir(spark, "customers", texts, readers.scan_sentiment_examples(spark, data_dir))
    return score_customers(spark, scored.select(*kept), new_run_dir(spark, "customers"), models)


def churn_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who will send no ticket within 90 days, from what was known 90 days ago and what followed."""

    def label(tickets: DataFrame) -> DataFrame:
        texts = tickets.withColumn("text", clean_text("description"))
        return sentiment.score(sentiment_model(spark, data_dir), texts)

    return churn_forecast(spark, readers.scan_tickets(spark, data_dir), label, new_run_dir(spark, "forecast"))


CHURN_LABEL_SQL = f"""WITH {CURRENT_TICKETS_CTE},
last AS (SELECT requester_id, max({iso_sql('updated_at')}) AS last FROM current_tickets
         WHERE requester_id IS NOT NULL GROUP BY requester_id)
SELECT requester_id,
       CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last)) / 86400000000.0) AS BIGINT) AS days_since_last,
       CASE WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last)) / 86400000000.0) > 90 THEN 1 ELSE 0 END AS churn
FROM last"""
