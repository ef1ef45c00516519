"""Scores every customer for churn and satisfaction from tickets whose sentiment is known."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import features, models
from ticketlens.operators.features import DEFAULT_AS_OF
from ticketlens.sources.writers import read_curated, write_table

#: Churn probability above which a customer counts as at risk.
AT_RISK = 0.7


def customer_rows(scored: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row a customer with the features of both models, ``churn`` and ``satisfaction``.

    ``avg_priority`` stays null without any priority; ``satisfaction_priority`` is 0 then.
    """
    satisfied = features.satisfaction_features(scored)
    target = features.satisfaction_target(satisfied)
    own = satisfied.select("requester_id", "avg_sentiment", F.col("avg_priority").alias("satisfaction_priority"))
    rows = features.churn_features(scored).join(own, "requester_id").join(target, "requester_id")
    return rows.join(features.churn_label(scored, as_of).select("requester_id", "churn"), "requester_id")


def _for_satisfaction(rows: DataFrame) -> DataFrame:
    return rows.withColumn("avg_priority", F.col("satisfaction_priority"))


def score_customers(spark: SparkSession, scored: DataFrame, out_dir: str, model_root: str | None = None) -> DataFrame:
    """Fits or loads both models, scores all customers and writes the predictions under ``out_dir``.

    ``scored`` has the tickets with ``sentiment_label`` and ``sentiment_score``.  It is written
    first, and so is the table of customers, so that the many passes of training read one row a
    customer instead of the tickets.  Models are kept under ``model_root`` (``out_dir/models`` by
    default) and are not fitted again while they are there.
    """
    model_root = model_root or os.path.join(out_dir, "models")
    scored = read_curated(spark, write_table(scored, os.path.join(out_dir, "scored_tickets")))
    customers = read_curated(spark, write_table(customer_rows(scored), os.path.join(out_dir, "customers")))

    def churn():
        rows = customers.select("requester_id", *features.CHURN_FEATURES, "churn").dropna()
        return models.fit_classifier(models.split_churn_rows(rows)[0], features.CHURN_FEATURES, "churn")

    def satisfaction():
        rows = _for_satisfaction(customers).select("requester_id", *features.SATISFACTION_FEATURES, "satisfaction").dropna()
        return models.fit_regressor(models.split_satisfaction_rows(rows)[0], features.SATISFACTION_FEATURES, "satisfaction")

    churn_model, _ = models.load_or_train(os.path.join(model_root, "churn"), churn, spark)
    satisfaction_model, _ = models.load_or_train(os.path.join(model_root, "satisfaction"), satisfaction, spark)
    kept = ["requester_id", "ticket_count", "negative_rate", "avg_sentiment"]
    leaving = models.positive_probability(churn_model, customers.fillna(0.0, subset=["avg_priority"]))
    leaving = leaving.select(*kept, F.col("probability_1").alias("churn_probability"), (F.col("probability_1") > 0.5).cast("int").alias("churn_prediction"))
    happy = models.predict_regression(satisfaction_model, _for_satisfaction(customers))
    found = leaving.join(happy.select("requester_id", F.col("prediction").alias("satisfaction_score")), "requester_id")
    found = read_curated(spark, write_table(found, os.path.join(out_dir, "predictions")))

    at_risk, mean = found.agg(F.count_if(F.col("churn_probability") > AT_RISK), F.avg("satisfaction_score")).first()
    logging.getLogger("ticketlens").info("customers at risk of leaving: %s, mean predicted satisfaction: %s", at_risk, mean)
    return found
