"""The whole offline run from landed files.

ETL writes the curated tables; the sentiment model is loaded, else trained on
the rated tickets' labels, else the built-in fallback is fitted; the scored
tickets are written to a new location (a lazy scan cannot overwrite the table
it reads); both customer models are loaded or fitted on the scored tickets and
saved; the run's KPI rows are appended to the history; and the status,
sentiment and rating distributions are written as report tables.  The scored
tickets are read back from their written table, so every later stage starts
from stored data rather than recomputing the lineage.  Any failing stage fails
the run.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import features, kpis, models, reports, sentiment
from ticketlens.plans.etl import etl_run, read_curated_tickets
from ticketlens.sources.writers import append_metrics, path_exists, read_curated, write_table


def _sentiment_model(spark: SparkSession, curated: DataFrame, path: str):
    def train():
        labelled = sentiment.labels_from_ratings(curated, curated)
        classes = labelled.select("label").distinct().count()
        if classes >= 2:
            model, _ = sentiment.train_sentiment(labelled, clean=False)
            return model
        return sentiment.seed_model(spark)

    return models.load_or_train(path, train, spark)[0]


def offline_run(spark: SparkSession, out_dir: str, tickets: DataFrame, ratings: DataFrame, contacts: DataFrame,
                agents: DataFrame, history: DataFrame, run_date: _dt.datetime = kpis.DEFAULT_RUN_DATE,
                model_root: str | None = None) -> DataFrame:
    """Runs every stage and returns the KPI rows appended to the history.

    Models are loaded from ``model_root`` (default: ``out_dir/models``) when
    saved there, else fitted and saved there.
    """
    model_root = model_root or os.path.join(out_dir, "models")
    etl_run(out_dir, tickets, ratings, contacts, agents)
    curated = read_curated_tickets(spark, out_dir)

    model = _sentiment_model(spark, curated, os.path.join(model_root, "sentiment"))
    scored = sentiment.score(model, curated.withColumn("text", F.col("cleaned_text"))).drop("text")
    scored_path = write_table(scored, os.path.join(out_dir, "scored_tickets"))
    scored = read_curated(spark, scored_path)

    churn_rows = features.training_set(features.churn_features(scored), features.churn_label(scored, run_date))

    def fit_churn():
        train, _ = models.split_churn_rows(churn_rows)
        return models.fit_classifier(train, features.CHURN_FEATURES, "churn")

    sat_feats = features.satisfaction_features(scored)
    sat_rows = sat_feats.join(features.satisfaction_target(sat_feats), "requester_id").dropna()

    def fit_satisfaction():
        train, _ = models.split_satisfaction_rows(sat_rows)
        return models.fit_regressor(train, features.SATISFACTION_FEATURES, "satisfaction")

    models.load_or_train(os.path.join(model_root, "churn"), fit_churn, spark)
    models.load_or_train(os.path.join(model_root, "satisfaction"), fit_satisfaction, spark)

    history_path = os.path.join(out_dir, "kpi_history")
    if not path_exists(spark, history_path):
        write_table(history, history_path)
    rows = kpis.kpi_snapshot(curated, run_date)
    append_metrics(history_path, rows)

    report_dir = os.path.join(out_dir, "reports")
    write_table(reports.status_distribution(curated), os.path.join(report_dir, "status_distribution"))
    write_table(reports.sentiment_distribution(scored), os.path.join(report_dir, "sentiment_distribution"))
    write_table(reports.rating_distribution(ratings), os.path.join(report_dir, "rating_distribution"))

    return rows
