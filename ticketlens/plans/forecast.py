"""Forecasts which customers will stay away, learnt from an earlier day and what followed it.

Two snapshots are taken: one at the run date, and one a horizon before it.  Each knows only
what had landed by then.  For the earlier one it is known by now who came back, and a model
fitted on that tells who of the later one is likely to stay away next.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import parse_iso, utc_literal
from ticketlens.operators import models
from ticketlens.operators.current import version_order
from ticketlens.operators.features import CHURN_FEATURES, DEFAULT_AS_OF, churn_features
from ticketlens.session import stored
from ticketlens.sources.writers import read_curated, write_table

HORIZON_DAYS = 90


def known_versions(tickets: DataFrame, as_of: _dt.datetime, before: _dt.datetime) -> DataFrame:
    """The ticket versions that were current at ``as_of`` or ``before``, marked ``now`` and ``then``.

    A version counts from the moment that it landed.  Most tickets have one version that is
    current at both times, and it comes out once, so that its text is scored once.
    """
    early = F.col("fetched_at") < utc_literal(before)
    landed = tickets.where(F.col("fetched_at") < utc_literal(as_of)).withColumn("_early", early)
    order = version_order(tickets)
    now = F.row_number().over(Window.partitionBy("id").orderBy(*order)) == 1
    then = F.col("_early") & (F.row_number().over(Window.partitionBy("id", "_early").orderBy(*order)) == 1)
    return landed.withColumns({"now": now, "then": then}).where("now or then").drop("_early")


def snapshots(scored: DataFrame, as_of: _dt.datetime, before: _dt.datetime) -> DataFrame:
    """One row a snapshot and customer: ``as_of``, the churn features and ``churned``.

    ``churned`` is 0 for customers of the earlier snapshot with a ticket created between the
    two, 1 for its other customers, and null for those of the later one.
    """
    created = parse_iso("created_at")
    back = scored.where(F.col("now") & (created >= utc_literal(before)) & (created < utc_literal(as_of)))
    back = back.select("requester_id").distinct().withColumn("churned", F.lit(0))
    earlier = churn_features(scored.where("then")).join(back, "requester_id", "left").fillna(1, ["churned"])
    later = churn_features(scored.where("now")).withColumn("churned", F.lit(None).cast("int"))
    both = earlier.withColumn("as_of", utc_literal(before)).unionByName(later.withColumn("as_of", utc_literal(as_of)))
    return both.select("as_of", "requester_id", *CHURN_FEATURES, "churned")


def churn_forecast(spark: SparkSession, tickets: DataFrame, label: Callable[[DataFrame], DataFrame], out_dir: str,
                   as_of: _dt.datetime = DEFAULT_AS_OF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Writes and returns both snapshots with ``churn_probability``, the chance of no ticket within the horizon.

    ``label`` adds ``sentiment_label`` to ticket rows.  The model learns from customers of the
    earlier snapshot with all features; a fifth of them is held out, and accuracy and AUC on
    these are logged and written as ``metrics``.  It is saved under ``out_dir/model`` with its
    feature names, the forecast under ``out_dir/forecast``.  Without both customers who came
    back and customers who did not there is nothing to learn, which is an error.
    """
    before = as_of - _dt.timedelta(days=horizon_days)
    kept = ["requester_id", "status", "priority", "created_at", "updated_at", "sentiment_label", "now", "then"]
    scored = stored(label(known_versions(tickets, as_of, before)).select(*kept), "known-tickets")
    customers = stored(snapshots(scored, as_of, before), "snapshots")

    learnt = customers.where("churned is not null").drop("as_of").dropna()
    if learnt.select("churned").distinct().count() < 2:
        raise ValueError("a forecast needs customers who came back and customers who stayed away")
    train, test = models.split_churn_rows(learnt, "churned")
    model = models.fit_classifier(train, CHURN_FEATURES, "churned")
    models.save(model, os.path.join(out_dir, "model"), spark)
    metrics = models.held_out_metrics(model, test, "churned")
    write_table(spark.createDataFrame(metrics, "metric string, value double"), os.path.join(out_dir, "metrics"))
    logging.getLogger("ticketlens").info("churn forecast on held-out customers: %s", dict(metrics))

    chances = models.positive_probability(model, customers.withColumn("_priority", F.col("avg_priority")).fillna(0.0, ["avg_priority"]))
    chances = chances.withColumn("avg_priority", F.col("_priority")).withColumnRenamed("probability_1", "churn_probability")
    return read_curated(spark, write_table(chances.select(*customers.columns, "churn_probability"), os.path.join(out_dir, "forecast")))
