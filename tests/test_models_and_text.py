"""Splits, terms, TF-IDF, the sentiment model, customer features and explanations."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F
from ticketlens.operators import evaluation, features, models
from ticketlens.operators.split import assign_folds, class_weights, train_test_split


def _md5_order(seed, ids):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}{i}".encode()).hexdigest(), i))


def test_split_matches_plain_ranking_and_ignores_partitioning(spark):
    rows = [(i, ["a", "b", "c"][i % 3] if i % 7 else "a") for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id bigint, label string")
    got1 = {r["id"]: r["split"] for r in train_test_split(df, "id", "label").collect()}
    got2 = {r["id"]: r["split"] for r in train_test_split(df.repartition(13), "id", "label").collect()}
    assert got1 == got2
    expected = {}
    for label in "abc":
        ids = _md5_order(42, [i for i, lbl in rows if lbl == label])
        k = math.ceil(0.2 * len(ids))
        expected.update({i: "test" if n < k else "train" for n, i in enumerate(ids)})
    assert got1 == expected
    folds = {r["id"]: r["fold"] for r in assign_folds(df, "id", None).collect()}
    assert folds == {i: n % 5 + 1 for n, i in enumerate(_md5_order(42, [i for i, _ in rows]))}


def test_class_weights_law(spark):
    df = spark.createDataFrame([(i, "x" if i < 30 else "y") for i in range(100)], "id int, label string")
    w = class_weights(df, "label").collect()
    assert sum(r["class_count"] * r["weight"] for r in w) == pytest.approx(100)
    assert {r["label"]: r["weight"] for r in w} == pytest.approx({"x": 100 / 60, "y": 100 / 140})


def _py_terms(text, stops):
    toks = [t for t in re.findall(r"[^\W]{2,}", text.lower()) if t not in stops]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_hand_worked_customer_features(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (1, 10, 4, 1, 10), (2, 10, 5, 2, 30), (3, 20, 4, 3, 24), (4, 20, 4, 4, 50),
        (5, 30, 4, 1, None), (6, 30, 5, 1, 2), (7, 30, 5, 4, 4), (8, None, 9, 2, 1),
    ]

    def iso(h):
        return None if h is None else (base + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ")

    df = spark.createDataFrame(
        [(i, r, s, p, iso(0), iso(h), "neutral") for i, r, s, p, h in rows],
        "id bigint, requester_id bigint, status int, priority int, created_at string, updated_at string, sentiment_label string",
    )
    got = {r["requester_id"]: (r["ticket_count"], r["avg_response_time"], r["reopened_count"], r["avg_priority"])
           for r in features.churn_features(df).collect()}
    assert got == {10: (2, 20.0, 1, 1.5), 20: (2, 37.0, 0, 3.5), 30: (3, 3.0, 2, 2.0)}
    labels = {r["requester_id"]: r["churn"] for r in features.churn_label(df, dt.datetime(2024, 4, 2, 5)).collect()}
    assert labels == {10: 0, 20: 0, 30: 1}


def test_regression_metrics_and_auc(spark):
    df = spark.createDataFrame([(1.0, 1.5, 0), (2.0, 2.0, 1), (3.0, 2.5, 1), (4.0, 1.5, 0)], "y double, p double, lbl int")
    m = evaluation.regression_metrics(df, "y", "p").first()
    assert m["mse"] == pytest.approx((0.25 + 0 + 0.25 + 6.25) / 4)
    assert m["mae"] == pytest.approx((0.5 + 0 + 0.5 + 2.5) / 4)
    assert m["r2"] == pytest.approx(1 - 6.75 / 5.0)
    # positives score 2.0 and 2.5, negatives 1.5 and 1.5: every pair ordered
    assert evaluation.auc_value(df, "p", "lbl") == pytest.approx(1.0)
    ties = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.7, 1), (0.2, 0)], "s double, y int")
    assert evaluation.auc_value(ties, "s", "y") == pytest.approx((1 + 1 + 0.5 + 1) / 4)


def _linear(model, df):
    return df.withColumn("_f", 2.0 * F.col("a") - 3.0 * F.col("b") + 0.0 * F.col("c"))


def _planted_scorer(model, df):
    great = F.when(F.col("text").contains("great"), 1.0).otherwise(0.0)
    return df.withColumns({"p_positive": 0.1 + 0.8 * great, "p_negative": 0.45 - 0.4 * great,
                           "p_neutral": 0.45 - 0.4 * great})


def test_saved_models_are_reused_and_broken_ones_replaced(spark, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    from ticketlens.operators import models

    path, trained = str(tmp_path / "model"), []

    def train():
        trained.append(len(trained) + 1)
        return PipelineModel([SQLTransformer(statement=f"SELECT {trained[-1]} AS run FROM __THIS__")])

    def run(model):
        return model.transform(spark.range(1)).first()["run"]

    assert models.load_or_train(path, train, spark)[1]
    again, fresh = models.load_or_train(path, train, spark)
    assert (run(again), fresh, trained) == (1, False, [1])
    # A model whose saving stopped midway, made up here: only its metadata was written.
    broken = tmp_path / "broken" / "version=000001" / "metadata"
    broken.mkdir(parents=True)
    assert models.load_or_train(str(tmp_path / "broken"), train, spark)[1]
    assert run(models.load(str(tmp_path / "broken"))) == 2


def test_models_are_kept_by_the_data_they_learnt_from(spark):
    from ticketlens.session import model_dir

    def place(*rows):
        return model_dir(spark, "m", spark.createDataFrame(rows, "id long, text string, fields map<string,string>"))

    rows = [(1, "one", {"a": "x", "b": "y"}), (2, None, None), (2, None, None)]
    assert place(*rows) == place(*reversed(rows)) == place((1, "one", {"b": "y", "a": "x"}), *rows[1:])
    assert len({place(*rows), place(*rows[:2]), place((1, "two", {"a": "x", "b": "y"}), *rows[1:]), place((1, "one", {"a": "x", "b": "z"}), *rows[1:])}) == 4


def test_labels_read_tickets_once(spark, small_dir):
    from ticketlens.jobs.sentiment import sentiment_labels_job

    plan = sentiment_labels_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # tickets and ratings


def test_small_tables_are_learnt_from_on_all_cores(spark, monkeypatch):
    parts = []

    def watched(df, name):
        rows = stored(df, name)
        parts.append(rows.rdd.getNumPartitions())
        return rows

    from ticketlens.session import stored

    monkeypatch.setattr(models, "stored", watched)
    rows = spark.createDataFrame([(float(i), i % 2) for i in range(200)], "a double, y int").coalesce(1)
    models.fit_regressor(rows, ["a"], "y", "boosted")
    models.fit_classifier(rows, ["a"], "y", "boosted")
    assert parts == [spark.sparkContext.defaultParallelism] * 2
