"""Churn and satisfaction models on per-customer features.

Both are MLlib pipelines: an optional scaling stage (a SQL stage holding the
training rows' means and population deviations), a ``VectorAssembler`` that
records the feature names, and a tree ensemble.  Trees train distributed;
cross-validation fits one model per fold on the other folds.  Saved models keep
their feature names, model type and scaler in the pipeline itself.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import evaluation
from ticketlens.operators.split import assign_folds, class_weights, train_test_split
from ticketlens.session import dealt_out, stored
from ticketlens.sources.writers import create_empty, path_exists, version_path, versions

MODEL_TYPES = ("random_forest", "boosted")
SEED = 42
TREES = 100
DEPTH = 10
#: The file that ends the saving of a model.
COMPLETE = "_COMPLETE"


def _check_type(model_type: str) -> None:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; choose one of {MODEL_TYPES}")


def _classifier(model_type: str):
    _check_type(model_type)
    if model_type == "boosted":
        return GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxDepth=5,
                             maxIter=40, seed=SEED)
    return RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=TREES,
                                  maxDepth=DEPTH, seed=SEED)


def _regressor(model_type: str):
    _check_type(model_type)
    if model_type == "boosted":
        return GBTRegressor(labelCol="label", featuresCol="features", maxDepth=5, maxIter=40, seed=SEED)
    return RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH,
                                 featureSubsetStrategy="all", seed=SEED)


def scaler_stage(train: DataFrame, columns: list[str]) -> SQLTransformer:
    """A saved stage turning ``columns`` into z-scores of the training rows (population deviation)."""
    moments = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    parts = []
    for i, c in enumerate(columns):
        mean = moments[f"m{i}"] or 0.0
        sd = moments[f"s{i}"] or 0.0
        sd = sd if sd != 0 else 1.0
        parts.append(f"(CAST({c} AS DOUBLE) - {mean!r}) / {sd!r} AS scaled_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the model's input features, in order, as saved with it."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[len("scaled_"):] if c.startswith("scaled_") else c for c in stage.getInputCols()]
    raise ValueError("model has no feature assembler")


def model_type_of(model: PipelineModel) -> str:
    last = type(model.stages[-1]).__name__
    return "boosted" if last.startswith("GBT") else "random_forest"


def fit_classifier(train: DataFrame, features: list[str], label: str, model_type: str = "random_forest") -> PipelineModel:
    """Class-balanced tree classifier on ``features``; the rows are stored first, as training passes over them often, on all cores."""
    estimator = _classifier(model_type)
    train = stored(dealt_out(train), "training-rows")
    weights = class_weights(train, label).select(label, "weight")
    rows = train.join(F.broadcast(weights), label).withColumn("label", F.col(label).cast("double"))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(rows)


def fit_regressor(train: DataFrame, features: list[str], label: str, model_type: str = "random_forest") -> PipelineModel:
    """Tree regressor on z-scored ``features`` (scaler fitted on these rows, which are stored first)."""
    estimator = _regressor(model_type)
    train = stored(dealt_out(train), "training-rows")
    scaler = scaler_stage(train, features)
    assembler = VectorAssembler(inputCols=[f"scaled_{c}" for c in features], outputCol="features", handleInvalid="keep")
    rows = train.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[scaler, assembler, estimator]).fit(rows)


def positive_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability_1``, the probability of class 1."""
    out = model.transform(rows)
    return out.withColumn("probability_1", vector_to_array("probability").getItem(1))


def predict_regression(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows)


def _strip(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep)


def split_churn_rows(rows: DataFrame, label: str = "churn"):
    """Training and test rows: 80/20 stratified by the label, seeded MD5 order of requester ids.

    The split is a pure function of the ids, so recomputing either side (or a
    lost partition of it) gives the same rows.
    """
    split = train_test_split(rows, "requester_id", label)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def split_satisfaction_rows(rows: DataFrame):
    """Training and test rows: unstratified 80/20, seeded MD5 order of requester ids."""
    split = train_test_split(rows, "requester_id", None)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def held_out_metrics(model: PipelineModel, test: DataFrame, label: str) -> list[tuple[str, float | None]]:
    """Accuracy and AUC of a classifier on rows that it has not seen."""
    scored = positive_probability(model, test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double"))).first()[0]
    return [("accuracy", accuracy), ("auc", evaluation.auc_value(scored, "probability_1", label))]


def train_churn(rows: DataFrame, features: list[str], label: str = "churn", model_type: str = "random_forest",
                folds: int = 5):
    """Stratified 80/20 split, fit, hold-out accuracy and AUC, and AUC over ``folds`` folds.

    Returns (model, metric rows as (metric, value), fold scores).
    """
    _check_type(model_type)
    present = rows.select(label).distinct().count()
    if present < 2:
        raise ValueError("churn training needs customers of both classes")
    train, test = split_churn_rows(stored(rows, "churn-rows"), label)
    model = fit_classifier(train, features, label, model_type)
    metrics = held_out_metrics(model, test, label)
    fold_scores = cross_validate(train, features, label, "classification", model_type, folds)
    return model, metrics, fold_scores


def train_satisfaction(rows: DataFrame, features: list[str], label: str = "satisfaction",
                       model_type: str = "random_forest", folds: int = 5):
    """Unstratified 80/20 split, scaled features, fit; hold-out mse, mae, r2 and r2 over folds."""
    _check_type(model_type)
    train, test = split_satisfaction_rows(stored(rows, "satisfaction-rows"))
    model = fit_regressor(train, features, label, model_type)
    metrics = evaluation.regression_metrics(predict_regression(model, test), label, "prediction").first()
    fold_scores = cross_validate(train, features, label, "regression", model_type, folds)
    return model, [("mse", metrics["mse"]), ("mae", metrics["mae"]), ("r2", metrics["r2"])], fold_scores


def cross_validate(train: DataFrame, features: list[str], label: str, task: str, model_type: str = "random_forest",
                   folds: int = 5) -> list[tuple[int, float]]:
    """Score of each fold (AUC for classification, R² for regression) from a model fitted on the others.

    Folds follow the MD5 order of requester ids, within each class for classification.  They are
    fitted side by side, all from one stored table.
    """
    assigned = stored(assign_folds(train, "requester_id", label if task == "classification" else None, folds=folds), "folds")

    def fold_score(k: int) -> tuple[int, float]:
        fit_rows = assigned.filter(F.col("fold") != k).drop("fold")
        held = assigned.filter(F.col("fold") == k).drop("fold")
        if task == "classification":
            model = fit_classifier(fit_rows, features, label, model_type)
            return k, evaluation.auc_value(positive_probability(model, held), "probability_1", label)
        model = fit_regressor(fit_rows, features, label, model_type)
        return k, evaluation.regression_metrics(predict_regression(model, held), label, "prediction").first()["r2"]

    with ThreadPoolExecutor(folds) as side_by_side:
        return list(side_by_side.map(inheritable_thread_target(train.sparkSession)(fold_score), range(1, folds + 1)))


def report_mean(scores: DataFrame, column: str, label: str) -> float | None:
    """The mean of ``column`` over all rows, logged under ``label`` and returned."""
    import logging

    value = scores.agg(F.avg(column)).first()[0]
    logging.getLogger("ticketlens").info("%s: %s", label, value)
    return value


def mean_and_deviation(values: list[float | None]) -> tuple[float | None, float | None]:
    """Mean and population deviation of the non-null values."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5


def save(model: PipelineModel, path: str, spark: SparkSession | None = None) -> str:
    """Saves ``model`` as the next version under ``path``; earlier versions stay.

    A pipeline is saved in many steps.  The last one here is an empty file that
    marks the version as complete; one without it is never loaded.
    """
    spark = spark or SparkSession.active()
    known = versions(spark, path)
    target = version_path(path, known[-1] + 1 if known else 1)
    model.write().save(target)
    create_empty(spark, os.path.join(target, COMPLETE))
    return path


def load(path: str) -> PipelineModel:
    """The newest complete model saved under ``path``."""
    found = _complete(path)
    if not found:
        raise FileNotFoundError(f"no complete model under {path}")
    return PipelineModel.load(found)


def load_or_train(path: str, train_fn, spark=None) -> tuple[PipelineModel, bool]:
    """The newest complete model under ``path`` when there is one, else ``train_fn()``, saved there.

    Returns (model, trained).
    """
    found = _complete(path, spark)
    if found:
        return PipelineModel.load(found), False
    model = train_fn()
    save(model, path, spark)
    return model, True


def _complete(path: str, spark: SparkSession | None = None) -> str | None:
    """The folder of the newest model under ``path`` whose saving came to its end."""
    spark = spark or SparkSession.active()
    saved = (version_path(path, n) for n in reversed(versions(spark, path)))
    return next((folder for folder in saved if path_exists(spark, os.path.join(folder, COMPLETE))), None)
