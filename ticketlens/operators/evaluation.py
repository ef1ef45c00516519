"""Model evaluation: classification report, ROC AUC and regression metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "metric string, class string, value double"


def confusion_counts(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Count of each (actual, predicted) pair; at most classes x classes rows."""
    return pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def report_rows(confusion: list[tuple[str, str, int]]) -> list[tuple[str, str, float]]:
    """Accuracy and per-class precision, recall, f1 and support, with macro and weighted means."""
    classes = sorted({a for a, _, _ in confusion} | {p for _, p, _ in confusion})
    total = sum(n for _, _, n in confusion)
    correct = sum(n for a, p, n in confusion if a == p)
    rows = [("accuracy", "all", correct / total if total else 0.0)]
    stats = {}
    for c in classes:
        tp = sum(n for a, p, n in confusion if a == c and p == c)
        pred = sum(n for _, p, n in confusion if p == c)
        act = sum(n for a, _, n in confusion if a == c)
        precision = tp / pred if pred else 0.0
        recall = tp / act if act else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        stats[c] = (precision, recall, f1, act)
        rows += [("precision", c, precision), ("recall", c, recall), ("f1", c, f1), ("support", c, float(act))]
    k = len(classes)
    for i, metric in enumerate(["precision", "recall", "f1"]):
        macro = sum(s[i] for s in stats.values()) / k if k else 0.0
        weighted = sum(s[i] * s[3] for s in stats.values()) / total if total else 0.0
        rows += [(metric, "macro", macro), (metric, "weighted", weighted)]
    rows += [("support", "macro", float(total)), ("support", "weighted", float(total))]
    return rows


def classification_report(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Report rows (metric, class, value).  Only the bounded confusion table reaches the driver."""
    spark = pairs.sparkSession
    counts = [(r["actual"], r["predicted"], r["n"]) for r in confusion_counts(pairs, actual, predicted).collect()]
    return spark.createDataFrame(report_rows(counts), REPORT_SCHEMA)


def auc_value(scored: DataFrame, score: str, label: str) -> float | None:
    """Exact area under the ROC curve (ties count one half); None without both classes.

    The evaluator sorts scores across the cluster and sums per partition, so
    no single task sees every row; ``numBins=0`` keeps every distinct score.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y")).filter(
        F.col("s").isNotNull() & F.col("y").isNotNull()
    )
    present = rows.agg(F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") == 0).alias("n")).first()
    if not present["p"] or not present["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(rows))


def roc_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    spark: SparkSession = scored.sparkSession
    return spark.createDataFrame([(auc_value(scored, score, label),)], "auc double")


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """mse, mae and r2 in one aggregation; r2 is null when every actual value is equal."""
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    n = F.count(err)
    sst = F.var_pop(F.col(actual).cast("double")) * n
    return df.agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - F.sum(err * err) / sst).alias("r2"),
    )
