"""Per-customer features and targets for the churn and satisfaction models.

Every feature table is one ``groupBy("requester_id").agg(...)`` over scored
current tickets.  The aggregation is partial before the shuffle, so a customer
holding a large share of all tickets (an integration account, say) arrives at
its reducer as one partial row per map task, never as all of its tickets.
Global statistics (min, max, mean, deviation over customers) are scalar
subqueries that Catalyst runs once and inlines; no join or driver loop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import as_timestamp, utc_literal, whole_days_between
from ticketlens.operators.kpis import REPEAT_STATUS, response_hours

DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)

CHURN_FEATURES = ["ticket_count", "avg_response_time", "negative_rate", "reopened_count", "avg_priority"]
SATISFACTION_FEATURES = ["ticket_count", "avg_response_time", "avg_sentiment", "negative_rate", "avg_priority"]


def _customers(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("requester_id").isNotNull())


def _negative(scored: DataFrame) -> Column:
    return F.count_if(F.col("sentiment_label") == "negative")


def churn_features(scored: DataFrame, repeat_status: int = REPEAT_STATUS) -> DataFrame:
    """ticket_count, avg_response_time (0 if none), negative_rate, reopened_count, avg_priority (null if none)."""
    hours = response_hours(scored)
    return (
        _customers(scored)
        .withColumn("_hours", hours)
        .groupBy("requester_id")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.coalesce(F.avg("_hours"), F.lit(0.0)).alias("avg_response_time"),
            (_negative(scored) / F.count(F.lit(1))).alias("negative_rate"),
            F.count_if(F.col("status") == repeat_status).alias("reopened_count"),
            F.avg(F.col("priority").cast("double")).alias("avg_priority"),
        )
    )


def churn_label(current: DataFrame, as_of=DEFAULT_AS_OF, threshold_days: int = 90) -> DataFrame:
    """churn = 1 when more than ``threshold_days`` whole days passed since the last update.

    Days are elapsed 24-hour periods, not calendar dates; a customer without
    any valid update date, or updated after ``as_of``, is 0.
    """
    as_of_col = as_of if isinstance(as_of, Column) else utc_literal(as_of)
    last = (
        _customers(current)
        .groupBy("requester_id")
        .agg(F.max(as_timestamp(current, "updated_at")).alias("_last"))
    )
    days = whole_days_between(F.col("_last"), as_of_col)
    return last.select(
        "requester_id",
        days.alias("days_since_last"),
        F.when(days > threshold_days, 1).otherwise(0).cast("int").alias("churn"),
    )


def training_set(features: DataFrame, labels: DataFrame, label: str = "churn") -> DataFrame:
    """Features joined with their target on requester_id; customers with any null are dropped."""
    return features.join(labels.select("requester_id", label), "requester_id", "inner").dropna()


def satisfaction_features(scored: DataFrame) -> DataFrame:
    """ticket_count, avg_response_time, avg_sentiment, negative_rate, avg_priority; nulls become 0."""
    hours = response_hours(scored)
    out = (
        _customers(scored)
        .withColumn("_hours", hours)
        .groupBy("requester_id")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.avg("_hours").alias("avg_response_time"),
            F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"),
            (_negative(scored) / F.count(F.lit(1))).alias("negative_rate"),
            F.avg(F.col("priority").cast("double")).alias("avg_priority"),
        )
    )
    return out.fillna(0.0, subset=["avg_response_time", "avg_sentiment", "negative_rate", "avg_priority"])


def satisfaction_target(features: DataFrame, source: str = "avg_sentiment") -> DataFrame:
    """10 * (m - min) / (max - min + 1e-6) of each customer's ``source`` value.

    The default target rescales a feature, so a model fed both will look far
    better than it is; pass another ``source`` column for a real target.
    """
    bounds = features.agg(F.min(source).alias("lo"), F.max(source).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    value = F.lit(10.0) * (F.col(source) - lo) / (hi - lo + F.lit(1e-6))
    return features.select("requester_id", value.alias("satisfaction"))


def standard_scale(rows: DataFrame, columns: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Z-scores with the mean and population deviation of ``stats`` (default: the rows themselves).

    A column with zero deviation is divided by 1.
    """
    source = stats if stats is not None else rows
    moments = source.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    )
    out = {}
    for c in columns:
        mean = moments.select(f"m_{c}").scalar()
        sd = moments.select(f"s_{c}").scalar()
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        out[c] = (F.col(c).cast("double") - mean) / scale
    return rows.withColumns(out)
