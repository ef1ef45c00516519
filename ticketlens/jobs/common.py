"""Shared inputs of the jobs: current tickets and tickets with their newest rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.current import current_tickets
from ticketlens.operators.ratings import merge_ratings
from ticketlens.sources import readers


def load_current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_tickets(readers.scan_tickets(spark, data_dir))


def load_merged_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tickets with the newest rating's score, label and feedback."""
    return merge_ratings(load_current_tickets(spark, data_dir), readers.scan_ratings(spark, data_dir))


def ticket_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customer models learn from: the landed tickets without their texts."""
    columns = ["id", "requester_id", "status", "priority", "created_at", "updated_at", "fetched_at"]
    return readers.scan_tickets(spark, data_dir).select(*columns)
