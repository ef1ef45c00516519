"""Readers of landed help-desk tables.

Landed data arrives either as Parquet tables (one folder or file per entity) or
as JSON pages.  Both readers apply the declared schema, so a column is never
guessed from a sample; Catalyst prunes the columns a query does not use and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlens.sources import schemas
from ticketlens.sources.writers import ISO_TIMESTAMP


def table_path(data_dir: str, name: str) -> str:
    """Location of entity ``name`` under ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet entity with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def read_json_pages(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read landed JSON pages (arrays of records or one record per line)."""
    return (
        spark.read.schema(schemas.BY_NAME[name])
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read landed JSON files, one record a line, of which every one must be readable.

    Columns unknown to the schema are ignored and left-out ones are null.  A broken record,
    or a value of the wrong type, fails the query that reads it.
    """
    reader = spark.read.schema(schemas.BY_NAME[name]).option("mode", "FAILFAST")
    return reader.option("timestampFormat", ISO_TIMESTAMP).json(path)


def scan_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed ticket row, copies and versions included."""
    return read_table(spark, data_dir, "tickets")


def scan_ticket_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed detail call."""
    return read_table(spark, data_dir, "ticket_details")


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed survey answer, the answers as a question-to-code map."""
    return read_table(spark, data_dir, "ratings")


def scan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed contact row, copies included."""
    return read_table(spark, data_dir, "contacts")


def scan_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed agent list."""
    return read_table(spark, data_dir, "agents")


def scan_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def scan_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_history")


def scan_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed change of a ticket's status, copies included."""
    return read_table(spark, data_dir, "status_changes")


def scan_sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_examples")
