"""Report and selection jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.jobs.common import load_current_tickets, load_merged_tickets
from ticketlens.operators import enrich, reports, selection
from ticketlens.operators.current import latest_details
from ticketlens.operators.resolution import resolution_times
from ticketlens.operators.surges import ticket_surges
from ticketlens.sources import readers

TICKET_ROW_COLUMNS = [
    "id", "subject", "status", "priority", "created_at", "updated_at",
    "requester_id", "responder_id", "group_id", "fetched_at",
]


def status_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_distribution(load_current_tickets(spark, data_dir))


def priority_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.priority_distribution(load_current_tickets(spark, data_dir))


def daily_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_tickets(load_current_tickets(spark, data_dir))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(readers.scan_ratings(spark, data_dir))


def rating_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_coverage(readers.scan_ratings(spark, data_dir), load_merged_tickets(spark, data_dir))


def enrichment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich.enrich_tickets(load_current_tickets(spark, data_dir), readers.scan_ticket_details(spark, data_dir))
    return reports.enrichment_coverage(enriched)


def filter_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_options(load_current_tickets(spark, data_dir))


def ticket_explorer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.ticket_explorer(load_current_tickets(spark, data_dir))


def tickets_updated_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.tickets_updated_since(load_current_tickets(spark, data_dir)).select(*TICKET_ROW_COLUMNS)


def ratings_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.ratings_filtered(readers.scan_ratings(spark, data_dir))


def ticket_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.ticket_conversations(latest_details(readers.scan_ticket_details(spark, data_dir)))


def agent_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_workload(load_merged_tickets(spark, data_dir), readers.scan_agents(spark, data_dir))


def first_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_details(readers.scan_ticket_details(spark, data_dir))
    return selection.first_response(load_current_tickets(spark, data_dir), latest)


def backlog_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.backlog_aging(load_current_tickets(spark, data_dir))


def due_date_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_details(readers.scan_ticket_details(spark, data_dir))
    return reports.due_date_breaches(load_current_tickets(spark, data_dir), latest)


def customer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_profiles(load_merged_tickets(spark, data_dir), readers.scan_contacts(spark, data_dir))


def resolution_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every ticket was solved, how long it was worked on and waited, and how often it was reopened."""
    return resolution_times(readers.scan_status_changes(spark, data_dir))


def ticket_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_surges(load_current_tickets(spark, data_dir))
