"""The ETL run: clean landed tickets, contacts and agents, merge the newest
survey rating of each ticket, and write the curated tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.current import current_tickets
from ticketlens.operators.etl import process_agents, process_contacts, process_tickets
from ticketlens.operators.ratings import merge_ratings
from ticketlens.sources.readers import read_json_records
from ticketlens.sources.writers import read_curated, write_table

CURATED = ("tickets", "contacts", "agents")


def curated_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def etl_run(out_dir: str, tickets: DataFrame | None = None, ratings: DataFrame | None = None,
            contacts: DataFrame | None = None, agents: DataFrame | None = None) -> dict[str, str]:
    """Processes whichever entities are given and replaces their curated tables under ``out_dir``.

    Returns the written table paths by name.  Running twice on the same input
    replaces the tables; nothing is duplicated.
    """
    written = {}
    if tickets is not None:
        curated = merge_ratings(process_tickets(current_tickets(tickets)), ratings)
        written["tickets"] = write_table(curated, curated_path(out_dir, "tickets"))
    if contacts is not None:
        written["contacts"] = write_table(process_contacts(contacts), curated_path(out_dir, "contacts"))
    if agents is not None:
        written["agents"] = write_table(process_agents(agents), curated_path(out_dir, "agents"))
    return written


def etl_from_files(spark: SparkSession, out_dir: str, tickets_path: str, ratings_path: str | None = None) -> DataFrame:
    """The curated tickets built from JSON files of (enriched) tickets and, if there are any, survey answers.

    Enriched tickets carry their fuller description in place of the listed one; their
    conversations and requester contacts are not kept.  A record that cannot be read fails the run.
    """
    tickets = read_json_records(spark, tickets_path, "tickets")
    ratings = read_json_records(spark, ratings_path, "ratings") if ratings_path else None
    etl_run(out_dir, tickets, ratings)
    return read_curated_tickets(spark, out_dir)


def read_curated_tickets(spark, out_dir: str) -> DataFrame:
    return read_curated(spark, curated_path(out_dir, "tickets"))
