"""Jobs that write and read back: snapshots, curated tables, KPI history, SQL, runs.

Each job writes under a fresh folder of the cluster's shared folder (the
session's ``spark.checkpoint.dir``), never into the landed data.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.jobs.common import load_current_tickets
from ticketlens.operators import enrich, etl, kpis
from ticketlens.operators.current import TICKET_TIE_BREAK, current_tickets
from ticketlens.operators.export import redacted_texts
from ticketlens.plans import collection, offline
from ticketlens.plans.etl import etl_run, read_curated_tickets
from ticketlens.session import model_dir, new_run_dir
from ticketlens.sources import readers, schemas
from ticketlens.streaming.sync import read_synced, sync_available
from ticketlens.sources.writers import (
    append_metrics,
    append_new_rows,
    read_curated,
    read_json_snapshot,
    write_json_snapshot,
    write_table,
)

APPEND_COLUMNS = [
    "id", "subject", "status", "priority", "created_at", "updated_at", "requester_id", "responder_id", "fetched_at",
]
DEFAULT_SQL = (
    "SELECT t.status_name, count(*) AS tickets, count(DISTINCT t.requester_id) AS customers, "
    "count(DISTINCT a.id) AS agents FROM tickets t LEFT JOIN agents a ON t.responder_id = a.id "
    "GROUP BY t.status_name"
)


def json_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "tickets-snapshot")
    path = write_json_snapshot(readers.scan_tickets(spark, data_dir), base)
    return read_json_snapshot(spark, path, schemas.TICKETS)


def table_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(new_run_dir(spark, "curated"), "tickets")
    write_table(etl.process_tickets(load_current_tickets(spark, data_dir)), path, mode="replace")
    return read_curated(spark, path)


def metrics_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the landed history into a working table, appends this run's KPI rows, reads it all back."""
    path = os.path.join(new_run_dir(spark, "history"), "kpi_history")
    write_table(readers.scan_kpi_history(spark, data_dir), path)
    from ticketlens.jobs.common import load_merged_tickets

    return append_metrics(path, kpis.kpi_snapshot(load_merged_tickets(spark, data_dir)))


def register_curated_views(spark: SparkSession, data_dir: str) -> None:
    """Curated tickets, contacts and agents and the KPI history as temporary views."""
    etl.process_tickets(load_current_tickets(spark, data_dir)).createOrReplaceTempView("tickets")
    etl.process_contacts(readers.scan_contacts(spark, data_dir)).createOrReplaceTempView("contacts")
    etl.process_agents(readers.scan_agents(spark, data_dir)).createOrReplaceTempView("agents")
    readers.scan_kpi_history(spark, data_dir).createOrReplaceTempView("kpi_history")


def run_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    register_curated_views(spark, data_dir)
    return spark.sql(sql)


def sql_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sql(spark, data_dir)


def append_new_tickets_job(spark: SparkSession, data_dir: str,
                           cutoff: _dt.datetime = enrich.DEFAULT_CUTOFF) -> DataFrame:
    """Saved table from rows fetched before the cutoff, then an insert-only append of the rest."""
    tickets = readers.scan_tickets(spark, data_dir)
    cut = F.lit(cutoff)
    path = os.path.join(new_run_dir(spark, "saved-tickets"), "tickets")
    append_new_rows(tickets.filter(F.col("fetched_at") < cut), path)
    append_new_rows(tickets.filter(F.col("fetched_at") >= cut), path)
    return read_curated(spark, path).select(*APPEND_COLUMNS)


def etl_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "etl")
    etl_run(
        out,
        readers.scan_tickets(spark, data_dir),
        readers.scan_ratings(spark, data_dir),
        readers.scan_contacts(spark, data_dir),
        readers.scan_agents(spark, data_dir),
    )
    return read_curated_tickets(spark, out)


def offline_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline.offline_run(
        spark,
        new_run_dir(spark, "offline"),
        readers.scan_tickets(spark, data_dir),
        readers.scan_ratings(spark, data_dir),
        readers.scan_contacts(spark, data_dir),
        readers.scan_agents(spark, data_dir),
        readers.scan_kpi_history(spark, data_dir),
        model_root=model_dir(spark, "offline-run", readers.scan_tickets(spark, data_dir), readers.scan_ratings(spark, data_dir)),
    )


def sync_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ticket versions taken in as a stream, the newest of each ticket winning."""
    run = new_run_dir(spark, "sync")
    table = os.path.join(run, "tickets")
    landed = os.path.join(data_dir, "tickets.*")  # a stream takes a single file only by a pattern
    sync_available(spark, landed, table, os.path.join(run, "progress"), parts=8)
    return read_synced(spark, table)


def redacted_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All help-desk texts with personal data masked, written to a new place."""
    texts = redacted_texts(readers.scan_tickets(spark, data_dir), readers.scan_ticket_details(spark, data_dir), readers.scan_ratings(spark, data_dir))
    return read_curated(spark, write_table(texts, new_run_dir(spark, "redacted-texts")))


def resume_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "enriched-tickets")
    current = load_current_tickets(spark, data_dir)
    details = readers.scan_ticket_details(spark, data_dir)
    collection.save_partial(current, details, base)
    return collection.resume_collection(current, details, base)


def reenrich_saved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "saved-tickets")
    write_json_snapshot(current_tickets(readers.scan_tickets(spark, data_dir)), base)
    return collection.reenrich_saved(base, readers.scan_ticket_details(spark, data_dir))


def ratings_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import logging

    dist, counts = collection.ratings_collection(readers.scan_ratings(spark, data_dir), new_run_dir(spark, "ratings"))
    logging.getLogger("ticketlens").info("ratings landed: %(ratings)s, distinct rated tickets: %(rated_tickets)s", counts)
    return dist


# ---- DuckDB checks over views named like the tables ----

_EARLIEST_ORDER = "fetched_at ASC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in ["updated_at", *TICKET_TIE_BREAK])

APPEND_NEW_TICKETS_SQL = f"""WITH
saved AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EARLIEST_ORDER}) AS _rn
  FROM tickets WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE _rn = 1),
batch AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EARLIEST_ORDER}) AS _rn
  FROM tickets WHERE fetched_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE _rn = 1),
out AS (SELECT * FROM saved UNION ALL SELECT * FROM batch WHERE id NOT IN (SELECT id FROM saved))
SELECT id, subject, status, priority, created_at, updated_at, requester_id, responder_id,
       timezone('UTC', fetched_at) AS fetched_at FROM out"""

_TICKET_COLUMNS = (
    "id, subject, description, status, priority, type, created_at, updated_at, due_by, fr_due_by, "
    "requester_id, responder_id, group_id, tags, custom_fields, timezone('UTC', fetched_at) AS fetched_at"
)

SCAN_TICKETS_SQL = f"SELECT {_TICKET_COLUMNS} FROM tickets"

JSON_SNAPSHOT_SQL = SCAN_TICKETS_SQL

SCAN_CONTACTS_SQL = "SELECT * FROM contacts"

SCAN_RATINGS_SQL = "SELECT * FROM ratings"

INCREMENTAL_INGEST_SQL = f"""SELECT {_TICKET_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EARLIEST_ORDER}, array_to_string(tags, ',') ASC NULLS LAST,
    (custom_fields IS NULL) ASC) AS _rn
  FROM tickets) WHERE _rn = 1"""
