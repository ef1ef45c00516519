"""Scan, cleaning, enrichment and rating-merge jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.jobs.common import load_current_tickets
from ticketlens.functions.timestamps import iso_sql
from ticketlens.operators import enrich, etl, ratings
from ticketlens.operators.current import CURRENT_TICKETS_CTE, LATEST_DETAILS_CTE
from ticketlens.session import stored
from ticketlens.sources import readers

RESUME_COLUMNS = [
    "id", "subject", "status", "requester_id", "description", "description_text",
    "requester_email", "conversations",
]


def scan_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_tickets(spark, data_dir)


def scan_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_contacts(spark, data_dir)


def scan_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_agents(spark, data_dir)


def scan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_ratings(spark, data_dir)


def process_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.process_tickets(load_current_tickets(spark, data_dir))


def process_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.process_contacts(readers.scan_contacts(spark, data_dir))


def process_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.process_agents(readers.scan_agents(spark, data_dir))


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_ticket_details(spark, data_dir)


def pending_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.pending_enrichment(load_current_tickets(spark, data_dir), _details(spark, data_dir))


def enrich_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.enrich_tickets(load_current_tickets(spark, data_dir), _details(spark, data_dir))
    return out.select(*enrich.ENRICHED_TICKET_COLUMNS)


def enrich_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.enrich_incremental(load_current_tickets(spark, data_dir), _details(spark, data_dir))
    return out.select(*enrich.ENRICHED_TICKET_COLUMNS, "enriched")


def resume_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current_tickets(spark, data_dir)
    partial = stored(enrich.partial_enrichment(current, _details(spark, data_dir)).select(*RESUME_COLUMNS), "partial")
    return enrich.resume_merge(partial, current.select("id", "subject", "status", "requester_id", "description"))


def latest_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.latest_rating(readers.scan_ratings(spark, data_dir))


def merge_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = ratings.merge_ratings(load_current_tickets(spark, data_dir), readers.scan_ratings(spark, data_dir))
    return merged.select("id", "satisfaction_rating", "rating_label", "feedback")


# ---- DuckDB checks over views named like the tables ----

MERGE_RATINGS_SQL = f"""WITH {CURRENT_TICKETS_CTE},{ratings.LATEST_RATING_CTE},{ratings.MERGED_TICKETS_CTE}
SELECT id, satisfaction_rating, rating_label, feedback FROM merged"""

_ENRICHED = f"""{CURRENT_TICKETS_CTE},{LATEST_DETAILS_CTE},
enriched AS (
  SELECT t.id, t.subject, t.status, t.priority, t.requester_id, t.created_at, t.updated_at,
         coalesce(d.description, t.description) AS description, d.description_text,
         d.requester.email AS requester_email, d.requester.name AS requester_name,
         d.requester.mobile AS requester_mobile, d.requester.phone AS requester_phone, d.conversations
  FROM current_tickets t LEFT JOIN latest_details d ON t.id = d.id)"""

ENRICH_TICKETS_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched"

PENDING_ENRICHMENT_SQL = f"""WITH {_ENRICHED}
SELECT id FROM enriched WHERE NOT (coalesce(len(conversations) > 0, false) OR requester_email IS NOT NULL)"""

PROCESS_AGENTS_SQL = f"""SELECT id, email, name, available, {iso_sql('created_at')} AS created_at,
  {iso_sql('updated_at')} AS updated_at FROM agents"""

SCAN_AGENTS_SQL = "SELECT id, email, name, available, created_at, updated_at FROM agents"


def _details_before(cutoff_sql: str | None) -> str:
    where = f"WHERE fetched_at < {cutoff_sql}" if cutoff_sql else ""
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
        requester.email ASC NULLS LAST, coalesce(len(conversations), -1) DESC) AS _rn
      FROM ticket_details {where}) WHERE _rn = 1"""


def _enriched_from(tickets: str, details: str) -> str:
    return f"""
    SELECT t.id, t.subject, t.status, t.priority, t.requester_id, t.created_at, t.updated_at,
           coalesce(d.description, t.description) AS description, d.description_text,
           d.requester.email AS requester_email, d.requester.name AS requester_name,
           d.requester.mobile AS requester_mobile, d.requester.phone AS requester_phone, d.conversations
    FROM {tickets} t LEFT JOIN ({details}) d ON t.id = d.id"""


_CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_DONE = "(coalesce(len(conversations) > 0, false) OR requester_email IS NOT NULL)"

ENRICH_INCREMENTAL_SQL = f"""WITH {CURRENT_TICKETS_CTE},
first AS ({_enriched_from('current_tickets', _details_before(_CUTOFF))}),
pending_tickets AS (SELECT * FROM current_tickets WHERE id IN (SELECT id FROM first WHERE NOT {_DONE})),
second AS ({_enriched_from('pending_tickets', _details_before(None))}),
out AS (SELECT * FROM first WHERE {_DONE} UNION ALL SELECT * FROM second)
SELECT *, {_DONE} AS enriched FROM out"""

RESUME_MERGE_SQL = f"""WITH {CURRENT_TICKETS_CTE},
had AS (SELECT DISTINCT id FROM ticket_details WHERE fetched_at < {_CUTOFF}),
partial AS ({_enriched_from('(SELECT * FROM current_tickets WHERE id IN (SELECT id FROM had))', _details_before(_CUTOFF))})
SELECT id, subject, status, requester_id, description, description_text, requester_email, conversations,
       true AS from_partial FROM partial
UNION ALL
SELECT id, subject, status, requester_id, description, NULL, NULL, NULL, false
FROM current_tickets WHERE id NOT IN (SELECT id FROM partial)"""

RESUME_COLLECTION_SQL = f"""WITH {CURRENT_TICKETS_CTE},
had AS (SELECT DISTINCT id FROM ticket_details WHERE fetched_at < {_CUTOFF}),
partial AS ({_enriched_from('(SELECT * FROM current_tickets WHERE id IN (SELECT id FROM had))', _details_before(_CUTOFF))}),
done AS (SELECT * FROM partial WHERE {_DONE}),
rest AS ({_enriched_from('(SELECT * FROM current_tickets WHERE id NOT IN (SELECT id FROM done))', _details_before(None))}),
out AS (SELECT * FROM done UNION ALL SELECT * FROM rest)
SELECT *, {_DONE} AS enriched FROM out"""

REENRICH_SAVED_SQL = ENRICH_TICKETS_SQL
