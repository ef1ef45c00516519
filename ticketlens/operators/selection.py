"""Row selections over tickets, ratings and conversations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import codes
from ticketlens.functions.timestamps import iso_sql, parse_iso, utc_literal
from ticketlens.operators.current import CURRENT_TICKETS_CTE, LATEST_DETAILS_CTE

DEFAULT_SINCE = _dt.datetime(2026, 3, 1, tzinfo=_dt.timezone.utc)


def _ts(value) -> Column:
    return value if isinstance(value, Column) else utc_literal(value)


def tickets_updated_since(current: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Tickets whose parsed updated_at is at or after ``since``; unreadable dates never qualify."""
    return current.filter(parse_iso("updated_at") >= _ts(since))


def ratings_filtered(ratings: DataFrame, since=DEFAULT_SINCE, user_id: int | None = None) -> DataFrame:
    """Distinct answers created at or after ``since``, optionally of one user."""
    cond = parse_iso("created_at") >= _ts(since)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return ratings.filter(cond).dropDuplicates(["id"])


def ticket_explorer(current: DataFrame, statuses=("Open", "Pending"), priorities=(3, 4)) -> DataFrame:
    """Tickets whose status name and priority are among the chosen ones; an empty choice gives none."""
    statuses, priorities = list(statuses), list(priorities)
    name = codes.status_name("status")
    if not statuses or not priorities:
        cond = F.lit(False)
    else:
        cond = name.isin(statuses) & F.col("priority").isin(priorities)
    return current.filter(cond).select(
        "id", "subject", name.alias("status_name"), "priority", parse_iso("created_at").alias("created_at")
    )


def first_reply_at(conversations: Column) -> Column:
    """Earliest parsed time of a public agent message (not incoming, not private) in a conversation list.

    Evaluated inside each row with array functions, so it needs no explode and
    no shuffle.
    """
    replies = F.filter(conversations, lambda m: (~m["incoming"]) & (~m["private"]))
    return F.array_min(F.transform(replies, lambda m: parse_iso(m["created_at"])))


def first_response(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Per current ticket: the first public agent reply and the hours to it from creation.

    Tickets without details or without a reply get nulls.
    """
    from ticketlens.functions.timestamps import as_timestamp, hours_between

    replies = latest.select(F.col("id").alias("_rid"), first_reply_at(F.col("conversations")).alias("first_response_at"))
    joined = current.join(replies, current["id"] == replies["_rid"], "left")
    return joined.select(
        "id",
        "first_response_at",
        hours_between(as_timestamp(current, "created_at"), F.col("first_response_at")).alias("first_response_hours"),
    )


def ticket_conversations(latest: DataFrame) -> DataFrame:
    """One row per message of each ticket's latest detail row, with its position from 0."""
    exploded = latest.select(F.col("id").alias("ticket_id"), F.posexplode("conversations").alias("position", "m"))
    return exploded.select(
        "ticket_id",
        F.col("position").cast("int").alias("position"),
        F.col("m.id").alias("message_id"),
        F.col("m.user_id").alias("user_id"),
        F.col("m.incoming").alias("incoming"),
        F.col("m.private").alias("private"),
        F.col("m.body_text").alias("body_text"),
        parse_iso(F.col("m.created_at")).alias("created_at"),
    )


# ---- DuckDB checks over views named like the tables ----

TICKET_EXPLORER_SQL = f"""WITH {CURRENT_TICKETS_CTE}
SELECT id, subject, {codes.status_name_sql('status')} AS status_name, priority, {iso_sql('created_at')} AS created_at
FROM current_tickets
WHERE {codes.status_name_sql('status')} IN ('Open', 'Pending') AND priority IN (3, 4)"""

TICKETS_UPDATED_SINCE_SQL = f"""WITH {CURRENT_TICKETS_CTE}
SELECT id, subject, status, priority, created_at, updated_at, requester_id, responder_id, group_id, fetched_at
FROM current_tickets WHERE {iso_sql('updated_at')} >= TIMESTAMP '2026-03-01 00:00:00'"""

RATINGS_FILTERED_SQL = f"""SELECT DISTINCT ON (id) * FROM ratings
WHERE {iso_sql('created_at')} >= TIMESTAMP '2026-03-01 00:00:00'"""

TICKET_CONVERSATIONS_SQL = f"""WITH {LATEST_DETAILS_CTE},
m AS (SELECT id AS ticket_id, unnest(range(len(conversations))) AS position, conversations
      FROM latest_details WHERE len(conversations) > 0)
SELECT ticket_id, position::INTEGER AS position, conversations[position + 1].id AS message_id,
       conversations[position + 1].user_id AS user_id, conversations[position + 1].incoming AS incoming,
       conversations[position + 1].private AS private, conversations[position + 1].body_text AS body_text,
       {iso_sql('conversations[position + 1].created_at')} AS created_at
FROM m"""

FIRST_RESPONSE_SQL = f"""WITH {CURRENT_TICKETS_CTE},{LATEST_DETAILS_CTE},
r AS (SELECT id AS rid, list_min(list_transform(
        list_filter(conversations, lambda m: NOT m.incoming AND NOT m.private),
        lambda m: {iso_sql('m.created_at')})) AS first_response_at
      FROM latest_details)
SELECT t.id, r.first_response_at,
       (epoch_us(r.first_response_at) - epoch_us({iso_sql('t.created_at')})) / 3600000000.0 AS first_response_hours
FROM current_tickets t LEFT JOIN r ON t.id = r.rid"""
