"""Picking the current version of each landed record.

A ticket id recurs when a later version was landed, sometimes out of order, and
page overlaps land exact copies.  The current version is the row with the
latest parsed ``updated_at`` (missing dates last), then the latest
``fetched_at``.  The pick is a ``row_number() = 1`` window partitioned by id;
Catalyst turns it into a per-partition group limit before the shuffle, so each
map task ships at most one row per id.  Ids are near-unique, so no partition is
hot even when a few ids recur many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import iso_sql, parse_iso


def latest_per_key(df: DataFrame, key: str, *order) -> DataFrame:
    """The first row of each ``key`` under ``order``; other rows are dropped."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Small scalar columns that settle a tie between two versions with equal dates.
# The long text columns are left out on purpose: sorting on them would make
# every query read them, even one that only counts statuses.
TICKET_TIE_BREAK = [
    "status", "priority", "type", "subject", "requester_id",
    "responder_id", "group_id", "created_at", "due_by", "fr_due_by",
]


def _tie_break(df: DataFrame, names: list[str]) -> list:
    order = [F.col(c).asc_nulls_last() for c in names if c in df.columns]
    if "tags" in df.columns and names is TICKET_TIE_BREAK and df.schema["tags"].dataType.typeName() == "array":
        order.append(F.array_join("tags", ",").asc_nulls_last())
    return order


def version_order(tickets: DataFrame) -> list[Column]:
    """The order of a ticket's versions, the current one first."""
    newest = [parse_iso("updated_at").desc_nulls_last(), F.col("fetched_at").desc_nulls_last()]
    return newest + _tie_break(tickets, TICKET_TIE_BREAK)


def current_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket id: latest parsed updated_at (nulls last), then latest fetched_at."""
    return latest_per_key(tickets, "id", *version_order(tickets))


def detail_order() -> list[Column]:
    """The order of a ticket's detail rows, the one that counts first."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("requester.email").asc_nulls_last(), F.size("conversations").desc()]


def latest_details(details: DataFrame) -> DataFrame:
    """One detail row per ticket id: the latest fetched."""
    return latest_per_key(details, "id", *detail_order())


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse rows that are copies of each other (equal key means equal row)."""
    return df.dropDuplicates([key])


# DuckDB text of current_tickets over a view named tickets, as a CTE.
CURRENT_TICKETS_CTE = f"""
current_tickets AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY {iso_sql('updated_at')} DESC NULLS LAST, fetched_at DESC NULLS LAST,
      {', '.join(c + ' ASC NULLS LAST' for c in TICKET_TIE_BREAK)}, array_to_string(tags, ',') ASC NULLS LAST) AS _rn
    FROM tickets) WHERE _rn = 1
)"""

# DuckDB text of latest_details over a view named ticket_details, as a CTE.
LATEST_DETAILS_CTE = """
latest_details AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
      requester.email ASC NULLS LAST, coalesce(len(conversations), -1) DESC) AS _rn
    FROM ticket_details) WHERE _rn = 1
)"""
