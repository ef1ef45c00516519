"""Erases customers who asked for it from all landed tables.

The people are found by contact id and by e-mail, their tickets by requester and by
the e-mail in the ticket's details.  Every table is then written to a new place without
their rows; the landed tables are left to their owner.  What is kept of a run besides
the new tables is ids only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.fields import plain_email
from ticketlens.session import stored
from ticketlens.sources.writers import read_curated, write_table

#: Each table with the columns that name a ticket or a contact in it.
TICKET_COLUMNS = {"tickets": "id", "ticket_details": "id", "status_changes": "ticket_id", "ratings": "ticket_id"}
CONTACT_COLUMNS = {"contacts": "id", "ratings": "user_id"}


def same_people(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Ids of the requested contacts and of all others with the e-mail of one of them."""
    known = contacts.select("id", plain_email("email").alias("email"))
    emails = known.join(requests.select("id"), "id", "left_semi").select("email").where("email is not null")
    return known.join(emails, "email", "left_semi").select("id").unionByName(requests.select("id")).distinct()


def tickets_of(people: DataFrame, contacts: DataFrame, tickets: DataFrame, details: DataFrame) -> DataFrame:
    """Ids of the tickets that any version ascribes to one of ``people``, or whose details hold their e-mail."""
    asked = tickets.select("id", F.col("requester_id").alias("contact"))
    asked = asked.join(people.select(F.col("id").alias("contact")), "contact", "left_semi").select("id")
    emails = contacts.join(people, "id", "left_semi").select(plain_email("email").alias("email")).where("email is not null")
    written = details.select("id", plain_email("requester.email").alias("email")).join(emails, "email", "left_semi").select("id")
    return asked.unionByName(written).distinct()


def _marked(rows: DataFrame, found: list[tuple[str, DataFrame]]) -> tuple[DataFrame, Column]:
    """``rows`` with a mark for each (column, ids) that they are found by, and whether any mark is set."""
    marks = []
    for column, ids in found:
        mark = f"_erased_by_{column}"
        ids = ids.select(F.col("id").alias(f"_{column}"), F.lit(True).alias(mark))
        rows = rows.join(ids, F.col(column) == F.col(f"_{column}"), "left").drop(f"_{column}")
        marks.append(mark)
    return rows, F.coalesce(*marks, F.lit(False))


def erase_customers(requests: DataFrame, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes ``tables`` under ``out_dir`` without the people in ``requests`` and returns the proof.

    ``requests`` has the ``id`` of each contact to erase; ``tables`` are the landed
    contacts, tickets, ticket_details, status_changes and ratings by name.  All versions
    and copies of a row go; every other row is written unchanged.  The proof has one row
    for each ``table_name`` and erased ``id`` of that table, with the number of ``rows``; it
    is written as the table ``erased``.
    Erasing the same people from the written tables again finds nothing.
    """
    people = stored(same_people(requests, tables["contacts"]), "erased-contacts")
    tickets = stored(tickets_of(people, tables["contacts"], tables["tickets"], tables["ticket_details"]), "erased-tickets")
    proofs = []
    for name, rows in tables.items():
        found = [(columns[name], ids) for columns, ids in ((TICKET_COLUMNS, tickets), (CONTACT_COLUMNS, people)) if name in columns]
        marked, erased = _marked(rows, found)
        write_table(marked.where(~erased).select(*rows.columns), os.path.join(out_dir, f"{name}.parquet"))
        proofs.append(marked.where(erased).groupBy("id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "id", "rows"))
    proof = proofs[0]
    for more in proofs[1:]:
        proof = proof.unionByName(more)
    return read_curated(requests.sparkSession, write_table(proof, os.path.join(out_dir, "erased")))
