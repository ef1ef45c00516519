"""Cleaning landed entities into curated tables (one ``select`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import codes
from ticketlens.functions.fields import custom_fields_json, flatten_tags
from ticketlens.functions.text import clean_text
from ticketlens.functions.timestamps import parse_iso

TICKET_DATES = ["created_at", "updated_at", "due_by", "fr_due_by"]

CURATED_TICKET_COLUMNS = [
    "id",
    "subject",
    "description",
    "status",
    "status_name",
    "priority",
    "type",
    "created_at",
    "updated_at",
    "due_by",
    "fr_due_by",
    "requester_id",
    "responder_id",
    "group_id",
    "tags",
    "custom_fields",
    "cleaned_text",
]


def _is_text(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "string"


def process_tickets(current: DataFrame, text_column: str | None = None, carried: list[str] | None = None) -> DataFrame:
    """Curated tickets: cleaned text, parsed dates, flat tags and fields, status name.

    The text cleaned is ``text_column`` when given, else ``description``, else
    ``subject``; without any of them it is empty.  ``subject``, ``description``
    and ``type`` are kept as landed (only ``cleaned_text`` is redacted).  Columns
    named in ``carried`` follow unchanged.
    """
    cols = current.columns
    source = text_column or next((c for c in ("description", "subject") if c in cols), None)
    text = clean_text(F.col(source)) if source else F.lit("")
    exprs = {
        "id": F.col("id").cast("long"),
        "status_name": codes.status_name("status") if "status" in cols else F.lit(None).cast("string"),
        "cleaned_text": text,
    }
    for c in TICKET_DATES:
        if c in cols:
            exprs[c] = parse_iso(c)
    if "tags" in cols:
        exprs["tags"] = flatten_tags("tags", _is_text(current, "tags"))
    if "custom_fields" in cols:
        exprs["custom_fields"] = custom_fields_json("custom_fields", _is_text(current, "custom_fields"))
    out = current.withColumns(exprs)
    return out.select(*[c for c in CURATED_TICKET_COLUMNS if c in out.columns], *(carried or []))


def process_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with parsed dates and flat tags and fields; copies collapse by id."""
    cols = contacts.columns
    exprs = {c: parse_iso(c) for c in ("created_at", "updated_at") if c in cols}
    if "tags" in cols:
        exprs["tags"] = flatten_tags("tags", _is_text(contacts, "tags"))
    if "custom_fields" in cols:
        exprs["custom_fields"] = custom_fields_json("custom_fields", _is_text(contacts, "custom_fields"))
    return contacts.dropDuplicates(["id"]).withColumns(exprs)


def process_agents(agents: DataFrame) -> DataFrame:
    """Agents with parsed dates; every other column kept and copies of a row collapsed."""
    exprs = {c: parse_iso(c) for c in ("created_at", "updated_at") if c in agents.columns}
    return agents.dropDuplicates(["id"]).withColumns(exprs)
