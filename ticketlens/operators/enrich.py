"""Enrichment of tickets with their landed detail calls.

A detail call adds the conversation list, the requester's contact fields and
both descriptions.  Enrichment is a left join of current tickets with the
latest detail row of each id; incremental and resumed runs are anti and semi
joins plus unions on the ticket id, so no ticket is looked up one at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.timestamps import utc_literal
from ticketlens.operators.current import detail_order, latest_details
from ticketlens.operators.reports import is_enriched
from ticketlens.sources.schemas import CONVERSATION

DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)

DETAIL_FIELDS = ["description", "description_text", "requester", "conversations"]
REQUESTER_FIELDS = ["email", "name", "mobile", "phone"]
ENRICHMENT_COLUMNS = [
    "description_text",
    "requester_email",
    "requester_name",
    "requester_mobile",
    "requester_phone",
    "conversations",
]
ENRICHED_TICKET_COLUMNS = [
    "id",
    "subject",
    "status",
    "priority",
    "requester_id",
    "created_at",
    "updated_at",
    "description",
    *ENRICHMENT_COLUMNS,
]


def _ts(value) -> Column:
    return value if isinstance(value, Column) else utc_literal(value)


def enrich_tickets(current: DataFrame, details: DataFrame, includes=("conversations", "requester")) -> DataFrame:
    """Current tickets with conversations, requester fields and both descriptions.

    Each ticket takes its latest detail row.  Without one it keeps its own
    columns and the added ones are null; detail rows of unknown ids are dropped.
    """
    return _with_detail(_joined(current, details, "left"), current.columns, includes)


def _joined(current: DataFrame, details: DataFrame, how: str) -> DataFrame:
    """Tickets with their latest detail row as ``_detail``."""
    latest = latest_details(details).select(F.col("id").alias("_detail_id"), F.struct(*DETAIL_FIELDS).alias("_detail"))
    return current.join(latest, current["id"] == latest["_detail_id"], how)


def _with_detail(joined: DataFrame, columns: list[str], includes=("conversations", "requester")) -> DataFrame:
    """The ticket ``columns`` of ``joined`` and what its ``_detail`` adds to them."""
    detail = F.col("_detail")
    exprs = {
        "description": F.coalesce(detail["description"], F.col("description")),
        "description_text": detail["description_text"],
    }
    for f in REQUESTER_FIELDS:
        exprs[f"requester_{f}"] = detail["requester"][f] if "requester" in includes else F.lit(None).cast("string")
    conv = detail["conversations"]
    exprs["conversations"] = conv if "conversations" in includes else F.lit(None).cast(T.ArrayType(CONVERSATION))
    kept = [c for c in columns if c not in ENRICHMENT_COLUMNS]
    return joined.select(*kept, "_detail").withColumns(exprs).drop("_detail")


def enriched_flag(df: DataFrame) -> Column:
    return is_enriched(F.col("conversations"), F.col("requester_email"))


def pending_enrichment(current: DataFrame, details: DataFrame) -> DataFrame:
    """Ids of tickets with neither a non-empty conversation list nor a requester e-mail."""
    enriched = enrich_tickets(current, details)
    return enriched.filter(~enriched_flag(enriched)).select("id")


def enrich_incremental(current: DataFrame, details: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Two runs: details before ``cutoff``, then only the tickets still pending, from any detail.

    Tickets finished in the first run keep exactly what it gave them.
    """
    both = _two_versions(details, cutoff)
    done = is_enriched(F.col("_early.conversations"), F.col("_early.requester.email"))
    joined = current.join(both, current["id"] == both["_detail_id"], "left")
    out = _with_detail(joined.withColumn("_detail", F.when(done, F.col("_early")).otherwise(F.col("_latest"))), current.columns)
    return out.withColumn("enriched", enriched_flag(out))


def _two_versions(details: DataFrame, cutoff) -> DataFrame:
    """Each ticket's latest detail row and its latest one before ``cutoff``, from one pass over the details."""
    own = Window.partitionBy("id")
    early = F.col("fetched_at") < _ts(cutoff)
    ranked = details.withColumn("_place", F.row_number().over(own.orderBy(*detail_order())))
    # The order is by falling time, so the first row before the cutoff is the latest of those.
    ranked = ranked.withColumn("_early_place", F.min(F.when(early, F.col("_place"))).over(own))
    picked, detail = ranked.where("_place = 1 or _place = _early_place"), F.struct(*DETAIL_FIELDS)
    return picked.groupBy(F.col("id").alias("_detail_id")).agg(
        F.first(F.when(F.col("_place") == 1, detail), ignorenulls=True).alias("_latest"),
        F.first(F.when(F.col("_place") == F.col("_early_place"), detail), ignorenulls=True).alias("_early"),
    )


def resume_merge(partial: DataFrame, basic: DataFrame) -> DataFrame:
    """A partial enriched result plus the basic tickets whose id it lacks.

    ``from_partial`` tells which side a row came from; no id appears twice.
    """
    rest = basic.join(partial.select("id"), "id", "left_anti")
    for c in partial.columns:
        if c not in rest.columns:
            rest = rest.withColumn(c, F.lit(None).cast(partial.schema[c].dataType))
    return partial.withColumn("from_partial", F.lit(True)).unionByName(
        rest.select(*partial.columns).withColumn("from_partial", F.lit(False))
    )


def partial_enrichment(current: DataFrame, details: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Enrichment from details landed before ``cutoff``, for tickets that had such a row."""
    early = details.filter(F.col("fetched_at") < _ts(cutoff))
    return _with_detail(_joined(current, early, "inner"), current.columns)


def resume_enrichment(saved: DataFrame, current: DataFrame, details: DataFrame) -> DataFrame:
    """Completes a saved partial enrichment.

    Saved rows that are enriched stay unchanged; saved pending rows and tickets
    missing from the save are enriched from their latest detail row.  The
    result carries ``enriched``; running it again on its output changes nothing.
    """
    saved = saved.select(*ENRICHED_TICKET_COLUMNS)
    done = saved.filter(enriched_flag(saved))
    todo = current.join(done.select("id"), "id", "left_anti")
    fresh = enrich_tickets(todo, details).select(*ENRICHED_TICKET_COLUMNS)
    out = done.unionByName(fresh)
    return out.withColumn("enriched", enriched_flag(out))
