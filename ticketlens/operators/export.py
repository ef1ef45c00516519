"""Help-desk texts with personal data masked, for use outside the support team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import redact_pii
from ticketlens.operators.current import current_tickets, distinct_by_id, latest_details


def redacted_texts(tickets: DataFrame, details: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row for each text that is not null: ``source``, ``ticket_id``, ``item`` and the masked ``text``.

    Sources are the ``subject`` and ``description`` of current tickets (item 0), each ``message``
    of the latest details (item: its position) and the ``feedback`` of survey answers (item: the
    answer's id).  Nothing but the personal data in a text is changed, and no column that names
    or reaches a person is taken along.
    """

    def texts(*named: tuple[str, Column, Column]) -> Column:
        return F.inline(F.array(*(F.struct(F.lit(s).alias("source"), item.cast("long").alias("item"), text.alias("text")) for s, item, text in named)))

    listed = current_tickets(tickets).select(F.col("id").alias("ticket_id"), texts(("subject", F.lit(0), F.col("subject")), ("description", F.lit(0), F.col("description"))))
    said = latest_details(details).select(F.col("id").alias("ticket_id"), F.posexplode("conversations").alias("item", "message"))
    said = said.select("ticket_id", F.lit("message").alias("source"), F.col("item").cast("long"), F.col("message.body_text").alias("text"))
    answers = distinct_by_id(ratings).select("ticket_id", F.lit("feedback").alias("source"), F.col("id").alias("item"), F.col("feedback").alias("text"))
    found = listed.unionByName(said).unionByName(answers).where(F.col("text").isNotNull())
    return found.select("source", "ticket_id", "item", redact_pii("text").alias("text"))
