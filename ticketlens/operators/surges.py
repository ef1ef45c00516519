"""Days on which far more tickets than usual came in about one topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import as_timestamp, iso_sql, utc_date
from ticketlens.operators.current import CURRENT_TICKETS_CTE
from ticketlens.operators.kpis import tag_pieces

#: Days before a day that tell what is usual.
USUAL_DAYS = 28
MIN_TICKETS = 5
DEVIATIONS = 3.0


def ticket_surges(current: DataFrame, usual_days: int = USUAL_DAYS, min_tickets: int = MIN_TICKETS,
                  deviations: float = DEVIATIONS) -> DataFrame:
    """(day, tag, count, expected, deviation) of each surge, to spot outages and faulty products.

    A day surges for a tag when at least ``min_tickets`` were created with it and their
    number exceeds the mean of the ``usual_days`` before by ``deviations`` standard
    deviations.  Days without the tag count as 0.  The first ``usual_days`` of all tickets
    have no full past and are not judged.  Tickets without a valid time of creation are
    left out, and so is the empty tag.

    Tickets are counted by day and tag first, so the window sees one row a day however
    common a tag is.
    """
    created = current.select(utc_date(as_timestamp(current, "created_at")).alias("day"), "tags").where("day is not null")
    # Outer, so that days with untagged tickets alone still mark where the data starts.
    daily = created.select("day", F.explode_outer(F.array_distinct(tag_pieces(F.col("tags")))).alias("tag"))
    daily = daily.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("count"))
    start = daily.agg(F.min("day").alias("day")).select("day").scalar()

    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-usual_days, -1)
    total = F.coalesce(F.sum("count").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("count") * F.col("count")).over(before), F.lit(0))
    judged = daily.where("tag != ''").select(
        "day",
        "tag",
        "count",
        (total / usual_days).alias("expected"),
        # Whole numbers up to the root, so that even days deviate by exactly 0.
        (F.sqrt(usual_days * squares - total * total) / usual_days).alias("deviation"),
    )
    over = F.col("count") - (F.col("expected") + F.lit(deviations) * F.col("deviation")) > 1e-9
    return judged.where((F.col("count") >= min_tickets) & over & (F.col("day") >= F.date_add(start, usual_days)))


# DuckDB text of ticket_surges over a view named tickets: every day of every tag is written out.
TICKET_SURGES_SQL = rf"""WITH {CURRENT_TICKETS_CTE},
created AS (SELECT id, {iso_sql('created_at')}::DATE AS day, tags FROM current_tickets WHERE {iso_sql('created_at')} IS NOT NULL),
tagged AS (SELECT DISTINCT id, day, regexp_replace(p, '^\s+|\s+$', '', 'g') AS tag
           FROM (SELECT id, day, unnest(string_split(array_to_string(tags, ', '), ',')) AS p FROM created)),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM created), (SELECT max(day) FROM created), INTERVAL 1 DAY))::DATE AS day),
counts AS (SELECT d.day, g.tag, count(t.id) AS count
           FROM days d CROSS JOIN (SELECT DISTINCT tag FROM tagged WHERE tag <> '') g
           LEFT JOIN tagged t ON t.day = d.day AND t.tag = g.tag GROUP BY ALL),
judged AS (SELECT *, avg(count) OVER w AS expected, stddev_pop(count) OVER w AS deviation, count(*) OVER w AS past FROM counts
           WINDOW w AS (PARTITION BY tag ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, tag, count, expected, deviation FROM judged
WHERE past = 28 AND count >= 5 AND count - (expected + 3 * deviation) > 1e-9"""
