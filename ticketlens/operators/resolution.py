"""How long tickets really took, from the history of their status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import MICROS_PER_HOUR, iso_sql, parse_iso

SOLVED = (4, 5)
WAITING = (6, 7)


def resolution_times(changes: DataFrame) -> DataFrame:
    """When each ticket was opened and finally solved, and what it did in between.

    ``changes`` has ``id``, ``ticket_id``, ``status`` and ``changed_at`` (ISO text); copies and
    changes without a valid time are left out.  A ticket keeps a status until its next change.
    ``solved_at`` is the start of the solved time that still lasts, null if none does, and so are
    ``working_hours`` and ``waiting_hours``, the hours until then in statuses of one's own and in
    waiting for others.  ``reopen_count`` counts the ends of solved times.
    """
    rows = changes.select("id", "ticket_id", "status", parse_iso("changed_at").alias("at")).where(F.col("at").isNotNull())
    own = Window.partitionBy("ticket_id").orderBy("at", "id")
    # Copies share id and time, so they follow each other and last no time; they change no status either.
    solved = F.col("status").isin(*SOLVED)
    timed = rows.select(
        "ticket_id",
        "id",
        "at",
        "status",
        solved.alias("solved"),
        F.lag(solved).over(own).alias("before"),
        (F.unix_micros(F.lead("at").over(own)) - F.unix_micros("at")).alias("lasted"),
    )
    waiting = F.col("status").isin(*WAITING)
    began = F.col("solved") & ~F.coalesce("before", F.lit(False))

    def hours(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("lasted"))), F.lit(0)) / F.lit(MICROS_PER_HOUR)

    found = timed.groupBy("ticket_id").agg(
        F.min("at").alias("opened_at"),
        F.max(F.when(began, F.col("at"))).alias("last_solved"),
        F.max(F.struct("at", "id", "solved")).alias("last"),
        F.count_if(~F.col("solved") & F.col("before")).alias("reopen_count"),
        hours(~F.col("solved") & ~waiting).alias("working"),
        hours(~F.col("solved") & waiting).alias("waiting"),
    )
    done = F.col("last.solved")
    return found.select(
        "ticket_id",
        "opened_at",
        F.when(done, F.col("last_solved")).alias("solved_at"),
        "reopen_count",
        F.when(done, F.col("working")).alias("working_hours"),
        F.when(done, F.col("waiting")).alias("waiting_hours"),
    )


# DuckDB text of resolution_times over a view named status_changes: spans of time are matched to the solved time by join.
RESOLUTION_TIMES_SQL = f"""WITH
c AS (SELECT DISTINCT id, ticket_id, status, {iso_sql('changed_at')} AS since FROM status_changes),
o AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY since, id) AS k FROM c WHERE since IS NOT NULL),
spans AS (SELECT a.*, b.since AS until, b.status AS following FROM o a LEFT JOIN o b ON a.ticket_id = b.ticket_id AND b.k = a.k + 1),
open AS (SELECT ticket_id, max(k) AS k FROM o WHERE status NOT IN (4, 5) GROUP BY ticket_id),
solved AS (SELECT o.ticket_id, min(o.since) AS solved_at FROM o LEFT JOIN open USING (ticket_id)
           WHERE o.k > coalesce(open.k, 0) GROUP BY o.ticket_id)
SELECT s.ticket_id, min(s.since) AS opened_at, any_value(solved_at) AS solved_at,
  count(*) FILTER (WHERE s.status IN (4, 5) AND s.following NOT IN (4, 5)) AS reopen_count,
  CASE WHEN any_value(solved_at) IS NOT NULL THEN coalesce(sum(epoch_us(s.until) - epoch_us(s.since))
    FILTER (WHERE s.status NOT IN (4, 5, 6, 7)), 0) / 3600000000.0 END AS working_hours,
  CASE WHEN any_value(solved_at) IS NOT NULL THEN coalesce(sum(epoch_us(s.until) - epoch_us(s.since))
    FILTER (WHERE s.status IN (6, 7)), 0) / 3600000000.0 END AS waiting_hours
FROM spans s LEFT JOIN solved USING (ticket_id) GROUP BY s.ticket_id"""
