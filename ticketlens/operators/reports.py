"""Summary tables behind the dashboard pages and the run summary.

Each report groups by a low-cardinality key (status, priority, label, day), so
the aggregation is partial before the shuffle.  Shares divide by all rows,
including those whose key is null; the total comes from the grouped result
itself (a scalar subquery), never from a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import codes
from ticketlens.functions.fields import plain_email
from ticketlens.functions.timestamps import as_timestamp, iso_sql, utc_date, utc_literal, whole_days_between
from ticketlens.operators.current import CURRENT_TICKETS_CTE, LATEST_DETAILS_CTE
from ticketlens.operators.kpis import DEFAULT_RUN_DATE
from ticketlens.operators.ratings import LATEST_RATING_CTE, MERGED_TICKETS_CTE
from ticketlens.operators.selection import first_reply_at


def _share_of_all(grouped: DataFrame, key: str) -> DataFrame:
    """Adds pct = 100 * count / sum of all counts (null-key group included), then drops the null key.

    The total is a scalar subquery over the grouped counts, so no step gathers
    the groups into one partition.
    """
    total = grouped.agg(F.sum("count").alias("t")).select("t").scalar()
    return (
        grouped.withColumn("pct", F.col("count").cast("double") * 100.0 / total)
        .filter(F.col(key).isNotNull())
    )


def _count_by(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("count"))


def status_distribution(current: DataFrame) -> DataFrame:
    """Count and share by status name, largest first (ties by name), with position."""
    grouped = _share_of_all(_count_by(current, codes.status_name("status"), "status_name"), "status_name")
    # Positions rank the few distinct status names in one ordered pass.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("count").desc(), F.col("status_name").asc())
    return grouped.withColumn("position", F.row_number().over(order)).select(
        "status_name", "count", "pct", "position"
    )


def priority_distribution(current: DataFrame) -> DataFrame:
    """Ticket count by non-null priority."""
    return _count_by(current.filter(F.col("priority").isNotNull()), "priority", "priority")


def daily_tickets(current: DataFrame) -> DataFrame:
    """Tickets created on each UTC date; unparseable dates are left out."""
    day = utc_date(as_timestamp(current, "created_at"))
    return _count_by(current, day, "date").filter(F.col("date").isNotNull())


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Count and share by sentiment label, over all scored tickets."""
    return _share_of_all(_count_by(scored, "sentiment_label", "sentiment_label"), "sentiment_label").select(
        "sentiment_label", "count", "pct"
    )


def histogram_bin(score: Column, bins: int = 20) -> Column:
    """Bin 1..bins of a score on [0, 1]; the top bin also takes 1.0.

    The score is taken at ten decimals before binning, so a score such as 0.35
    lands on its own lower edge rather than just below it.
    """
    scaled = F.floor(score.cast("decimal(38,10)") * F.lit(bins)).cast("int") + 1
    return F.when(score.between(0.0, 1.0), F.least(scaled, F.lit(bins)))


def sentiment_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Count of scores in each of ``bins`` equal bins on [0, 1], with the bin's lower edge."""
    b = histogram_bin(F.col("sentiment_score"), bins)
    grouped = _count_by(scored.filter(F.col("sentiment_score").isNotNull()), b, "bin").filter(F.col("bin").isNotNull())
    return grouped.select("bin", ((F.col("bin") - 1).cast("double") / F.lit(float(bins))).alias("lower"), "count")


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Count by UTC creation date and sentiment label."""
    day = utc_date(as_timestamp(scored, "created_at"))
    return (
        scored.select(day.alias("date"), "sentiment_label")
        .filter(F.col("date").isNotNull())
        .groupBy("date", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count and share by survey label over distinct answers (null labels count in the total)."""
    answers = ratings.dropDuplicates(["id"])
    label = codes.rating_label(codes.rating_value("ratings"))
    return _share_of_all(_count_by(answers, label, "rating_label"), "rating_label").select(
        "rating_label", "count", "pct"
    )


def rating_coverage(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct answers, distinct rated ticket ids, current tickets and tickets holding a score.

    Two aggregations, one over the answers and one over the merged tickets (the
    merge keeps every current ticket), put side by side by a union and a final
    one-row aggregation rather than a join.
    """
    answers = ratings.agg(
        F.count_distinct("id").alias("total_ratings"),
        F.count_distinct("ticket_id").alias("rated_ticket_ids"),
    )
    tickets = merged.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count("satisfaction_rating").alias("scored_tickets"),
    )
    names = ["total_ratings", "rated_ticket_ids", "total_tickets", "scored_tickets"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None).cast("long")).alias(n) for n in names])

    return widen(answers).unionByName(widen(tickets)).agg(*[F.max(n).alias(n) for n in names])


def is_enriched(conversations: Column, email: Column) -> Column:
    """A ticket is enriched when it has a non-empty conversation list or a requester e-mail."""
    return F.coalesce(F.size(conversations) > 0, F.lit(False)) | email.isNotNull()


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Enriched and pending ticket counts, and their sum."""
    flag = is_enriched(F.col("conversations"), F.col("requester_email"))
    return enriched.agg(
        F.count_if(flag).alias("enriched"),
        F.count_if(~flag).alias("pending"),
        F.count(F.lit(1)).alias("total"),
    )


def agent_workload(merged: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent: tickets handled, resolved share, mean response hours of resolved tickets, CSAT.

    Tickets are grouped by responder with partial aggregation; the result is
    joined with the agent list, so agents without tickets appear with zero
    tickets and responders no longer listed appear with ``listed`` false.
    """
    from ticketlens.operators.kpis import RESOLVED_STATUS, response_hours

    resolved = F.col("status") == RESOLVED_STATUS
    hours = response_hours(merged)
    per_agent = (
        merged.filter(F.col("responder_id").isNotNull())
        .groupBy(F.col("responder_id").alias("agent_id"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(resolved).alias("resolved"),
            F.avg(F.when(resolved, hours)).alias("avg_response_hours"),
            F.avg(F.col("satisfaction_rating").cast("double")).alias("csat"),
            F.count("satisfaction_rating").alias("rated"),
        )
    )
    listed = agents.select(F.col("id").alias("agent_id"), F.col("name").alias("agent_name"),
                           F.col("email").alias("agent_email")).dropDuplicates(["agent_id"])
    joined = per_agent.join(listed.withColumn("listed", F.lit(True)), "agent_id", "full_outer")
    return joined.select(
        "agent_id",
        "agent_name",
        "agent_email",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"),
        F.coalesce(F.col("resolved"), F.lit(0)).alias("resolved"),
        F.try_divide(F.col("resolved").cast("double") * 100.0, F.col("tickets").cast("double")).alias("resolved_pct"),
        "avg_response_hours",
        "csat",
        F.coalesce(F.col("rated"), F.lit(0)).alias("rated"),
    )


def filter_options(current: DataFrame) -> DataFrame:
    """Distinct status names (code-point order) and priorities (numeric order), numbered from 1.

    The numbering ranks the few distinct values of each kind in one ordered pass.
    """
    names = (
        current.select(codes.status_name("status").alias("v"))
        .filter(F.col("v").isNotNull())
        .distinct()
        .select(F.lit("status").alias("kind"), F.col("v").alias("value"),
                F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("v")).alias("position"))
    )
    prios = (
        current.select(F.col("priority").alias("p"))
        .filter(F.col("p").isNotNull())
        .distinct()
        .select(F.lit("priority").alias("kind"), F.col("p").cast("string").alias("value"),
                F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("p")).alias("position"))
    )
    return names.unionByName(prios)


def backlog_aging(current: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Open and pending tickets by age at ``run_date`` and by priority.

    Age is in whole 24-hour days.  A ticket without a readable creation date has
    the band 'unknown'; one created after ``run_date`` is left out.
    """
    created, run = as_timestamp(current, "created_at"), utc_literal(run_date)
    days = whole_days_between(created, run)
    band = F.when(days <= 7, "0-7").when(days <= 30, "8-30").when(days <= 90, "31-90").when(days > 90, "91+").otherwise("unknown")
    waiting = current.where(F.col("status").isin(2, 3) & (created.isNull() | (created <= run)))
    return waiting.groupBy(band.alias("age_band"), "priority").agg(F.count(F.lit(1)).alias("count"))


def due_date_breaches(current: DataFrame, latest: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """By support group, how many tickets missed their own due dates.

    A first response is late when the first public agent message comes after
    ``fr_due_by``, or is still missing at ``run_date`` when that has passed; only
    tickets with a known conversation are judged.  A resolution is late when a
    resolved or closed ticket was last updated after ``due_by``, or when an
    unresolved one is past it at ``run_date``.  Unreadable dates are not judged.
    """
    run = utc_literal(run_date)
    replies = latest.select(
        F.col("id").alias("of"), F.col("conversations").isNotNull().alias("known"), first_reply_at(F.col("conversations")).alias("reply")
    )
    tickets = current.select(
        "id",
        "group_id",
        F.coalesce(F.col("status").isin(4, 5), F.lit(False)).alias("done"),
        as_timestamp(current, "updated_at").alias("updated"),
        as_timestamp(current, "fr_due_by").alias("reply_due"),
        as_timestamp(current, "due_by").alias("due"),
    )
    reply_late = F.coalesce(F.col("reply"), run) > F.col("reply_due")
    late = F.when(F.col("done"), F.col("updated")).otherwise(run) > F.col("due")
    judged = tickets.join(replies, F.col("id") == F.col("of"), "left").select(
        "group_id", F.when(F.col("known"), reply_late).alias("reply_late"), late.alias("late")
    )
    return judged.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("reply_late").alias("response_judged"),
        F.count_if("reply_late").alias("response_late"),
        F.count("late").alias("resolution_judged"),
        F.count_if("late").alias("resolution_late"),
    )


def customer_profiles(merged: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per person, with the figures of the tickets requested under any of the person's contact ids.

    Contacts whose e-mails are equal, but for case and outer white space, are one
    person, known by the smallest id; a contact without an e-mail stands alone.
    A requester who is no contact is a person with ``contact_count`` 0.
    Tickets are counted by requester before they are joined, so a customer with
    very many of them costs one row.
    """
    known = contacts.dropDuplicates(["id"]).select("id", "name", "company_id", plain_email("email").alias("email"))
    alone = F.when(F.col("email").isNull(), F.col("id"))
    people = known.groupBy("email", alone.alias("alone")).agg(
        F.min(F.struct("id", "name", "company_id")).alias("first"), F.count("id").alias("contact_count")
    )
    shared = people.where("contact_count > 1").select(F.col("email").alias("of"), F.col("first.id").alias("person"))
    ids = known.join(shared, F.col("email") == F.col("of"), "left").select("id", F.coalesce("person", "id").alias("person"))

    score = F.col("satisfaction_rating")
    requested = merged.where("requester_id is not null").groupBy("requester_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status").isin(2, 3)).alias("open"),
        F.max(as_timestamp(merged, "created_at")).alias("last"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("rated"),
    )
    placed = requested.join(ids, F.col("requester_id") == F.col("id"), "left")
    figures = placed.groupBy(F.coalesce("person", "requester_id").alias("person_id")).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("open").alias("open"),
        F.max("last").alias("last_ticket_at"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("rated").cast("double")).alias("csat"),
    )
    people = people.select(F.col("first.id").alias("person_id"), "first.name", "email", "first.company_id", "contact_count")
    return people.join(figures, "person_id", "full").select(
        "person_id",
        "name",
        "email",
        "company_id",
        F.coalesce("contact_count", F.lit(0)).alias("contact_count"),
        F.coalesce("tickets", F.lit(0)).alias("ticket_count"),
        F.coalesce("open", F.lit(0)).alias("open_count"),
        "last_ticket_at",
        "csat",
    )


# ---- DuckDB checks of the report definitions over views named like the tables ----

_STATUS = codes.status_name_sql("status")

STATUS_DISTRIBUTION_SQL = f"""WITH {CURRENT_TICKETS_CTE},
g AS (SELECT {_STATUS} AS status_name, count(*) AS count FROM current_tickets GROUP BY 1),
s AS (SELECT *, 100.0 * count / sum(count) OVER () AS pct FROM g)
SELECT status_name, count, pct,
       row_number() OVER (ORDER BY count DESC, status_name COLLATE C ASC)::INTEGER AS position
FROM s WHERE status_name IS NOT NULL"""

PRIORITY_DISTRIBUTION_SQL = f"""WITH {CURRENT_TICKETS_CTE}
SELECT priority, count(*) AS count FROM current_tickets WHERE priority IS NOT NULL GROUP BY priority"""

DAILY_TICKETS_SQL = f"""WITH {CURRENT_TICKETS_CTE}
SELECT CAST({iso_sql('created_at')} AS DATE) AS date, count(*) AS count
FROM current_tickets WHERE {iso_sql('created_at')} IS NOT NULL GROUP BY 1"""

RATING_DISTRIBUTION_SQL = f"""WITH answers AS (SELECT DISTINCT ON (id) * FROM ratings),
g AS (SELECT {codes.rating_label_sql("ratings['default_question']")} AS rating_label, count(*) AS count
      FROM answers GROUP BY 1)
SELECT rating_label, count, 100.0 * count / sum(count) OVER () AS pct FROM g
QUALIFY rating_label IS NOT NULL"""

RATING_COVERAGE_SQL = f"""WITH {CURRENT_TICKETS_CTE},{LATEST_RATING_CTE},{MERGED_TICKETS_CTE}
SELECT (SELECT count(DISTINCT id) FROM ratings) AS total_ratings,
       (SELECT count(DISTINCT ticket_id) FROM ratings) AS rated_ticket_ids,
       (SELECT count(*) FROM current_tickets) AS total_tickets,
       (SELECT count(satisfaction_rating) FROM merged) AS scored_tickets"""

ENRICHMENT_COVERAGE_SQL = f"""WITH {CURRENT_TICKETS_CTE},{LATEST_DETAILS_CTE},
e AS (SELECT coalesce(len(d.conversations) > 0, false) OR d.requester.email IS NOT NULL AS done
      FROM current_tickets t LEFT JOIN latest_details d ON t.id = d.id)
SELECT count(*) FILTER (WHERE done) AS enriched, count(*) FILTER (WHERE NOT done) AS pending, count(*) AS total FROM e"""

FILTER_OPTIONS_SQL = f"""WITH {CURRENT_TICKETS_CTE},
n AS (SELECT DISTINCT {_STATUS} AS v FROM current_tickets WHERE status IS NOT NULL),
p AS (SELECT DISTINCT priority AS v FROM current_tickets WHERE priority IS NOT NULL)
SELECT 'status' AS kind, v AS value, row_number() OVER (ORDER BY v COLLATE C)::INTEGER AS position FROM n
UNION ALL
SELECT 'priority', CAST(v AS VARCHAR), row_number() OVER (ORDER BY v)::INTEGER FROM p"""

AGENT_WORKLOAD_SQL = f"""WITH {CURRENT_TICKETS_CTE},{LATEST_RATING_CTE},{MERGED_TICKETS_CTE},
w AS (SELECT responder_id AS agent_id, count(*) AS tickets, count(*) FILTER (WHERE status = 4) AS resolved,
             avg(CASE WHEN status = 4 THEN (epoch_us({iso_sql('updated_at')}) - epoch_us({iso_sql('created_at')})) / 3600000000.0 END) AS avg_response_hours,
             avg(satisfaction_rating)::DOUBLE AS csat, count(satisfaction_rating) AS rated
      FROM merged WHERE responder_id IS NOT NULL GROUP BY responder_id),
a AS (SELECT DISTINCT ON (id) id AS agent_id, name AS agent_name, email AS agent_email FROM agents)
SELECT coalesce(w.agent_id, a.agent_id) AS agent_id, a.agent_name, a.agent_email, a.agent_id IS NOT NULL AS listed,
       coalesce(w.tickets, 0) AS tickets, coalesce(w.resolved, 0) AS resolved,
       CASE WHEN w.tickets > 0 THEN 100.0 * w.resolved / w.tickets END AS resolved_pct,
       w.avg_response_hours, w.csat, coalesce(w.rated, 0) AS rated
FROM w FULL OUTER JOIN a ON w.agent_id = a.agent_id"""

BACKLOG_AGING_SQL = f"""WITH {CURRENT_TICKETS_CTE},
w AS (SELECT priority, epoch_us(TIMESTAMP '2026-07-01') - epoch_us({iso_sql('created_at')}) AS age
      FROM current_tickets WHERE status IN (2, 3))
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 8 * 86400000000 THEN '0-7' WHEN age < 31 * 86400000000 THEN '8-30'
            WHEN age < 91 * 86400000000 THEN '31-90' ELSE '91+' END AS age_band, priority, count(*) AS count
FROM w WHERE age IS NULL OR age >= 0 GROUP BY ALL"""

DUE_DATE_BREACHES_SQL = f"""WITH {CURRENT_TICKETS_CTE},{LATEST_DETAILS_CTE},
r AS (SELECT id AS rid, conversations IS NOT NULL AS known, list_min(list_transform(
        list_filter(conversations, lambda m: NOT m.incoming AND NOT m.private), lambda m: {iso_sql('m.created_at')})) AS reply
      FROM latest_details),
j AS (SELECT group_id, known AND {iso_sql('fr_due_by')} IS NOT NULL AS a,
             CASE WHEN reply IS NULL THEN {iso_sql('fr_due_by')} < TIMESTAMP '2026-07-01' ELSE reply > {iso_sql('fr_due_by')} END AS a_late,
             {iso_sql('due_by')} IS NOT NULL AND (status NOT IN (4, 5) OR status IS NULL OR {iso_sql('updated_at')} IS NOT NULL) AS b,
             CASE WHEN status IN (4, 5) THEN {iso_sql('updated_at')} > {iso_sql('due_by')}
                  ELSE {iso_sql('due_by')} < TIMESTAMP '2026-07-01' END AS b_late
      FROM current_tickets LEFT JOIN r ON id = rid)
SELECT group_id, count(*) AS tickets, count(*) FILTER (WHERE a) AS response_judged, count(*) FILTER (WHERE a AND a_late) AS response_late,
       count(*) FILTER (WHERE b) AS resolution_judged, count(*) FILTER (WHERE b AND b_late) AS resolution_late
FROM j GROUP BY group_id"""
