"""Service KPIs: CSAT, NPS, customer effort, SLA, tag counts and complaint rates.

Each KPI is a set of aggregate expressions over the current tickets (with the
newest rating merged in), so several KPIs computed together share one scan and
one aggregation.  Per-customer steps aggregate by ``requester_id`` with partial
(map-side) aggregation, which keeps a customer holding a large share of all
tickets from landing on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import WHITESPACE_CLASS
from ticketlens.functions.timestamps import MICROS_PER_DAY, as_timestamp, hours_between, iso_sql, utc_date, utc_literal
from ticketlens.operators.current import CURRENT_TICKETS_CTE
from ticketlens.operators.median import exact_medians
from ticketlens.operators.ratings import LATEST_RATING_CTE, MERGED_TICKETS_CTE

RESOLVED_STATUS = 4
REPEAT_STATUS = 5
DEFAULT_RUN_DATE = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)

KPI_ORDER = [
    "csat",
    "nps",
    "nps_promoter_pct",
    "nps_detractor_pct",
    "ces",
    "sla_compliance",
    "avg_response_time",
]


def response_hours(df: DataFrame) -> Column:
    """Hours from parsed created_at to parsed updated_at of a ticket row."""
    return hours_between(as_timestamp(df, "created_at"), as_timestamp(df, "updated_at"))


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def csat_columns(score: Column) -> dict[str, Column]:
    return {"csat": F.avg(score.cast("double"))}


def nps_columns(score: Column) -> dict[str, Column]:
    promoters = F.count_if(score >= 4)
    detractors = F.count_if(score <= 2)
    passives = F.count_if(score == 3)
    total = F.count(score)
    promoter_pct = _pct(promoters, total)
    detractor_pct = _pct(detractors, total)
    return {
        "nps": promoter_pct - detractor_pct,
        "promoter_pct": promoter_pct,
        "detractor_pct": detractor_pct,
        "passive_pct": _pct(passives, total),
        "promoters": promoters,
        "passives": passives,
        "detractors": detractors,
        "total_responses": total,
    }


def sla_columns(hours: Column, median: Column, sla_hours: float = 24.0) -> dict[str, Column]:
    """Aggregates over resolved tickets; all null when there is none."""
    total = F.count(F.lit(1))
    within = F.count_if(hours <= F.lit(float(sla_hours)))
    some = total > 0
    return {
        "avg_response_time_hours": F.avg(hours),
        "median_response_time_hours": median.cast("double"),
        "sla_compliance_pct": _pct(within, total),
        "sla_hours": F.when(some, F.lit(float(sla_hours))),
        "tickets_within_sla": F.when(some, within),
        "total_resolved_tickets": F.when(some, total),
    }


def csat(merged: DataFrame) -> DataFrame:
    """Mean 1-5 score over tickets holding one; null when none does."""
    return merged.agg(*[v.alias(k) for k, v in csat_columns(F.col("satisfaction_rating")).items()])


def nps(merged: DataFrame) -> DataFrame:
    """NPS with the shares and counts of promoters (4-5), passives (3) and detractors (1-2)."""
    return merged.agg(*[v.alias(k) for k, v in nps_columns(F.col("satisfaction_rating")).items()])


def ces(current: DataFrame, repeat_status: int = REPEAT_STATUS) -> DataFrame:
    """Customer effort: mean of (r + n) / n over customers with r > 0.

    n is a customer's ticket count and r how many end in ``repeat_status``.
    Without any such customer, the mean ticket count over ten.
    """
    per_customer = (
        current.filter(F.col("requester_id").isNotNull())
        .groupBy("requester_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == repeat_status).alias("r"))
    )
    effort = F.when(F.col("r") > 0, (F.col("r") + F.col("n")) / F.col("n"))
    return per_customer.agg(F.coalesce(F.avg(effort), F.avg("n") / F.lit(10.0)).alias("ces"))


def exact_median(values: DataFrame, column: str) -> float | None:
    """The exact median of a column; None without values."""
    found = exact_medians(values.select(F.lit(0).alias("all"), column), "all", column).first()
    return found and float(found["median"])


def _resolved_hours(current: DataFrame) -> DataFrame:
    """``current``'s resolved tickets (all tickets without a status column) with their ``hours``."""
    rows = current.withColumn("hours", response_hours(current))
    return rows.where(F.col("status") == RESOLVED_STATUS) if "status" in current.columns else rows


def sla(current: DataFrame, sla_hours: float = 24.0, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """SLA over resolved tickets: mean and median hours, share within ``sla_hours``.

    The exact median comes from :func:`exact_median`; ``approx`` uses
    ``percentile_approx`` with rank error 1 / ``accuracy`` instead, in the same
    aggregation as the other columns.
    """
    resolved = _resolved_hours(current)
    median = F.percentile_approx("hours", F.lit(0.5), F.lit(accuracy)) if approx else F.lit(exact_median(resolved, "hours"))
    cols = sla_columns(F.col("hours"), median, sla_hours)
    return resolved.agg(*[v.alias(k) for k, v in cols.items()])


def response_time_by_channel(current: DataFrame, sla_hours: float = 24.0, field: str = "cf_canal") -> DataFrame:
    """The figures of :func:`sla` for each value of a custom field, by default the channel.

    Values are compared as they are.  Tickets without the field, or with a blank
    one, share the row whose ``channel`` is null.
    """
    value = F.col("custom_fields")[field]
    rows = _resolved_hours(current).select(F.when(~value.rlike(f"^[{WHITESPACE_CLASS}]*$"), value).alias("channel"), "hours")
    medians = exact_medians(rows, "channel", "hours").select(F.col("channel").alias("of"), "median")
    cols = sla_columns(F.col("hours"), F.lit(None), sla_hours)
    figures = rows.groupBy("channel").agg(*[v.alias(k) for k, v in cols.items()])
    joined = figures.join(medians, F.col("channel").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("median_response_time_hours", F.col("median")).select("channel", *cols)


def tag_pieces(tags: Column) -> Column:
    """The list joined by ', ', split on every comma, each piece trimmed."""
    ws = WHITESPACE_CLASS
    return F.transform(
        F.split(F.array_join(tags, ", "), ","),
        lambda p: F.regexp_replace(p, F.lit(rf"^[{ws}]+|[{ws}]+$"), F.lit("")),
    )


def tag_counts(current: DataFrame) -> DataFrame:
    """Occurrences of each comma-separated, trimmed tag; an empty list counts as ''."""
    return (
        current.filter(F.col("tags").isNotNull())
        .select(F.explode(tag_pieces(F.col("tags"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def complaint_rate(counts: DataFrame, product_sales: DataFrame) -> DataFrame:
    """100 * tag count / sales for every product; 0 when untagged or sales not positive."""
    joined = product_sales.join(counts, product_sales["product"] == counts["tag"], "left")
    rate = F.when(
        F.col("sales") > 0, F.coalesce(F.col("count"), F.lit(0)).cast("double") * 100.0 / F.col("sales")
    ).otherwise(F.lit(0.0))
    return joined.select("product", rate.alias("complaint_rate"))


def kpi_snapshot(merged: DataFrame, run_date=DEFAULT_RUN_DATE, sla_hours: float = 24.0,
                 repeat_status: int = REPEAT_STATUS) -> DataFrame:
    """KPI rows (date, metric_name, metric_value, 'kpi'); missing KPIs are left out.

    All seven KPIs come from one scan: a per-customer aggregation (partial
    before the shuffle, so a customer with a third of all tickets costs one row
    per map task) carries the sums every KPI needs, and a global aggregation
    over customers finishes them.  Tickets without a customer form their own
    group and count everywhere except in CES.  Computing never writes.
    """
    date = run_date if isinstance(run_date, Column) else utc_literal(run_date)
    return _kpi_rows(merged, [], date, sla_hours, repeat_status)


def monthly_kpis(merged: DataFrame, sla_hours: float = 24.0, repeat_status: int = REPEAT_STATUS) -> DataFrame:
    """The KPI rows of each month's tickets, dated at the month's first instant.

    A ticket counts in the UTC month of its creation, whenever it was updated or
    rated; a customer's effort is taken from that month's tickets.  Tickets
    without a readable creation date are left out.
    """
    day = F.trunc(utc_date(as_timestamp(merged, "created_at")), "month")
    month = F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))
    dated = merged.withColumn("month", month).where(F.col("month").isNotNull())
    return _kpi_rows(dated, ["month"], F.col("month"), sla_hours, repeat_status)


def _kpi_rows(merged: DataFrame, keys: list[str], date: Column, sla_hours: float, repeat_status: int) -> DataFrame:
    """All KPIs for each value of ``keys``, one row a KPI."""
    score = F.col("satisfaction_rating")
    hours = response_hours(merged)
    resolved = F.col("status") == RESOLVED_STATUS
    per_customer = merged.groupBy(*keys, "requester_id").agg(
        F.count(score).alias("rated"),
        F.sum(score).alias("score_sum"),
        F.count_if(score >= 4).alias("promoters"),
        F.count_if(score <= 2).alias("detractors"),
        F.count_if(resolved).alias("resolved"),
        F.count_if(resolved & (hours <= F.lit(float(sla_hours)))).alias("within"),
        F.sum(F.when(resolved, hours)).alias("hours_sum"),
        F.count(F.when(resolved, hours)).alias("hours_n"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == repeat_status).alias("r"),
    )
    customer = F.col("requester_id").isNotNull()
    rated = F.sum("rated")
    effort = F.when(customer & (F.col("r") > 0), (F.col("r") + F.col("n")) / F.col("n"))
    promoter_pct = _pct(F.sum("promoters"), rated)
    detractor_pct = _pct(F.sum("detractors"), rated)
    wide = per_customer.groupBy(*keys).agg(
        F.try_divide(F.sum("score_sum").cast("double"), rated.cast("double")).alias("csat"),
        (promoter_pct - detractor_pct).alias("nps"),
        promoter_pct.alias("nps_promoter_pct"),
        detractor_pct.alias("nps_detractor_pct"),
        F.coalesce(F.avg(effort), F.avg(F.when(customer, F.col("n"))) / F.lit(10.0)).alias("ces"),
        _pct(F.sum("within"), F.sum("resolved")).alias("sla_compliance"),
        F.try_divide(F.sum("hours_sum"), F.sum("hours_n").cast("double")).alias("avg_response_time"),
    )
    long = wide.unpivot(keys, KPI_ORDER, "metric_name", "metric_value")
    return long.filter(F.col("metric_value").isNotNull()).select(
        date.alias("date"),
        "metric_name",
        F.col("metric_value").cast("double").alias("metric_value"),
        F.lit("kpi").alias("category"),
    )


def kpi_position(metric_name: Column) -> Column:
    """Position of a KPI in the fixed reporting order (csat first)."""
    order = {name: i for i, name in enumerate(KPI_ORDER)}
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in order.items() for x in kv]), metric_name)


def overview(merged: DataFrame) -> DataFrame:
    """Ticket count, resolved count (status 4), CSAT and NPS in one row."""
    score = F.col("satisfaction_rating")
    return merged.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("status") == RESOLVED_STATUS).alias("resolved_tickets"),
        csat_columns(score)["csat"].alias("csat"),
        nps_columns(score)["nps"].alias("nps"),
    )


# ---- DuckDB checks of the KPI definitions over views named like the tables ----

_MERGED = f"{CURRENT_TICKETS_CTE},{LATEST_RATING_CTE},{MERGED_TICKETS_CTE}"
_HOURS = f"(epoch_us({iso_sql('updated_at')}) - epoch_us({iso_sql('created_at')})) / 3600000000.0"

CSAT_SQL = f"WITH {_MERGED} SELECT avg(satisfaction_rating)::DOUBLE AS csat FROM merged"

_NPS_PARTS = """
  SELECT count(*) FILTER (WHERE satisfaction_rating >= 4) AS promoters,
         count(*) FILTER (WHERE satisfaction_rating = 3) AS passives,
         count(*) FILTER (WHERE satisfaction_rating <= 2) AS detractors,
         count(satisfaction_rating) AS total_responses
  FROM merged"""

NPS_SQL = f"""WITH {_MERGED}, parts AS ({_NPS_PARTS})
SELECT CASE WHEN total_responses > 0 THEN 100.0 * promoters / total_responses - 100.0 * detractors / total_responses END AS nps,
       CASE WHEN total_responses > 0 THEN 100.0 * promoters / total_responses END AS promoter_pct,
       CASE WHEN total_responses > 0 THEN 100.0 * detractors / total_responses END AS detractor_pct,
       CASE WHEN total_responses > 0 THEN 100.0 * passives / total_responses END AS passive_pct,
       promoters, passives, detractors, total_responses
FROM parts"""

_CES_BODY = """
  SELECT coalesce(avg(CASE WHEN r > 0 THEN (r + n)::DOUBLE / n END), avg(n) / 10.0) AS ces
  FROM (SELECT requester_id, count(*) AS n, count(*) FILTER (WHERE status = 5) AS r
        FROM current_tickets WHERE requester_id IS NOT NULL GROUP BY requester_id)"""

CES_SQL = f"WITH {CURRENT_TICKETS_CTE} {_CES_BODY}"

_SLA_BODY = f"""
  SELECT CASE WHEN total > 0 THEN avg_h END AS avg_response_time_hours,
         CASE WHEN total > 0 THEN med_h END AS median_response_time_hours,
         CASE WHEN total > 0 THEN 100.0 * within / total END AS sla_compliance_pct,
         CASE WHEN total > 0 THEN 24.0 END AS sla_hours,
         CASE WHEN total > 0 THEN within END AS tickets_within_sla,
         CASE WHEN total > 0 THEN total END AS total_resolved_tickets
  FROM (SELECT count(*) AS total, count(*) FILTER (WHERE h <= 24.0) AS within,
               avg(h) AS avg_h, median(h)::DOUBLE AS med_h
        FROM (SELECT {_HOURS} AS h FROM current_tickets WHERE status = 4))"""

SLA_SQL = f"WITH {CURRENT_TICKETS_CTE} {_SLA_BODY}"

RESPONSE_TIME_BY_CHANNEL_SQL = f"""WITH {CURRENT_TICKETS_CTE},
h AS (SELECT CASE WHEN NOT regexp_full_match(custom_fields['cf_canal'], '\\s*') THEN custom_fields['cf_canal'] END AS channel,
             {_HOURS} AS h FROM current_tickets WHERE status = 4)
SELECT channel, avg(h) AS avg_response_time_hours, median(h)::DOUBLE AS median_response_time_hours,
       100.0 * count(*) FILTER (WHERE h <= 24.0) / count(*) AS sla_compliance_pct, 24.0::DOUBLE AS sla_hours,
       count(*) FILTER (WHERE h <= 24.0) AS tickets_within_sla, count(*) AS total_resolved_tickets
FROM h GROUP BY channel"""

_TAG_COUNTS_BODY = """
  SELECT tag, count(*) AS count FROM (
    SELECT regexp_replace(unnest(string_split(array_to_string(tags, ', '), ',')), '^\\s+|\\s+$', '', 'g') AS tag
    FROM current_tickets WHERE tags IS NOT NULL)
  GROUP BY tag"""

TAG_COUNTS_SQL = f"WITH {CURRENT_TICKETS_CTE} {_TAG_COUNTS_BODY}"

COMPLAINT_RATE_SQL = f"""WITH {CURRENT_TICKETS_CTE}, tag_counts AS ({_TAG_COUNTS_BODY})
SELECT p.product, CASE WHEN p.sales > 0 THEN 100.0 * coalesce(c.count, 0) / p.sales ELSE 0.0 END AS complaint_rate
FROM product_sales p LEFT JOIN tag_counts c ON p.product = c.tag"""

KPI_SNAPSHOT_SQL = f"""WITH {_MERGED}, parts AS ({_NPS_PARTS}),
  sla AS ({_SLA_BODY}), effort AS ({_CES_BODY}),
  wide AS (
    SELECT (SELECT avg(satisfaction_rating)::DOUBLE FROM merged) AS csat,
           CASE WHEN total_responses > 0 THEN 100.0 * promoters / total_responses - 100.0 * detractors / total_responses END AS nps,
           CASE WHEN total_responses > 0 THEN 100.0 * promoters / total_responses END AS nps_promoter_pct,
           CASE WHEN total_responses > 0 THEN 100.0 * detractors / total_responses END AS nps_detractor_pct,
           (SELECT ces FROM effort) AS ces,
           (SELECT sla_compliance_pct FROM sla) AS sla_compliance,
           (SELECT avg_response_time_hours FROM sla) AS avg_response_time
    FROM parts)
SELECT TIMESTAMP '2026-07-01 00:00:00' AS date, metric_name, metric_value::DOUBLE AS metric_value, 'kpi' AS category
FROM (UNPIVOT wide ON csat, nps, nps_promoter_pct, nps_detractor_pct, ces, sla_compliance, avg_response_time
      INTO NAME metric_name VALUE metric_value)
WHERE metric_value IS NOT NULL"""

OVERVIEW_SQL = f"""WITH {_MERGED}
SELECT count(*) AS total_tickets, count(*) FILTER (WHERE status = 4) AS resolved_tickets,
       avg(satisfaction_rating)::DOUBLE AS csat,
       CASE WHEN count(satisfaction_rating) > 0 THEN
         100.0 * count(*) FILTER (WHERE satisfaction_rating >= 4) / count(satisfaction_rating)
         - 100.0 * count(*) FILTER (WHERE satisfaction_rating <= 2) / count(satisfaction_rating) END AS nps
FROM merged"""

METRICS_HISTORY_SQL = f"""WITH snap AS ({KPI_SNAPSHOT_SQL})
SELECT id, timezone('UTC', date) AS date, metric_name, metric_value, category FROM kpi_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM kpi_history) + row_number() OVER (
         ORDER BY {" ".join(["CASE metric_name"] + [f"WHEN '{k}' THEN {i}" for i, k in enumerate(KPI_ORDER)] + ["END"])}) AS id,
       date, metric_name, metric_value, category
FROM snap"""
