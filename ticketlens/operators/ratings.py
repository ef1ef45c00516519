"""Survey answers: the newest answer of each ticket and its merge into tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import codes
from ticketlens.functions.timestamps import iso_sql, parse_iso
from ticketlens.operators.current import latest_per_key


def with_rating_codes(ratings: DataFrame) -> DataFrame:
    """Adds rating_value, rating_label and satisfaction_rating from the main question."""
    value = codes.rating_value("ratings")
    return ratings.withColumns(
        {
            "rating_value": value,
            "rating_label": codes.rating_label(value),
            "satisfaction_rating": codes.rating_scale(value),
        }
    )


def latest_rating(ratings: DataFrame) -> DataFrame:
    """Newest answer per ticket: latest parsed created_at (nulls last), ties to the highest id.

    The newest answer wins even when its code has no score.
    """
    # Copies share their id, so the window below already keeps just one of them.
    answers = ratings.withColumn("_created_ts", parse_iso("created_at"))
    newest = latest_per_key(
        answers,
        "ticket_id",
        F.col("_created_ts").desc_nulls_last(),
        F.col("id").desc(),
    )
    value = codes.rating_value("ratings")
    return newest.select(
        "ticket_id",
        F.col("id").alias("rating_id"),
        value.alias("rating_value"),
        codes.rating_label(value).alias("rating_label"),
        codes.rating_scale(value).alias("satisfaction_rating"),
        "feedback",
        F.col("_created_ts").alias("created_at"),
    )


def merge_ratings(tickets: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Attach satisfaction_rating, rating_label and feedback of each ticket's newest answer.

    A left join keeps every ticket; answers of unknown tickets are ignored.  A
    ticket table that already carries these columns has them replaced.
    """
    added = ["satisfaction_rating", "rating_label", "feedback"]
    base = tickets.drop(*[c for c in added if c in tickets.columns])
    if ratings is None:
        return base.withColumns(
            {
                "satisfaction_rating": F.lit(None).cast("int"),
                "rating_label": F.lit(None).cast("string"),
                "feedback": F.lit(None).cast("string"),
            }
        )
    newest = latest_rating(ratings).select(F.col("ticket_id").alias("id"), *added)
    return base.join(newest, on="id", how="left")


# DuckDB text of latest_rating over a view named ratings, as a CTE.
LATEST_RATING_CTE = f"""
latest_rating AS (
  SELECT ticket_id, id AS rating_id, rv AS rating_value,
         {codes.rating_label_sql('rv')} AS rating_label,
         {codes.rating_scale_sql('rv')} AS satisfaction_rating,
         feedback, cts AS created_at
  FROM (
    SELECT *, ratings['default_question'] AS rv, {iso_sql('created_at')} AS cts,
      row_number() OVER (PARTITION BY ticket_id ORDER BY {iso_sql('created_at')} DESC NULLS LAST, id DESC) AS _rn
    FROM ratings) WHERE _rn = 1
)"""

# DuckDB text of merge_ratings over current_tickets and latest_rating, as a CTE.
MERGED_TICKETS_CTE = """
merged AS (
  SELECT t.*, r.satisfaction_rating, r.rating_label, r.feedback
  FROM current_tickets t LEFT JOIN latest_rating r ON t.id = r.ticket_id
)"""

LATEST_RATING_SQL = f"WITH {LATEST_RATING_CTE} SELECT * FROM latest_rating"
