"""Collection runs over landed files: resuming an interrupted enrichment,
re-enriching a saved snapshot, and landing survey answers.

Progress lives in versioned JSON snapshots; a run writes a new version and
never touches an earlier one, so a stop at any point leaves the last complete
version readable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.operators import enrich
from ticketlens.operators.ratings import with_rating_codes
from ticketlens.operators.reports import rating_distribution
from ticketlens.sources import schemas
from ticketlens.sources.writers import latest_snapshot, read_json_snapshot, write_json_snapshot

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("requester_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("description_text", T.StringType()),
        T.StructField("requester_email", T.StringType()),
        T.StructField("requester_name", T.StringType()),
        T.StructField("requester_mobile", T.StringType()),
        T.StructField("requester_phone", T.StringType()),
        T.StructField("conversations", T.ArrayType(schemas.CONVERSATION)),
    ]
)

RATED_SCHEMA = T.StructType(
    schemas.RATINGS.fields
    + [T.StructField("rating_value", T.IntegerType()), T.StructField("rating_label", T.StringType())]
)


def save_partial(current: DataFrame, details: DataFrame, base: str,
                 cutoff: _dt.datetime = enrich.DEFAULT_CUTOFF) -> str:
    """Saves the enrichment done before ``cutoff`` as the first snapshot version (the partial file)."""
    partial = enrich.partial_enrichment(current, details, cutoff).select(*enrich.ENRICHED_TICKET_COLUMNS)
    return write_json_snapshot(partial, base)


def resume_collection(current: DataFrame, details: DataFrame, base: str) -> DataFrame:
    """Completes the latest saved snapshot under ``base`` and writes it as a new version.

    Saved enriched rows are kept as they are; pending and missing tickets are
    enriched from their latest detail row.  Returns the new version read back,
    with ``enriched``.
    """
    spark = current.sparkSession
    saved_path = latest_snapshot(spark, base)
    if saved_path is None:
        saved = spark.createDataFrame([], ENRICHED_SCHEMA)
    else:
        saved = read_json_snapshot(spark, saved_path, ENRICHED_SCHEMA)
    completed = enrich.resume_enrichment(saved, current, details).select(*enrich.ENRICHED_TICKET_COLUMNS)
    target = write_json_snapshot(completed, base)
    out = read_json_snapshot(spark, target, ENRICHED_SCHEMA)
    return out.withColumn("enriched", enrich.enriched_flag(out))


def reenrich_saved(saved_base: str, details: DataFrame, schema: T.StructType = schemas.TICKETS) -> DataFrame:
    """Re-enriches every ticket of the latest snapshot under ``saved_base`` into a new version.

    The previous version stays as a backup.  Returns the new version read back.
    """
    spark = details.sparkSession
    source = latest_snapshot(spark, saved_base)
    if source is None:
        raise FileNotFoundError(f"no saved snapshot under {saved_base}")
    saved = read_json_snapshot(spark, source, schema)
    fresh = enrich.enrich_tickets(saved, details).select(*enrich.ENRICHED_TICKET_COLUMNS)
    target = write_json_snapshot(fresh, saved_base)
    return read_json_snapshot(spark, target, ENRICHED_SCHEMA)


def ratings_collection(ratings: DataFrame, base: str) -> tuple[DataFrame, dict[str, int]]:
    """Lands distinct answers with rating_value and rating_label as a snapshot.

    Returns the label distribution over the landed snapshot and the counts of
    ratings and of distinct rated tickets.
    """
    spark = ratings.sparkSession
    landed = with_rating_codes(ratings.dropDuplicates(["id"])).drop("satisfaction_rating")
    target = write_json_snapshot(landed, base)
    snap = read_json_snapshot(spark, target, RATED_SCHEMA)
    counts = snap.agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("ticket_id").alias("rated_tickets")).first()
    return rating_distribution(snap), {"ratings": counts["ratings"], "rated_tickets": counts["rated_tickets"]}
