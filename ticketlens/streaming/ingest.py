"""Streaming intake of landed ticket files, insert-only by ticket id.

A file-source stream with the declared ticket schema feeds ``foreachBatch``;
each micro-batch keeps the earliest-fetched row of every id and appends only
ids the table does not hold yet.  Progress is in the checkpoint, so a stopped
run resumes with the next unprocessed files, and a micro-batch replayed after a
failure appends nothing twice.  Files must land in fetched_at order, as pages
are fetched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketlens.sources import schemas
from ticketlens.sources.writers import append_new_rows


def ticket_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TICKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def ingest_available(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, timeout_sec: int | None = None) -> None:
    """Processes every file landed so far, then stops; run again to take in newer files.

    A backlog of any size is worked off, unless the caller sets ``timeout_sec``.
    """

    stream = ticket_stream(spark, landing_dir, max_files_per_trigger)
    run_available(stream, lambda batch, _: append_new_rows(batch, table_path), checkpoint_dir, timeout_sec)


def run_available(stream: DataFrame, take: Callable[[DataFrame, int], object], checkpoint_dir: str,
                  timeout_sec: int | None = None) -> None:
    """Hands everything that has landed to ``take``, batch by batch, with progress kept in ``checkpoint_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        take(batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    finished = query.awaitTermination(timeout_sec)
    if finished is False:
        query.stop()
        raise TimeoutError("ticket intake did not finish in time")
    if query.exception() is not None:
        raise query.exception()
