"""Keeps the curated tickets table current from a stream, the newest version of each ticket winning.

The table is split into parts by a hash of the ticket id.  A micro-batch reads and
rewrites only the parts that its tickets fall into, in a new folder, and then adds a
list of where each part now lies.  Readers follow the newest complete list.  So a run
that stops at any point leaves the last whole table in place, and a micro-batch that is
taken in twice changes nothing.  Superseded folders stay until their owner removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.current import current_tickets, latest_per_key
from ticketlens.operators.etl import process_tickets
from ticketlens.sources.writers import create_empty, path_exists, version_path, versions
from ticketlens.streaming.ingest import run_available, ticket_stream

COMPLETE = "_COMPLETE"


def _lists(table_dir: str) -> str:
    return os.path.join(table_dir, "lists")


def _places(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each part, from the newest list whose writing came to its end."""
    for number in reversed(versions(spark, _lists(table_dir))):
        folder = version_path(_lists(table_dir), number)
        if path_exists(spark, os.path.join(folder, COMPLETE)):
            return {r.part: r.folder for r in spark.read.parquet(folder).collect()}
    return {}


def _read(spark: SparkSession, places: dict[int, str]) -> DataFrame | None:
    """The rows of the given parts with their times of landing."""
    return spark.read.parquet(*(os.path.join(folder, f"part={part}") for part, folder in sorted(places.items()))) if places else None


def read_synced(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the last micro-batch that was taken in whole."""
    rows = _read(spark, _places(spark, table_dir))
    if rows is None:
        raise FileNotFoundError(f"no complete table under {table_dir}")
    return rows.drop("fetched_at")


def take_in(batch: DataFrame, table_dir: str, parts: int = 64, files: int = 1) -> None:
    """Merges landed ticket versions into the table: the latest update wins, then the latest landing.

    A missing or invalid time of update loses to any valid one.  On equal times the saved
    row stays, so copies change nothing.  A table keeps the number of ``parts`` that it
    starts with.  Each part is written as that many ``files``, by as many tasks.
    """
    spark = batch.sparkSession
    newest = current_tickets(batch)
    landed = process_tickets(newest.withColumn("landed_at", F.col("fetched_at")), carried=["landed_at"])
    landed = landed.withColumnRenamed("landed_at", "fetched_at").withColumn("saved", F.lit(False))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    places = _places(spark, table_dir)
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    if not touched:
        return
    saved = _read(spark, {p: places[p] for p in touched if p in places})
    rows = landed if saved is None else landed.unionByName(saved.withColumn("saved", F.lit(True)))
    order = [F.col("updated_at").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(), F.col("saved").desc()]
    merged = latest_per_key(rows, "id", *order).drop("saved").withColumn("part", part)
    folder = os.path.join(table_dir, "rows", uuid.uuid4().hex)
    merged.repartition("part", F.pmod(F.hash("id"), F.lit(files))).write.partitionBy("part").parquet(folder)

    known = versions(spark, _lists(table_dir))
    target = version_path(_lists(table_dir), known[-1] + 1 if known else 1)
    now = places | dict.fromkeys(touched, folder)
    spark.createDataFrame(list(now.items()), "part int, folder string").coalesce(1).write.parquet(target)
    create_empty(spark, os.path.join(target, COMPLETE))


def sync_available(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, parts: int = 64, files: int = 1) -> None:
    """Takes in every file landed so far, in any order, then stops; run again for newer files."""
    stream = ticket_stream(spark, landing_dir, max_files_per_trigger)
    run_available(stream, lambda batch, _: take_in(batch, table_dir, parts, files), checkpoint_dir)
