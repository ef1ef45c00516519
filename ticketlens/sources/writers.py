"""Writers: versioned JSON snapshots, curated Parquet tables, insert-only appends
and the KPI history.

Paths go through Hadoop's FileSystem API, so the same code works on a local
folder, HDFS or an object store.  Every write goes through Spark's commit
protocol: a failed task or a lost executor leaves no partial file behind, and a
folder is either the old version or the new one.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.operators.kpis import kpi_position

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def create_empty(spark: SparkSession, path: str) -> None:
    """An empty file, for use as a mark."""
    p, fs = _fs(spark, path)
    fs.create(p).close()


def versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers of the snapshots under ``base``, ascending."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = re.fullmatch(rf"{re.escape(VERSION_PREFIX)}(\d+)", name)
        if m and status.isDirectory():
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(base: str, version: int) -> str:
    return os.path.join(base, f"{VERSION_PREFIX}{version:06d}")


def write_json_snapshot(df: DataFrame, base: str) -> str:
    """Writes ``df`` as JSON into a new version folder under ``base``; earlier versions stay.

    Timestamps are ISO 8601 with zone and microseconds; null fields are written
    as null; empty lists and maps stay empty.
    """
    spark = df.sparkSession
    known = versions(spark, base)
    target = version_path(base, (known[-1] + 1) if known else 1)
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("ignoreNullFields", "false")
        .json(target)
    )
    return target


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP).json(path)


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    known = versions(spark, base)
    return version_path(base, known[-1]) if known else None


def write_table(df: DataFrame, path: str, mode: str = "replace") -> str:
    """Writes a curated table: ``replace`` (default) overwrites it, ``append`` adds rows."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    df.write.mode("overwrite" if mode == "replace" else "append").parquet(path)
    return path


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def earliest_per_id(rows: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """The earliest row of each id by ``order``; ties settle on the remaining scalar columns."""
    from ticketlens.operators.current import TICKET_TIE_BREAK

    tie = [F.col(c).asc_nulls_last() for c in ["updated_at", *TICKET_TIE_BREAK] if c in rows.columns]
    if "tags" in rows.columns and rows.schema["tags"].dataType.typeName() == "array":
        tie.append(F.array_join("tags", ",").asc_nulls_last())
    if "custom_fields" in rows.columns:
        tie.append(F.col("custom_fields").isNull().asc())
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last(), *tie)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


#: Width of the id blocks by which a batch tells where its rows may be saved already.
ID_BLOCK = 100_000
#: Ranges of ids to look up at most; beyond it, near ranges are joined into wider ones.
MAX_RANGES = 64


def id_ranges(batch: DataFrame, key: str = "id", block: int = ID_BLOCK, limit: int = MAX_RANGES) -> list[tuple[int, int]]:
    """Ascending ranges, ends included, that hold every ``key`` of ``batch``: at most ``limit`` of them."""
    blocks = batch.groupBy(F.floor(F.col(key) / block)).agg(F.min(key), F.max(key)).where(F.col(f"min({key})").isNotNull())
    ends = sorted((low, high) for _, low, high in blocks.collect())
    gaps = sorted(range(1, len(ends)), key=lambda i: ends[i - 1][1] - ends[i][0])
    starts = [0, *sorted(gaps[: limit - 1]), len(ends)]
    return [(ends[a][0], ends[b - 1][1]) for a, b in zip(starts, starts[1:]) if a < b]


def append_new_rows(batch: DataFrame, table_path: str, key: str = "id", order: str = "fetched_at",
                    block: int = ID_BLOCK) -> int:
    """Insert-only append: the earliest batch row of each id not already in the table.

    Saved rows are never rewritten.  Appending the same batch again adds
    nothing, so a replayed micro-batch after a failure is harmless.

    Each append lies in files of neighbouring ids.  To find the ids that are saved
    already, a batch reads only the row groups whose range of ids meets its own, so
    a batch of new tickets reads next to nothing however large the table has grown.
    """
    spark = batch.sparkSession
    fresh = earliest_per_id(batch, key, order)
    exists = path_exists(spark, table_path)
    if exists:
        near = F.lit(False)
        for low, high in id_ranges(batch, key, block):
            near = near | F.col(key).between(low, high)
        fresh = fresh.join(spark.read.parquet(table_path).select(key).where(near), key, "left_anti")
    fresh = fresh.persist()
    n = fresh.count()
    if n or not exists:
        fresh.repartitionByRange(key).sortWithinPartitions(key).write.mode("append").parquet(table_path)
    fresh.unpersist()
    return n


def append_metrics(history_path: str, kpi_rows: DataFrame) -> DataFrame:
    """Appends KPI rows to the history with ids after the largest saved id, in KPI order.

    Returns the whole history read back.  Only the seven or fewer new rows get
    ids; the saved rows are not rewritten.
    """
    spark = kpi_rows.sparkSession
    history = spark.read.parquet(history_path)
    top = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).select("m").scalar()
    ordered = kpi_rows.withColumn("_pos", kpi_position(F.col("metric_name")))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_pos"))
    new = ordered.select(
        (top + number).cast("long").alias("id"), "date", "metric_name", "metric_value", "category"
    )
    new.write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)
