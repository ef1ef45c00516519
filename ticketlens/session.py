"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ticketlens") -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh private folder of its own; a cluster must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ticketlens-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    root = shared_dir(spark)
    path = os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written under the shared folder and read back.

    For rows that are passed over many times: it needs no executor memory, and a lost
    executor costs a reread instead of the whole plan.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` in one part for each core, for rows that cost much more to work on than to read.

    Spark sizes parts by their bytes, and would give a small table to a single task.  Place
    and order depend on the values alone, so that random draws over equal rows come out equal.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns).sortWithinPartitions(*df.columns)


def rows_digest(rows: DataFrame) -> str:
    """A text that changes with any value of ``rows``, but not with their order."""

    def plain(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        return F.array_sort(F.map_entries(column)) if isinstance(field.dataType, MapType) else column

    own = F.xxhash64(*(F.struct(plain(f), F.col(f"`{f.name}`").isNull()) for f in rows.schema))
    return "{} {}".format(*rows.agg(F.sum(own.cast("decimal(38,0)")), F.count(F.lit(1))).first())


def model_dir(spark: SparkSession, name: str, *learnt_from: DataFrame) -> str:
    """Where the model ``name`` learnt from the given rows is kept, under the shared folder.

    The place depends on the values of the rows, so changed data leads to a new model and a
    moved or rewritten copy of the same data does not.
    """
    key = hashlib.md5("\n".join(map(rows_digest, learnt_from)).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "models", key, name)
