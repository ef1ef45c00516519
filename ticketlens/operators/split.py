"""Seeded, reproducible train/test splits and cross-validation folds.

Rows are ordered by the hex MD5 of the seed's text followed by the row id's
text (ties by id).  Within each class the first ceil(share * size) rows are the
test rows.  A global rank per class would put a whole class in one task, so the
rank is built in two steps: rows are grouped by a hash prefix bucket, the
(class, bucket) counts (a table of at most classes x 16^prefix rows) give each
bucket its starting offset, and rows are ranked only inside their bucket.  The
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
PREFIX_CHARS = 3


def order_key(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    return F.md5(F.concat(F.lit(str(seed)), id_col.cast("string")))


def ranked(df: DataFrame, id_col: str, label_col: str | None, seed: int = DEFAULT_SEED,
           prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Adds ``_rank`` (0-based position in MD5 order within the class) and ``_class_size``."""
    cls = F.col(label_col) if label_col else F.lit(0)
    keyed = df.withColumns({"_cls": cls, "_h": order_key(F.col(id_col), seed)}).withColumn(
        "_bucket", F.substring("_h", 1, prefix_chars)
    )
    counts = keyed.groupBy("_cls", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_class = Window.partitionBy("_cls")
    offsets = counts.select(
        "_cls",
        "_bucket",
        (F.sum("_n").over(by_class.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(by_class).alias("_class_size"),
    ).fillna(0, subset=["_offset"])
    inner = Window.partitionBy("_cls", "_bucket").orderBy("_h", id_col)
    out = keyed.join(offsets, ["_cls", "_bucket"], "inner").withColumn(
        "_rank", F.col("_offset") + F.row_number().over(inner) - 1
    )
    return out.drop("_h", "_bucket", "_offset")


def train_test_split(df: DataFrame, id_col: str, label_col: str | None = None, seed: int = DEFAULT_SEED,
                     test_share: float = 0.2) -> DataFrame:
    """Adds ``split`` = 'test' for the first ceil(test_share * class size) rows of each class."""
    r = ranked(df, id_col, label_col, seed)
    is_test = F.col("_rank") < F.ceil(F.col("_class_size") * F.lit(test_share))
    return r.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_cls", "_rank", "_class_size")


def assign_folds(df: DataFrame, id_col: str, label_col: str | None = None, seed: int = DEFAULT_SEED,
                 folds: int = 5) -> DataFrame:
    """Adds ``fold`` 1..folds: the i-th row in MD5 order (within its class) goes to fold i mod folds + 1."""
    r = ranked(df, id_col, label_col, seed)
    return r.withColumn("fold", (F.col("_rank") % folds + 1).cast("int")).drop("_cls", "_rank", "_class_size")


def class_weights(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights N / (k * n) per class, over the few classes present."""
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("class_count"))
    summary = counts.agg(F.sum("class_count").alias("n"), F.count(F.lit(1)).alias("k"))
    total = summary.select("n").scalar()
    k = summary.select("k").scalar()
    return counts.select(label_col, "class_count", (total / (k * F.col("class_count"))).alias("weight"))
