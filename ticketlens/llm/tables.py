"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlens.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once: written as Parquet under the shared folder and read back.

    This cuts the lineage, so a lost executor costs a reread, and gives the
    planner the table's real size, by which it decides on broadcasts.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
