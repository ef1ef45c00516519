"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for every node but the smallest ones.

    ``links`` has the columns ``a`` and ``b``; it is read several times, so it
    should be a stored table.  Each pass ties the neighbours of a node to the
    smallest of them, first the larger neighbours, then the smaller ones, until
    every node points at its component's smallest.  A node with very many links
    costs one partial minimum a task, and the number of passes grows with the
    logarithm of the longest path.  Links with a null end and from a node to
    itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = written(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a")
        links = moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(links.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger end ``a`` has one link and is no other link's smaller end."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()
