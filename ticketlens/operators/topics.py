"""Groups tickets into topics by their wording."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.terms import VOCAB_SIZE
from ticketlens.session import stored
from ticketlens.sources.writers import read_curated, write_table

TOPICS = 20
ITERATIONS = 200
#: Starting points to try while a topic stays empty.
STARTS = 5


def _vectors(weights: DataFrame) -> DataFrame:
    """(id, features) from (id, term, weight), one sparse vector a ticket."""
    index = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("term")) - 1
    places = weights.select("term").distinct().withColumn("place", index)  # at most the vocabulary
    entries = F.sort_array(F.collect_list(F.struct("place", "weight")))
    rows = weights.join(F.broadcast(places), "term").groupBy("id").agg(entries.alias("entries"))
    sparse = F.udf(lambda places, values: Vectors.sparse(VOCAB_SIZE, places, values), VectorUDT())
    # In a fixed order, since the starting points depend on it.
    return rows.select("id", sparse("entries.place", "entries.weight").alias("features")).sortWithinPartitions("id")


def _cluster(vectors: DataFrame, topics: int, seed: int) -> DataFrame:
    """(id, cluster) of the first start that leaves no cluster empty, or else of the last one."""
    wanted = vectors.select(F.xxhash64(F.col("features").cast("string")).alias("entries")).distinct().limit(topics).count()
    for start in range(STARTS):
        # The second kind of start takes tickets at random, which spreads over small topics less but never merges two.
        mode = "k-means||" if start % 2 == 0 else "random"
        model = KMeans(k=topics, seed=seed + start, maxIter=ITERATIONS, tol=1e-6, initMode=mode).fit(vectors)
        placed = stored(model.transform(vectors).select("id", F.col("prediction").alias("cluster")), "clusters")
        if placed.select("cluster").distinct().count() >= wanted:
            break
    return placed


def ticket_topics(weights: DataFrame, out_dir: str, topics: int = TOPICS, seed: int = 42) -> DataFrame:
    """(id, topic, distance) of every ticket with term weights, by k-means over these.

    ``weights`` are those of ``terms.tfidf``.  Topics are numbered from 1 by falling number
    of tickets, ties by the smallest ticket id.  ``distance`` is the Euclidean one to the
    mean of the topic's tickets.  Written under ``out_dir``: the result as ``tickets``, and
    as ``topics`` each topic's number of tickets and its ten ``terms`` of greatest mean
    weight.  Equal tickets share a topic, so fewer different ones than ``topics`` give fewer.
    """
    weights = stored(weights, "weights")
    if weights.isEmpty():
        return weights.sparkSession.createDataFrame([], "id bigint, topic int, distance double")
    placed = _cluster(stored(_vectors(weights), "vectors"), topics, seed)
    sizes = placed.groupBy("cluster").agg(F.count("id").alias("tickets"), F.min("id").alias("first"))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("tickets"), "first"))
    sizes = sizes.select("cluster", "tickets", number.alias("topic"))  # one row a topic
    placed = placed.join(F.broadcast(sizes), "cluster").select("id", "topic", "tickets")

    # One row for each topic and term of the vocabulary at most, so small enough to broadcast.
    own = weights.join(placed, "id")
    centres = stored(own.groupBy("topic", "tickets", "term").agg((F.sum("weight") / F.col("tickets")).alias("centre")), "centres")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("centre")).alias("less"), "term"))), 1, 10)["term"]
    write_table(centres.groupBy("topic", "tickets").agg(best.alias("terms")), os.path.join(out_dir, "topics"))

    norms = centres.groupBy("topic").agg(F.sum(F.col("centre") * F.col("centre")).alias("norm"))
    near = own.join(F.broadcast(centres.select("topic", "term", "centre")), ["topic", "term"]).join(F.broadcast(norms), "topic")
    weight, centre = F.col("weight"), F.col("centre")
    # Terms of the ticket by their difference, all others by what is left of the centre.
    squared = F.sum((weight - centre) * (weight - centre)) + F.greatest(F.first("norm") - F.sum(centre * centre), F.lit(0.0))
    found = near.groupBy("id", "topic").agg(F.sqrt(squared).alias("distance"))
    return read_curated(weights.sparkSession, write_table(found, os.path.join(out_dir, "tickets")))
