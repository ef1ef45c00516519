"""Finds the items of a test set inside documents of any length.

Containment, not similarity: a short item can lie whole in a document a thousand
times its size.  Each item is kept as a MinHash sketch, its smallest shingle
hashes.  Items are parted by size, and each part has the sketch length that its
largest item needs, so that a document with enough of an item's shingles always
holds one of the sketch's.  Candidates are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlens.llm.expressions import shingles
from ticketlens.llm.tables import written


def _words(text: Column) -> Column:
    """The words in text order; case and punctuation do not count."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _hashes(text: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words, in text order."""
    return shingles(_words(text), size)


def _short(texts: DataFrame, items: DataFrame, shingle_size: int) -> DataFrame:
    """The pairs for items of fewer words than a shingle, whose whole run of words lies in the document.

    Each length that occurs costs a look at all runs of that length; without any it costs nothing.
    """
    short = items.where(F.col("text").rlike("[\\p{L}\\p{N}]")).select("item_id", "text", F.size(_words(F.col("text"))).alias("words"))
    short = written(short.where(F.col("words") < shingle_size), "short-items")
    pairs = texts.sparkSession.createDataFrame([], StructType([texts.schema["doc_id"], items.schema["item_id"]]))
    for length in sorted(row.words for row in short.select("words").distinct().collect()):
        runs = texts.select("doc_id", F.explode(F.array_distinct(_hashes(F.col("text"), length))).alias("hash"))
        own = short.where(F.col("words") == length).select("item_id", _hashes(F.col("text"), length)[0].alias("hash"))
        pairs = pairs.union(runs.join(own, "hash").select("doc_id", "item_id"))
    return pairs.distinct().select("doc_id", "item_id", F.lit(1).alias("n_shared"), F.lit(1).alias("n_item"))


def _sketches(items: DataFrame, percent: int) -> DataFrame:
    """``item_id`` and one sketch hash a row."""
    parted = items.withColumn("part", F.floor(F.log2("n")))
    largest = parted.groupBy("part").agg(F.max("n").alias("largest"))
    length = (F.col("largest") - F.ceil(percent * F.col("largest") / 100) + 1).cast("int")
    return parted.join(largest, "part").select("item_id", F.explode(F.slice("hashes", 1, length)).alias("hash"))


def find_leaks(docs: DataFrame, items: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """The pairs of a document and an item that lies in it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  A pair is reported when the document's whole text
    holds at least ``percent`` / 100 of the item's distinct ``shingle_size``-word
    shingles; case and punctuation do not count.  Returns ``doc_id``,
    ``item_id``, ``n_shared`` and ``n_item``, each pair once.

    An item of fewer words is its whole sequence of words, which a document must hold.
    An item or document without words is in no pair, nor is a row without its id.  Of rows that share a ``doc_id`` the best match counts,
    and rows that share an ``item_id`` are separate texts of one item.  Empty
    tables give an empty result.
    """
    hashes = F.sort_array(F.array_distinct(_hashes(F.col("text"), shingle_size)))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    short = _short(texts, items, shingle_size)
    items = items.select("item_id", hashes.alias("hashes")).where(F.size("hashes") > 0)
    items = written(items.withColumn("n", F.size("hashes")), "items")
    sketches = written(_sketches(items, percent), "sketches")
    last = sketches.agg(F.max("hash")).first()[0]

    low = F.filter(_hashes(F.col("text"), shingle_size), lambda h: h <= F.lit(last).cast("long"))
    found = texts.select("doc_id", F.explode(low).alias("hash")).join(sketches, "hash")
    candidates = written(found.select("doc_id", "item_id").distinct(), "candidates")

    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    suspects = suspects.select("doc_id", _hashes(F.col("text"), shingle_size).alias("own"))
    pairs = suspects.join(candidates, "doc_id").join(items, "item_id")
    shared = pairs.select("doc_id", "item_id", F.size(F.array_intersect("hashes", "own")).alias("n_shared"), F.col("n").alias("n_item"))
    enough = shared.where(100 * F.col("n_shared") >= percent * F.col("n_item")).union(short)
    best = enough.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_shared", "n_item")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, items: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` in which no item lies; rows that share a ``doc_id`` stay or go together."""
    leaks = written(find_leaks(docs, items, shingle_size, percent).select(F.col("doc_id").alias("leaking")).distinct(), "leaks")
    return docs.join(leaks, F.col("doc_id") == F.col("leaking"), "left_anti")
