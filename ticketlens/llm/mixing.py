"""Orders documents so that the sources keep their target shares all along.

Every source's documents are laid end to end in a fixed random order and cut into
blocks of equal size.  The k-th block of a source with weight w may be placed from
slot floor(k / w) on and must be placed before slot ceil((k + 1) / w).  Giving each
slot to the released block with the earliest deadline keeps every source within
one block of its share at all times.

Slots depend on all earlier ones, so they are dealt out in one go.  That sees the
sources' weights only, never a document, and unless a block size is asked for, blocks
grow with the corpus while their number stays the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.llm.expressions import bound
from ticketlens.llm.tables import written

#: Slots from the first document to the last one, if no block size is given.
SLOTS = 1 << 15
#: Slots dealt out between two additions to the list of all.
STRETCH = 256


def tempered_weights(docs: DataFrame, exponent: float = 0.7, source: str = "source", size: str = "n_chars") -> DataFrame:
    """``source`` and ``weight``: each source's total size to a power below 1, which lifts small sources."""
    total = F.greatest(F.sum(_size(size)), F.lit(1))
    return docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.pow(total, F.lit(exponent)).alias("weight"))


def _size(column: str) -> Column:
    return F.greatest(F.coalesce(F.col(column).cast("long"), F.lit(1)), F.lit(1))


def _dealt(sources: Column, parts: Column, slots: int) -> Column:
    """The block that takes each slot, as ``at`` (its source's position) and ``block``; null for an empty slot.

    ``sources`` lists each source's share as a whole number, ``parts`` is their sum.
    """

    def timed(block: Column, at: Column, share: Column) -> Column:
        # Compared by deadline first, then by position.
        deadline = F.call_function("div", (block + 1) * parts + share - 1, share)
        release = F.call_function("div", block * parts, share)
        return F.struct(deadline.alias("deadline"), at.alias("at"), block.alias("block"), release.alias("release"), share.alias("share"))

    def give(state: Column, slot: Column) -> Column:
        def advance(taken: Column) -> Column:
            after = F.transform(state["next"], lambda s: F.when(s["at"] == taken["at"], timed(s["block"] + 1, s["at"], s["share"])).otherwise(s))
            after = F.when(taken.isNull(), state["next"]).otherwise(after)
            return F.struct(after.alias("next"), F.concat(state["given"], F.array(F.struct(taken["at"].alias("at"), taken["block"].alias("block")))).alias("given"))

        return bound(F.array_min(F.filter(state["next"], lambda s: s["release"] <= slot)), advance)

    def stretch(state: Column, first: Column) -> Column:
        own = F.aggregate(F.sequence(first, first + (STRETCH - 1)), F.struct(state["next"].alias("next"), none.alias("given")), give)
        return bound(own, lambda x: F.struct(x["next"].alias("next"), F.concat(state["given"], F.array(x["given"])).alias("given")))

    none = F.array().cast("array<struct<at:int,block:bigint>>")
    start = F.transform(sources, lambda share, at: timed(F.lit(0).cast("long"), at, share))
    state = F.struct(start.alias("next"), F.array().cast("array<array<struct<at:int,block:bigint>>>").alias("given"))
    firsts = F.sequence(F.lit(0).cast("long"), F.lit(max(slots - 1, 0)).cast("long"), F.lit(STRETCH).cast("long"))
    return F.aggregate(firsts, state, stretch, lambda x: F.flatten(x["given"]))


def schedule(weights: DataFrame, slots: int) -> DataFrame:
    """``source``, ``block`` and ``slot`` of every block of the first ``slots`` slots.

    ``weights`` has ``source`` and ``weight``, one row a source.  Sources without a
    positive weight have no slot.
    """
    usable = weights.where("weight > 0").select("source", F.col("weight").cast("double").alias("weight"))
    total = usable.agg(F.sum("weight")).first()[0] or 1.0
    # Shares as whole numbers, as fine as products with the number of slots allow.  A power of two leaves whole weights exact.
    finest = 61 - (slots + STRETCH).bit_length() - math.ceil(math.log2(total))
    share = F.greatest(F.round(F.col("weight") * 2.0**finest), F.lit(1.0)).cast("long")
    listed = usable.select(F.struct("weight", "source", share.alias("share")).alias("s")).agg(F.sort_array(F.collect_list("s")).alias("sources"))
    shares = F.transform("sources", lambda s: s["share"])
    parts = F.aggregate(shares, F.lit(0).cast("long"), lambda a, b: a + b)
    listed = listed.where(F.size("sources") > 0).select("sources", shares.alias("shares"), parts.alias("parts"))
    dealt = listed.select("sources", F.posexplode(_dealt(F.col("shares"), F.col("parts"), slots)).alias("slot", "taken"))
    names = F.get("sources", F.col("taken.at"))["source"]
    return dealt.where("taken.at is not null").select(names.alias("source"), "taken.block", F.col("slot").cast("long"))


def places(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int | None = None,
    source: str = "source",
    size: str = "n_chars",
    key: str = "doc_id",
) -> DataFrame:
    """Where the documents of each ``key`` and ``source`` lie: ``block``, ``slot`` and ``start``, one row each."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").cast("string").alias("source"), _size(size).alias("size"))
    rows = written(rows.groupBy("source", "key").agg(F.sum("size").alias("size")).withColumn("draw", F.xxhash64("key")), "sizes")
    # About as many lots as rows in a lot: neither a lot nor a source's list of lots outgrows a task.
    lots = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("lot", F.pmod("draw", F.lit(lots)))
    offsets = rows.groupBy("source", "lot").agg(F.sum("size").alias("total"))
    until = F.sum("total").over(Window.partitionBy("source").orderBy("lot"))
    offsets = written(offsets.select("source", "lot", (until - F.col("total")).alias("offset"), until.alias("until")), "lots")
    sizes = offsets.groupBy("source").agg(F.max("until").alias("size"))
    # How long the mix lasts: until the last source that has a weight has run out.
    shares = weights.where("weight > 0").select("source", (F.col("weight") / F.sum("weight").over(Window.partitionBy())).alias("share")).alias("w")
    lasting = sizes.alias("z").join(shares, F.col("z.source").eqNullSafe(F.col("w.source"))).agg(F.max(F.col("size") / F.col("share"))).first()[0] or 1.0
    block_size = block_size or max(1, math.ceil(lasting / SLOTS))
    plan = written(schedule(weights, math.ceil(lasting / block_size) + 1), "schedule")

    own = Window.partitionBy("source", "lot").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum("size").over(own) - F.col("size")).alias("r")
    same = F.col("r.source").eqNullSafe(F.col("o.source")) & (F.col("r.lot") == F.col("o.lot"))
    start = F.col("o.offset") + F.col("r.within")
    placed = placed.join(offsets.alias("o"), same).select("r.source", "r.key", start.alias("start"))
    placed = placed.withColumn("block", F.floor(F.col("start") / block_size)).alias("p")

    same = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.block") == F.col("s.block"))
    joined = placed.join(plan.alias("s"), same, "left")
    return joined.select("p.source", "p.key", "p.block", F.coalesce("s.slot", F.lit((1 << 63) - 1)).alias("slot"), "p.start")


def mix(docs: DataFrame, weights: DataFrame, source: str = "source", key: str = "doc_id", carried: list[str] | None = None, **options) -> DataFrame:
    """Each row of ``docs`` with its place in the mix.

    Returns the ``carried`` columns (all by default) as the struct ``row``, and
    ``source``, ``block``, ``slot`` and ``start``: ordered by the last two, the
    rows are in mixed order.  No row is dropped or repeated.  A source that runs
    out leaves its slots empty, and the rest keep their proportions.  ``block_size``
    defaults to what makes ``SLOTS`` slots; work on the slots grows with their number
    times that of the sources.  The texts stay out of all this and are only met by
    their places at the end.

    A document lies in the block in which it starts, and one longer than a block
    takes the place of several.  A null size, or one below 1, counts as 1.  A
    null source is one source.  A source without a weight comes after all others,
    with null ``slot`` replaced by the largest number.  Rows of a source that share
    their ``key`` share one place as long as all of them.  An empty table gives an
    empty one.
    """
    carried = docs.columns if carried is None else carried
    placed = written(places(docs, weights, source=source, key=key, **options), "places").alias("p")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.col(f"`{key}`").alias("key"),
    ).alias("r")
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & F.col("r.key").eqNullSafe(F.col("p.key"))
    return rows.join(placed, same).select("r.row", "r.source", "p.block", "p.slot", "p.start")


def in_mixed_order(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """All rows and columns of ``docs``, partitions and rows sorted by their place in the mix.

    Written as files, they are in mixed order by file name, then by row.
    """
    mixed = mix(docs, weights, **options)
    return mixed.repartitionByRange("slot", "start").sortWithinPartitions("slot", "start").select("row.*")
