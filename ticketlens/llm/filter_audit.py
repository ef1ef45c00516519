"""What each quality filter removes beside the others, in every order of applying them.

For each filter, part of the corpus and range of ids, the ids of the documents that
fail are kept as a sorted list.  Where two lists meet is found by galloping through
the longer one.  Laid beside all others, a list then tells how many of its documents
no filter before it has removed, for any set of earlier filters.  These sizes add up
over the ranges, so no list grows with the corpus and a part may hold most documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.llm.expressions import SPACE_CLASS, bound, words_of
from ticketlens.llm.tables import written

#: Ids in a range, so also the longest list.
RANGE = 1 << 16
#: The id that stands for a missing one.
NO_ID = -(1 << 63)


def meeting(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """The positions in both of each id that two ascending lists share.

    For each id of ``a``, steps through ``b`` double until they pass it, and the last
    step is searched by halves.  So ``a`` should be the shorter one: the cost follows
    its length, not that of ``b``.
    """
    at = 0
    for i, wanted in enumerate(a):
        step = 1
        while at + step < len(b) and b[at + step] < wanted:
            at += step
            step *= 2
        at = bisect_left(b, wanted, at, min(at + step + 1, len(b)))
        if at == len(b):
            return
        if b[at] == wanted:
            yield i, at


def _met(lists: list[list[int]]) -> list[np.ndarray]:
    """For each list, a row for each list: which of its ids the other one holds, too."""
    met = [np.zeros((len(lists), len(own)), dtype=bool) for own in lists]
    for a, b in combinations(range(len(lists)), 2):
        if len(lists[a]) > len(lists[b]):
            a, b = b, a
        for i, j in meeting(lists[a], lists[b]):
            met[a][b, i] = met[b][a, j] = True
    return met


def failing_lists(docs: DataFrame, filters: dict[str, Column], part: Column, marks: dict[str, Column], key: str = "doc_id") -> DataFrame:
    """The sorted lists of ids, one row for each part and range of ids.

    ``part``, ``docs`` (the number of ids) and ``lists``: for each filter the ids that
    fail it, then for each mark the ids that carry it.  A condition that is null counts
    as false.
    """
    conditions = {f"list{k}": c for k, c in enumerate([*filters.values(), *marks.values()])}
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), part.alias("part"), *(c.alias(n) for n, c in conditions.items()))
    lists = [F.sort_array(F.collect_set(F.when(F.col(n), F.col("id")))) for n in conditions]
    grouped = rows.groupBy("part", F.floor(F.col("id") / F.lit(RANGE)).alias("range"))
    return grouped.agg(F.size(F.collect_set("id")).cast("long").alias("docs"), F.array(*lists).alias("lists")).drop("range")


def removals(lists: DataFrame, filters: int, marks: int) -> DataFrame:
    """How many documents each filter removes after each set of earlier ones.

    One row for each part, ``filter`` (by position) and ``earlier`` (the sum of 2 to the
    position of each earlier filter): the part's ``docs``, those that ``failed`` the
    filter, those ``removed`` by it and ``marked0`` and so on, the removed ones that
    carry each mark.
    """
    counts = ["docs", "failed", "removed", *(f"marked{k}" for k in range(marks))]
    sets = {own: [s for s in range(1 << filters) if not s >> own & 1] for own in range(filters)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part, docs, held in zip(*(batch.column(c).to_pylist() for c in ("part", "docs", "lists"))):
                met = _met(held)
                for own, earlier_sets in sets.items():
                    for earlier in earlier_sets:
                        gone = met[own][[k for k in range(filters) if earlier >> k & 1]].any(axis=0)
                        carried = met[own][filters:] & ~gone
                        out.append((part, own, earlier, docs, len(held[own]), int((~gone).sum()), *(int(x) for x in carried.sum(axis=1))))
            types = [pa.string(), pa.int32(), pa.int32()] + [pa.int64()] * len(counts)
            names = ["part", "filter", "earlier", *counts]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*out) if out else [()] * len(names), types)], names)

    schema = "part string, filter int, earlier int, " + ", ".join(f"{c} long" for c in counts)
    return lists.mapInArrow(measure, schema).groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in counts))


def audit(docs: DataFrame, filters: dict[str, Column], part: Column, marks: dict[str, Column] | None = None, key: str = "doc_id") -> DataFrame:
    """Every filter at every step of every order of the filters, for each part.

    ``filters`` maps one-letter names to the condition under which a row of ``docs``
    fails, ``marks`` maps names to conditions of interest; a part is a text.  Returns
    ``part``, ``filter_order`` (the names in order), ``step`` from 1, and counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but
    removed earlier), ``unique_fails`` (failing no other filter), ``<mark>_lost``
    (removed ones that carry the mark) and ``shapley`` (the filter's removals summed over
    all orders).

    An id that occurs in several rows of a part is one document there, which fails what
    any of its rows fails; rows without an id are one document.  Counts may be 0.  An empty
    table gives an empty result.  There are as many orders as the factorial of the number
    of filters, so this is meant for a handful.
    """
    marks, names = marks or {}, list(filters)
    sizes = removals(failing_lists(docs, filters, part, marks, key), len(filters), len(marks))
    orders = [
        ("".join(names[f] for f in order), step + 1, f, sum(1 << g for g in order[:step]))
        for order in permutations(range(len(names)))
        for step, f in enumerate(order)
    ]
    steps = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, earlier int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    own = Window.partitionBy("part", "filter")
    last = F.col("step") == len(names)  # nothing is left then that fails any other filter
    return sizes.join(F.broadcast(steps), ["filter", "earlier"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("docs") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"),
        F.max(F.when(last, F.col("removed"))).over(own).alias("unique_fails"),
        *(F.col(f"marked{k}").alias(f"{name}_lost") for k, name in enumerate(marks)),
        F.sum("removed").over(own).alias("shapley"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and what the usual filters look at, each text read once.

    ``few_words``: under 100 words.  ``repetitive``: under 80 different words in a hundred.
    ``shouting``: over one capital in ten characters.  ``symbols``: any of ``#$%&*|``.
    ``repeated``: the same text as a document with a smaller id.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"))

    read = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        bound(words_of(text), counts).alias("n"),
        (10 * F.regexp_count(text, F.lit("[A-Z]")) > F.length(text)).alias("shouting"),
        text.rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2(text, 256)).alias("print"),
    )
    read = written(
        read.select(
            "doc_id",
            "lang",
            (F.col("n.words") < 100).alias("few_words"),
            (100 * F.col("n.different") < 80 * F.col("n.words")).alias("repetitive"),
            "shouting",
            "symbols",
            "print",
        ),
        "filter-measures",
    )
    # Joined by id as well as by text, so that a text with many copies is no hot key.
    first = read.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return read.join(first, ["doc_id", "print"], "left").withColumn("repeated", F.col("first").isNull()).drop("first", "print")


def audit_usual_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five usual filters, A to E as listed in ``measured``, by language.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels`` marks with
    quality 1 or toxic 1; a document without a label has neither mark.  A null language is
    the part with the empty name.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    filters = dict(zip("ABCDE", map(F.col, ["few_words", "repetitive", "shouting", "symbols", "repeated"])))
    joined = measured(docs).join(marked, "doc_id", "left")
    return audit(joined, filters, F.coalesce("lang", F.lit("")), {"good": F.col("good"), "toxic": F.col("toxic")})
