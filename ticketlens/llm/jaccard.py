"""Similarity join on word shingles with prefix filters under several token orders.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Under any order of all shingles, two such sets share a shingle among
the first few of each (their prefixes), so every order gives a filter.  The
orders here put rare shingles first, by counts kept in the rows of a sketch of
fixed size.  The first order finds candidates by an equality join.  Under the
second one prefixes are longer, and as many shared shingles are asked for as the
extra length guarantees; few pairs that only share a passage get past that.  The
rest are verified on the full sets, which are only built for them.

Equal sets are joined by their fingerprint and stand for one node.  Families of
near copies are first tied to one central member, so pairs are only formed
between documents that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import components
from ticketlens.llm.tables import written
from ticketlens.llm.words import mix, row_ranges, shingle_hashes, word_hashes

#: Two rows of counters, one for each order: 16 MB whatever the size of the corpus.
COUNTERS = 1 << 21
PART = 1 << 15
#: Up to so many document numbers, some 20 MB, go to every task instead of shuffling the texts.
SENT_IDS = 1 << 20


def _buckets(shingles: np.ndarray, order: int) -> np.ndarray:
    return ((shingles >> np.uint64(43)) if order else (shingles & np.uint64(COUNTERS - 1))).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text."""
    column = batch.column("text")
    for first, last in row_ranges(column):
        words, starts = word_hashes(column.slice(first, last - first), fold_case=True)
        for k in range(last - first):
            yield first + k, words[starts[k] : starts[k + 1]]


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each counter, for both rows of the sketch."""

    def count(batches):
        counts = np.zeros((2, COUNTERS), dtype=np.uint32)
        for batch in batches:
            found, held = [], 0
            for _, words in _texts(batch):
                found.append(shingle_hashes(words, size))
                held += len(found[-1])
                if held > 1 << 20:
                    _add(counts, found)
                    found, held = [], 0
            _add(counts, found)
        yield from _parts(counts)

    def add_up(batches):
        counts = np.zeros(2 * COUNTERS, dtype=np.uint32)
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                counts[part * PART : (part + 1) * PART] += _unpacked(packed)
        yield from _parts(counts.reshape(2, COUNTERS))

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema)
    parts = parts.repartition(32, "part").mapInArrow(add_up, schema)
    total = np.zeros(2 * COUNTERS, dtype=np.uint32)
    for row in parts.collect():
        total[row["part"] * PART : (row["part"] + 1) * PART] = _unpacked(row["counts"])
    return total.reshape(2, COUNTERS)


def _add(counts: np.ndarray, found: list[np.ndarray]) -> None:
    if found:
        shingles = np.concatenate(found)
        for order in (0, 1):
            counts[order] += np.bincount(_buckets(shingles, order), minlength=COUNTERS).astype(np.uint32)


def _parts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("lz4")
    for part, own in enumerate(counts.reshape(-1, PART)):
        if own.any():
            packed = codec.compress(own.tobytes(), asbytes=True)
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([packed], pa.binary())})


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.Codec("lz4").decompress(packed, PART * 4, asbytes=True), dtype=np.uint32)


def _ordered(shingles: np.ndarray, counts: np.ndarray, order: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` shingles under an order, and their counts: rare ones first, ties by hash."""
    own = counts[order][_buckets(shingles, order)]
    if length < len(shingles):
        near = np.flatnonzero(own <= np.partition(own, length - 1)[length - 1])
        shingles, own = shingles[near], own[near]
    at = np.argsort(own, kind="stable")[:length]
    return shingles[at], own[at]


def _lengths(n: int, percent: int) -> tuple[int, int]:
    """Prefix lengths of a set of ``n``: against sets of any size, and against larger or equal ones."""
    return n - -(-percent * n // 100) + 1, n - -(-2 * percent * n // (100 + percent)) + 1


def _asked(n: int, percent: int) -> int:
    """How many shingles two sets, the smaller one of ``n``, have to share within their second-order prefixes."""
    return min(n // 10 + 1, -(-percent * n // 100))


def _marks(docs: DataFrame, counts, size: int, percent: int) -> DataFrame:
    """Set size, fingerprint, rank and prefixes of each document; the second prefix has 32 bits of each hash."""

    def mark(batches):
        for batch in batches:
            rows = []
            for _, words in _texts(batch):
                s = shingle_hashes(words, size)
                if not len(s):
                    rows.append((0, 0, 0, 0, 0, s, s.astype(np.int32)))
                    continue
                wide, narrow = _lengths(len(s), percent)
                first, own = _ordered(s, counts.value, 0, wide)
                prints = [int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (0, 0x5BD1E995)]
                second = _ordered(s, counts.value, 1, min(len(s), wide - 1 + _asked(len(s), percent)))[0]
                rows.append((len(s), *prints, int(own[narrow - 1]), narrow, first.view(np.int64), second.astype(np.uint32).view(np.int32)))
            n, left, right, rank, narrow, first, second = zip(*rows) if rows else [()] * 7
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(n, pa.int64()),
                    "left_print": pa.array(left, pa.int64()),
                    "right_print": pa.array(right, pa.int64()),
                    "rank": pa.array(rank, pa.int64()),
                    "narrow": pa.array(narrow, pa.int32()),
                    "first": _lists(first, pa.int64()),
                    "second": _lists(second, pa.int32()),
                }
            )

    schema = "doc_id long, n_shingles long, left_print long, right_print long, rank long, narrow int, first array<long>, second array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, schema)


def _lists(arrays, kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if len(arrays) else np.empty(0, kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(kind.to_pandas_dtype()), kind))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of each document."""

    def build(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, last in row_ranges(batch.column("text"), 1 << 20):
                sets = [shingle_hashes(words, size).view(np.int64) for _, words in _texts(batch.slice(first, last - first))]
                yield pa.record_batch({"id": ids.slice(first, last - first), "shingles": _lists(sets, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(build, "id long, shingles array<long>")


def _close(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs that pass the second order's filter."""
    own = marks.where("n_shingles > 0").select("doc_id", "n_shingles", "second")
    fewer = F.least("a_n", "b_n")
    asked = F.least(F.floor(fewer / 10) + 1, F.ceil(percent * fewer / 100))
    # Shared shingles that agree in their 32 bits count once in the intersection.
    doubles = F.size("a_second") - F.size(F.array_distinct("a_second"))
    return (
        pairs.join(own.toDF("a", "a_n", "a_second"), "a")
        .join(own.toDF("b", "b_n", "b_second"), "b")
        .where(100 * fewer >= percent * F.greatest("a_n", "b_n"))
        .where(F.size(F.array_intersect("a_second", "b_second")) + doubles >= asked)
        .select("a", "b")
        .distinct()
    )


def _verified(pairs: DataFrame, marks: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose similarity reaches the threshold."""
    pairs = written(_close(pairs, marks, percent), "candidates")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    sets = written(_sets(wanted, size), "sets")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sets.toDF("a", "a_set"), "a")
        .join(sets.toDF("b", "b_set"), "b")
        .where((100 + percent) * shared >= percent * (F.size("a_set") + F.size("b_set")))
        .select("a", "b")
    )


def _before(left: str, right: str) -> Column:
    """Whether the left row is the pair's smaller side: by set size, then the rarer prefix, then id."""
    return F.struct(*(F.col(f"{left}.{c}") for c in ("n", "rank", "id"))) < F.struct(
        *(F.col(f"{right}.{c}") for c in ("n", "rank", "id"))
    )


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """The component of linked documents that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z count
    as lower case.  Two documents link when the Jaccard similarity of their sets
    of ``shingle_size``-word shingles is at least ``percent`` / 100.  A text of
    fewer words has its whole sequence as the only shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included.  A null or blank text has no shingle and links with nothing.
    Equal texts always link.  Rows that share a ``doc_id`` are one document in
    the graph: the links of each hold for all.  A row without ``doc_id`` links
    with nothing and has a null component.  An empty table gives an empty one.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, shingle_size))
    marks = written(_marks(docs, counts, shingle_size, percent), "marks")
    counts.unpersist()
    prints = ["n_shingles", "left_print", "right_print"]
    linkable = marks.where("n_shingles > 0 and doc_id is not null")
    nodes = linkable.groupBy(prints).agg(F.min(F.struct("doc_id", "rank", "narrow", "first")).alias("node"))

    entries = nodes.select(
        F.col("node.doc_id").alias("id"),
        F.col("n_shingles").alias("n"),
        F.col("node.rank").alias("rank"),
        F.col("node.narrow").alias("narrow"),
        F.posexplode("node.first").alias("at", "shingle"),
    ).select("shingle", "id", "n", "rank", (F.col("at") < F.col("narrow")).alias("narrow"))
    useful = entries.groupBy("shingle").agg(F.count("id").alias("rows"), F.max("narrow").alias("any")).where("rows > 1 and any")
    entries = written(entries.join(useful.select("shingle"), "shingle"), "entries")

    links = written(_verified(_to_centres(entries, percent), marks, docs, shingle_size, percent), "links")
    found = written(components(links), "components")
    rest = _placed(_placed(_verified(_across(entries, found, percent), marks, docs, shingle_size, percent), "a", found), "b", found)
    merged = components(written(rest.distinct(), "links"))

    same = nodes.select(*prints, F.col("node.doc_id").alias("component"))
    own = _placed(_placed(same, "component", found), "component", merged)
    out = marks.select("doc_id", *prints).join(own, prints, "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def _placed(rows: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their components."""
    joined = rows.join(found.select(F.col("node").alias(column), F.col("component").alias("found")), column, "left")
    return joined.withColumn(column, F.coalesce("found", column)).drop("found")


def _fits(percent: int) -> Column:
    return 100 * F.col("a.n") >= percent * F.col("b.n")


def _to_centres(entries: DataFrame, percent: int) -> DataFrame:
    """Each member of a shingle's list paired with the list's last member, which has the fewest rare shingles."""
    last = entries.groupBy("shingle").agg(F.max(F.struct("n", "rank", "id")).alias("last"))
    last = last.select("shingle", "last.*")
    pairs = entries.where("narrow").alias("a").join(last.alias("b"), "shingle").where(_before("a", "b") & _fits(percent))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _across(entries: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs whose members are in different components so far.

    In each shingle's list the component with most members is set apart: its
    members are only paired with others, never with each other.
    """
    placed = entries.join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("id").alias("rows"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("rows", "component")).alias("main"), F.count("rows").alias("parts"))
    main = main.where("parts > 1").select("shingle", F.col("main.component").alias("main"))
    placed = written(placed.join(main, "shingle").withColumn("apart", F.col("component") == F.col("main")), "placed")
    narrow, small = placed.where("narrow"), placed.where("not apart")
    differ = _before("a", "b") & _fits(percent) & (F.col("a.component") != F.col("b.component"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        met = left.alias("a").join(right.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & differ)
        return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    return pairs(narrow.where("apart"), small).union(pairs(narrow.where("not apart"), placed)).distinct()


def one_of_each(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, one row of its smallest ``doc_id`` stays.

    Texts without words are copies of nothing, so all of their rows stay unless another row
    with their ``doc_id`` has words.
    """
    groups = near_duplicates(docs, shingle_size, percent).where("n_shingles > 0 and doc_id is not null")
    found = groups.groupBy(F.col("doc_id").alias("copy")).agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("doc_id").alias("rows"))
    found = written(found.where("rows > 1 or not first"), "copies")
    repeated = docs.join(found.where("first"), F.col("doc_id") == F.col("copy"), "left_semi")
    return docs.join(found, F.col("doc_id") == F.col("copy"), "left_anti").union(repeated.dropDuplicates(["doc_id"]))
