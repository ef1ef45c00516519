"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text accepts exactly the strings
that occur in it.  A text is parsed against it into longest matches, one phrase
after the other; the fewer phrases a text needs, the closer it is to that
language.  The language with the fewest phrases wins.

The automaton is a table of next states, and many pieces of text step through it
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.llm.words import row_ranges

#: Bytes that step through the automaton in one lane; a phrase ends where a lane does.
LANE = 256
#: Marks a step that starts a new phrase.
NEW = np.int32(1 << 30)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # spaces, digits and punctuation are alike


def _automaton(text: bytes) -> list[dict[int, int]]:
    """The moves out of each state of the suffix automaton; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = state
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


def _table(text: bytes, codes: np.ndarray) -> np.ndarray:
    """The next state by state and symbol; a symbol that does not follow starts a new phrase."""
    moves, width = _automaton(text), int(codes.max()) + 1
    first = np.full(width, NEW, dtype=np.int32)
    for c, target in moves[0].items():
        first[codes[c]] = NEW + target * width
    table = np.tile(first, (len(moves), 1))
    for state, own in enumerate(moves):
        if state and own:
            table[state, codes[list(own)]] = np.fromiter(own.values(), np.int32) * width
    return table.ravel()


def _folded(text: np.ndarray) -> np.ndarray:
    return _FOLD[text]


class Model:
    """One automaton a language over a shared set of symbols."""

    def __init__(self, samples: dict[str, str]):
        texts = {lang: _folded(np.frombuffer(t.encode(), np.uint8)).tobytes() for lang, t in sorted(samples.items())}
        seen = sorted(set(b"".join(texts.values())))
        self.codes = np.zeros(256, dtype=np.int32)  # 0: a byte that no sample has
        self.codes[seen] = np.arange(1, len(seen) + 1)
        self.languages = list(texts)
        self.tables = [_table(t, self.codes) for t in texts.values()]

    def phrases(self, column: pa.Array) -> np.ndarray:
        """How many phrases each text needs in each language."""
        column = column.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        symbols = self.codes[_folded(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]])] if data else np.zeros(0, np.int32)
        sizes = np.diff(ends)
        lanes = -(-sizes // LANE)
        row = np.repeat(np.arange(len(column)), lanes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = (ends[:-1] - ends[0])[row] + within * LANE
        left = np.minimum(sizes[row] - within * LANE, LANE)
        order = np.argsort(-left, kind="stable")
        start, row, left = start[order], row[order], left[order]
        active = np.searchsorted(-left, -np.arange(LANE), side="left")  # lanes longer than each step
        counts = np.zeros((len(self.tables), len(column)))
        for k, table in enumerate(self.tables):
            state, new = np.zeros(len(row), np.int32), np.zeros(len(row), np.int32)
            for step in range(LANE):
                n = active[step]
                if not n:
                    break
                moved = table[state[:n] + symbols[start[:n] + step]]
                new[:n] += moved >> 30
                state[:n] = moved & (NEW - 1)
            counts[k] = np.bincount(row, new, minlength=len(column))
        return counts


def training_texts(docs: DataFrame, usable: Column, rows: int, chars: int) -> dict[str, str]:
    """Labelled text of each language: at most ``rows`` documents drawn by id, up to ``chars`` characters."""
    draw = F.xxhash64("doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ranked = labelled.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id")).alias("at"))
    drawn = ranked.where(F.col("at") <= rows).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``rows`` ids a language
    found: dict[str, str] = {}
    for row in texts.select("lang", F.substring("text", 1, chars).alias("text")).orderBy("lang", draw, "text").collect():
        found[row.lang] = (found.get(row.lang, "") + " " + row.text)[:chars]
    return found


def identify(docs: DataFrame, usable: Column, rows: int = 60, chars: int = 30_000) -> DataFrame:
    """The language of each document: ``doc_id``, ``lang_pred`` and ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; the model learns from the rows
    that ``usable`` selects and whose ``lang`` is not null, at most ``rows``
    documents and ``chars`` characters a language.  Whole texts are scored, on
    ``text`` alone.  ``score`` is the winner's share when languages are weighted
    by the inverse tenth power of their phrase counts; a tie goes to the first
    name.  Phrases also end after every 256th byte, where the text is cut to be
    read in parallel, for all languages alike.  A text that is null or has no letter is ``und`` with score 0, and so
    is every text when nothing can be learnt.  One row per input row, repeated
    rows included; an empty table gives an empty one.
    """
    samples = training_texts(docs, usable, rows, chars)
    model = docs.sparkSession.sparkContext.broadcast(Model(samples) if samples else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_ranges(batch.column("text"), 2 << 20):
                own = batch.slice(first, last - first)
                if model.value is None:
                    best, share = ["und"] * len(own), np.zeros(len(own))
                else:
                    counts = np.maximum(model.value.phrases(own.column("text")), 1)
                    weights = (counts.min(axis=0) / counts) ** 10
                    best, share = [model.value.languages[k] for k in counts.argmin(axis=0)], 1 / weights.sum(axis=0)
                yield pa.record_batch({"doc_id": own.column("doc_id"), "lettered": own.column("lettered"), "best": pa.array(best, pa.string()), "share": pa.array(share)})

    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered")
    scored = docs.select(F.col("doc_id").cast("long"), lettered, "text").mapInArrow(score, "doc_id long, lettered boolean, best string, share double")
    return scored.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("best")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("share")).otherwise(0.0).alias("score"),
    )
