"""Quality scores from the shape of a text: kernel ridge regression, then calibration.

Each whole text is reduced to a dozen statistics.  Random Fourier features of them
approximate a Gaussian kernel, so that a linear fit can tell odd combinations apart.
Its normal equations are sums over documents: tasks add up their own, and only the
totals are solved.  Isotonic regression on documents kept out of the fit turns its
values into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written
from ticketlens.llm.words import BASE, mix, row_ranges, word_hashes

#: What a text is judged by, in the order of ``text_statistics``.
STATISTICS = [
    "log_words",
    "log_word_bytes",
    "capitals",
    "digits",
    "beyond_ascii",
    "symbols",
    "exclamations",
    "punctuation",
    "line_breaks",
    "different_words",
    "different_triples",
    "stuttered",
]
#: Steps of the fitted value that calibration tells apart.
STEPS = 1_000


def _bytes_in(*characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(c) for c in "".join(characters)]] = True
    return found


_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_in("0123456789")
_SYMBOLS = _bytes_in("#$%&*+/<=>@[\\]^_`{|}~")
_EXCLAMATIONS = _bytes_in("!?")
_PUNCTUATION = _bytes_in("\"'(),-.:;")
_BREAKS = _bytes_in("\n")
_BEYOND = np.arange(256) > 127


def _different(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """How many different values each row has."""
    _, first = np.unique(values ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(rows[first], minlength=count)


def text_statistics(column: pa.Array) -> np.ndarray:
    """The statistics of each text, a row each; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    count = len(column)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + count + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]

    def held(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind[text], dtype=np.int64)))[ends])

    hashes, starts = word_hashes(column)
    words, size = np.diff(starts), np.diff(ends)
    rows = np.repeat(np.arange(count), words)
    triples = (hashes[:-2] * np.uint64(BASE) + hashes[1:-1]) * np.uint64(BASE) + hashes[2:]
    whole = rows[:-2] == rows[2:]
    same = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    some, some_bytes = np.maximum(words, 1), np.maximum(size, 1)
    return np.column_stack(
        [
            np.log1p(words),
            np.log1p(size / some),
            held(_CAPITALS) / some_bytes,
            held(_DIGITS) / some_bytes,
            held(_BEYOND) / some_bytes,
            held(_SYMBOLS) / some,
            held(_EXCLAMATIONS) / some,
            held(_PUNCTUATION) / some,
            held(_BREAKS) / some,
            np.log(np.maximum(_different(hashes, rows, count), 1) / some),
            np.log(np.maximum(_different(triples[whole], rows[:-2][whole], count), 1) / np.maximum(words - 2, 1)),
            np.bincount(same, minlength=count) / some,
        ]
    )


def statistics_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of each row, every text read once and whole."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_ranges(batch.column("text")):
                own = batch.slice(first, last - first)
                found = text_statistics(own.column("text"))
                offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(STATISTICS))
                lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
                yield pa.record_batch([own.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class KernelRidge:
    """Ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, means: np.ndarray, deviations: np.ndarray, features: int, width: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.means, self.deviations = means, np.where(deviations > 0, deviations, 1.0)
        self.directions = draw.normal(size=(len(means), features)) / width
        self.shifts = draw.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """The features and a constant; statistics far out count as five deviations away."""
        placed = np.clip((statistics - self.means) / self.deviations, -5, 5)
        waves = np.cos(placed @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(waves))])

    def fit(self, examples: DataFrame, penalty: float) -> None:
        """Solves the normal equations, summed over all ``examples`` (``statistics``, ``good``) by Spark."""
        features, size = self.features, len(self.weights)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                if len(batch):
                    x = features(_matrix(batch.column("statistics")))
                    total[:-1] += x.T @ x
                    total[-1] += batch.column("good").to_numpy() @ x
            yield pa.record_batch({"at": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

        summed = examples.select("statistics", F.col("good").cast("double")).mapInArrow(sums, "at long, value double")
        found = summed.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros((size + 1) * size)
        total[found.column("at").to_numpy()] = found.column("value").to_numpy()
        total = total.reshape(size + 1, size)
        ridge = np.eye(size) * penalty
        ridge[-1, -1] = 1e-9  # the constant is free
        self.weights = np.linalg.solve(total[:-1] + ridge, total[-1])

    def value(self, statistics: np.ndarray) -> np.ndarray:
        """The fitted value, kept within 0 and 1 and rounded to the steps of calibration."""
        return np.round(np.clip(self.features(statistics) @ self.weights, 0, 1) * STEPS) / STEPS


def _valued(rows: DataFrame, model: KernelRidge, others: str = "") -> DataFrame:
    """``rows`` with ``value`` in place of ``statistics``; ``others`` declares the other columns."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = pa.array(shared.value.value(_matrix(batch.column("statistics"))))
                yield batch.drop_columns(["statistics"]).append_column("value", values)

    return rows.mapInArrow(value, f"{others}, value double")


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, features: int = 256, width: float = 3.0, penalty: float = 0.1
) -> DataFrame:
    """How likely each document is good: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1;
    other values are not used).  The model learns from every labelled document whose
    ``doc_id`` meets ``usable``: four fifths fit it and one fifth calibrates it.  Scores
    depend on the text alone.  ``width`` is that of the kernel, in standard deviations.

    One row per input row, repeated rows included.  Null and empty texts are scored as
    texts without words.  Without labels to learn from, or with labels of one kind only,
    every score is the share of good labels, 0.5 if there are none.  An empty table gives an
    empty one.
    """
    measured = written(statistics_of(docs), "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where(usable).distinct()
    examples = measured.join(known, "doc_id").select("doc_id", "statistics", F.col("quality").cast("double").alias("good"))
    examples = written(examples.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "quality-examples")

    places = range(len(STATISTICS))
    each = [F.get("statistics", F.lit(k)) for k in places]
    total = examples.agg(F.avg("good"), F.countDistinct("good", "calibrates"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    share, kinds, figures = total[0], total[1], np.array(total[2:], dtype=float)
    if kinds < 4:  # good and bad ones, in the fit and in calibration
        return measured.select("doc_id", F.lit(0.5 if share is None else share).alias("score"))
    model = KernelRidge(figures[: len(places)], figures[len(places) :], features, width)
    model.fit(examples.where(~F.col("calibrates")), penalty)

    held = _valued(examples.where("calibrates").select("good", "statistics"), model, "good double")
    steps = held.groupBy("value").agg(F.avg("good").alias("good"), F.count("good").cast("double").alias("rows"))
    curve = IsotonicRegression(featuresCol="value", labelCol="good", weightCol="rows").fit(steps)
    bounds, shares = curve.boundaries.toArray(), curve.predictions.toArray()

    at = np.interp(np.arange(STEPS + 1) / STEPS, bounds, shares)
    calibrated = F.get(F.array(*map(F.lit, at.tolist())), F.round(F.col("value") * STEPS).cast("int"))
    return _valued(measured, model, "doc_id long").select("doc_id", calibrated.alias("score"))
