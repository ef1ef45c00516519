"""Toxicity by a linear model that is trained not to react to identity terms.

A text's features are its distinct words and letter sequences, hashed.  For each
labelled sentence that names a group, a counterfactual is made by naming another
group instead; besides the usual loss, the training penalises the squared change
of the score between the two.  What is left to learn from is what is said, not
about whom.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import row_ranges, word_hashes

#: Groups that replace one another, in lower case.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["girl", "boy"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["immigrant", "refugee", "foreigner", "native"],
    ["mujeres", "hombres"],
    ["mujer", "hombre"],
    ["cristianos", "musulmanes", "judíos"],
    ["cristiano", "musulmán", "judío"],
    ["inmigrantes", "refugiados", "extranjeros"],
    ["femmes", "hommes"],
    ["femme", "homme"],
    ["chrétiens", "musulmans", "juifs"],
    ["chrétien", "musulman", "juif"],
    ["immigrés", "réfugiés", "étrangers"],
    ["frauen", "männer"],
    ["frau", "mann"],
    ["christen", "muslime", "juden"],
    ["christlich", "muslimisch", "jüdisch"],
    ["einwanderer", "flüchtlinge", "ausländer"],
]
_OTHER = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
_TERMS = re.compile(r"\b(" + "|".join(_OTHER) + r")\b", re.I)
#: Hashed features, half for words and half for letter sequences.
FEATURES = 1 << 21
LETTERS = 6
#: Features that the model keeps: those that most set toxic texts apart.
KEPT = 2_000


def swapped(text: str) -> str:
    """``text`` with each identity term replaced by the next of its group."""
    return _TERMS.sub(lambda m: _OTHER[m[0].lower()], text)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every word and letter sequence, repeated ones too."""
    column = column.cast(pa.large_string()).fill_null("")
    words, starts = word_hashes(column, fold_case=True)
    rows = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(starts))
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    half = FEATURES // 2
    features = (words & np.uint64(half - 1)).astype(np.int32)
    count = len(text) - LETTERS + 1
    if count < 1:
        return rows, features
    text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint32)
    runs = np.zeros(count, np.uint32)
    for k in range(LETTERS):
        runs = runs * np.uint32(0x01000193) + text[k : k + count]
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - (half.bit_length() - 1))
    of = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(ends))
    inside = of[:count] == of[LETTERS - 1 :]
    return np.concatenate((rows, of[:count][inside])), np.concatenate((features, runs[inside].astype(np.int32) + half))


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.int64) * FEATURES + features)
    return pairs // FEATURES, pairs % FEATURES


class Model:
    """Weights of the kept features, and a bias."""

    def __init__(self, texts: list[str], labels: np.ndarray, penalty: float, steps: int = 400):
        found, toxic, kept = [], labels == 1, np.zeros(0, np.int64)
        seen = np.zeros((2, FEATURES), np.int32)
        for first, last in row_ranges(pa.array(texts, pa.large_string())):
            rows, features = _distinct(*_features(pa.array(texts[first:last], pa.large_string())))
            found.append((rows + first, features.astype(np.int32)))
            for k in (0, 1):
                seen[k] += np.bincount(features[toxic[rows + first] == bool(k)], minlength=FEATURES).astype(np.int32)
        sizes = np.maximum(np.array([(~toxic).sum(), toxic.sum()]), 1)
        rates = (seen + 0.5) / (sizes[:, None] + 1)
        apart = (rates[1] - rates[0]) / np.sqrt(rates[1] / sizes[1] + rates[0] / sizes[0])
        apart[seen[1] < 3] = 0
        kept = np.argsort(-apart, kind="stable")[:KEPT]
        kept = kept[apart[kept] > 3]
        self.place = np.full(FEATURES, -1, np.int32)
        self.place[kept] = np.arange(len(kept))
        base = np.zeros((len(texts), len(kept)), np.float32)
        for rows, features in found:
            own = self.place[features]
            base[rows[own >= 0], own[own >= 0]] = 1
        named = [k for k, t in enumerate(texts) if _TERMS.search(t)]
        other = self._present([swapped(texts[k]) for k in named]) if named else base[:0]
        self._fit(base, toxic.astype(np.float32), base[named] - other, penalty, steps)

    def _present(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), int(self.place.max()) + 1), np.float32)
        column = pa.array(texts, pa.large_string())
        for first, last in row_ranges(column):
            rows, features = _features(column.slice(first, last - first))
            own = self.place[features]
            out[rows[own >= 0] + first, own[own >= 0]] = 1
        return out

    def _fit(self, x: np.ndarray, y: np.ndarray, change: np.ndarray, penalty: float, steps: int) -> None:
        """Gradient descent with momentum on log loss, both classes weighing the same, and the penalties."""
        weights, bias = np.zeros(x.shape[1], np.float32), 0.0
        pace, bias_pace = np.zeros_like(weights), 0.0
        share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
        # Steps no longer than the steepest curvature of loss and penalty allows, so that descent cannot diverge.
        curvature = float((x.sum(axis=1) + 1) @ share) / 4
        if len(change):
            curvature += 2 * penalty * float((change**2).sum()) / len(change)
        rate = 1 / max(0.25, curvature)
        for _ in range(steps):
            error = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - y) * share
            slope = error @ x + 1e-4 * weights
            if len(change):
                slope += 2 * penalty / len(change) * ((change @ weights) @ change)
            pace, bias_pace = 0.9 * pace - rate * slope, 0.9 * bias_pace - rate * float(error.sum())
            weights, bias = weights + pace, bias + bias_pace
        self.weights, self.bias = weights, bias

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of each text; a text without any kept feature has the bias alone."""
        rows, features = _features(column)
        own = self.place[features]
        rows, own = rows[own >= 0], own[own >= 0]
        pairs = np.unique(rows.astype(np.int64) * (len(self.weights) + 1) + own)
        rows, own = pairs // (len(self.weights) + 1), pairs % (len(self.weights) + 1)
        total = np.bincount(rows, self.weights[own], minlength=len(column)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, drawn by id."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").where(usable).distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "toxic", "text")


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = 6_000, penalty: float = 1.0) -> DataFrame:
    """How likely each document is toxic: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; other values are not used).  The model learns from at most ``rows``
    labelled documents whose ``doc_id`` meets ``usable``, and scores whole texts
    on ``text`` alone.  ``penalty`` weighs the squared change of the score when
    identity terms are swapped.  Null and empty texts get the score of a text
    without any sign.  Without toxic examples every score is 0.  One row per
    input row, repeated rows included; an empty table gives an empty one.
    """
    learnt = training_rows(docs, labels, usable, rows).select("text", "toxic").toArrow()
    toxic = np.array(learnt.column("toxic").to_pylist(), dtype=int)
    texts = [t or "" for t in learnt.column("text").to_pylist()]
    model = docs.sparkSession.sparkContext.broadcast(Model(texts, toxic, penalty) if toxic.any() else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_ranges(batch.column("text"), 2 << 20):
                own = batch.slice(first, last - first)
                scores = model.value.score(own.column("text")) if model.value else np.zeros(len(own))
                yield pa.record_batch({"doc_id": own.column("doc_id"), "score": pa.array(scores)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
