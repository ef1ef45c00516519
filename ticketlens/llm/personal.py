"""Finds personal data: fixed rules, and boosted trees over looser candidates.

The rules' spans always stand.  Generators of high recall then propose more
spans, which may overlap: runs of digits in any grouping, addresses spelt out
("name at host dot org") and IP numbers with other signs between their parts.  Boosted trees judge each by its format and the words
around it, and a threshold chosen for precision on held-out candidates decides.

There are no labels to learn from, so the rules make them: what they find,
rewritten without its telling sign (the plus of a phone number, the symbols of an
address, the usual grouping of a card), is a positive; candidates in other places of
the text are negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which the look-behind says to keep long runs cheap.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

RUN = re.compile(r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){7,18}(?![0-9])")
SPELT = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[\[(]?(?:at|arroba)[\])]? ?[A-Za-z0-9-]{1,63} ?[\[(]?(?:dot|punto|point|punkt)[\])]? ?[A-Za-z]{2,10}\b", re.I)
LOOSE_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?: ?[\[(]?(?:\.|dot)[\])]? ?|[,:_-])[0-9]{1,3}){3}(?![0-9.])", re.I)
#: The numbers that describe a candidate end here; runs of digits are no longer.
MOST = 20
#: How the groups of a card number or the parts of an IP number may be set apart instead, in turn.
OTHER_SIGNS = {"card": [".", "/", "  ", ". "], "ip": ["[.]", " . ", " dot ", "(.)"]}
#: Words that announce a number or an address, in four languages.
CUES = re.compile(r"(?:tel|phone|call|mobile|fax|card|visa|mastercard|\bip|host|server|e-?mail|contact|tarjeta|llam|téléphone|appel|carte|telefon|anruf|karte)[^0-9\n]{0,12}$", re.I)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed rules find, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data."""
    found = [("email", *m.span()) for m in SPELT.finditer(text)] if re.search("at|arroba", text, re.I) else []
    if DIGIT.search(text):
        for m in RUN.finditer(text):
            found.append(("card" if len(re.sub("[^0-9]", "", m[0])) >= 16 else "phone", *m.span()))
        for m in LOOSE_IP.finditer(text):
            if all(int(p) <= 255 for p in re.findall("[0-9]+", m[0])):
                found.append(("ip", *m.span()))
    return found


def described(text: str, kind: str, start: int, end: int) -> list[int]:
    """Format and context of a candidate as small numbers, so that alike ones can be counted."""
    own, before, after = text[start:end], text[max(0, start - 32) : start], text[end : end + 2]
    groups = re.findall("[0-9]+", own)
    digits = "".join(groups)
    numbers = [
        KINDS.index(kind),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        own.count("("),
        own.count("-") + own.count("."),
        own.count("/"),
        own.count("[") + len(re.findall(r"\b(?:dot|punto|punkt)\b", own, re.I)),
        int(len(digits) > 11 and luhn(digits)),
        int(before[-1:].isalnum() or before[-1:] in ("_", '"', "=", ".")),
        int(after[:1].isalnum() or after[:1] in ("_", '"')),
        int(bool(CUES.search(before))),
    ]
    return [min(n, MOST) for n in numbers]


class Trees:
    """Gradient-boosted trees of two levels for a yes-or-no answer, from small whole numbers; each row counts ``n`` times."""

    def __init__(self, x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 40, rate: float = 0.3):
        self.trees, total = [], np.zeros(len(y))
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = n * (y - chance), n * (chance * (1 - chance) + 1e-6)
            tree = self._grown(x, slope, bend, 2)
            self.trees.append(tree)
            total += rate * self._answers(tree, x)
        self.rate = rate

    def _grown(self, x, slope, bend, depth):
        all_slope, all_bend = slope.sum(), bend.sum()
        value = all_slope / (all_bend + 1)
        best = (1e-6, None, None)
        if depth and len(x) > 1:
            for k in range(x.shape[1]):
                a, b = (np.cumsum(np.bincount(x[:, k], of))[:-1] for of in (slope, bend))  # up to each cut
                gains = a * a / (b + 1) + (all_slope - a) ** 2 / (all_bend - b + 1) - all_slope * value
                if len(gains) and gains.max() > best[0]:
                    best = (gains.max(), k, int(gains.argmax()))
        if best[1] is None:
            return value
        low = x[:, best[1]] <= best[2]
        return best[1], best[2], self._grown(x[low], slope[low], bend[low], depth - 1), self._grown(x[~low], slope[~low], bend[~low], depth - 1)

    def _answers(self, tree, x):
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        k, cut, low, high = tree
        return np.where(x[:, k] <= cut, self._answers(low, x), self._answers(high, x))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate * sum(self._answers(t, x) for t in self.trees)))


def examples(text: str) -> Iterator[tuple[list[int], int]]:
    """Features and answer of the candidates in a text, and of the rules' finds in a looser form."""
    known = rule_spans(text)
    for kind, start, end in candidates(text):
        if not any(a < end and start < b for _, a, b in known):
            yield described(text, kind, start, end), 0
    for at, (kind, start, end) in enumerate(known):
        looser = loosened(kind, text[start:end], start + at)
        changed = text[max(0, start - 40) : start] + looser + text[end : end + 2]
        yield from ((described(changed, k, a, b), 1) for k, a, b in candidates(changed) if k == kind and a >= min(start, 40) - 1)


def loosened(kind: str, own: str, turn: int) -> str:
    """A find of the rules in a form that they miss."""
    if kind == "phone":
        return own[1:]
    if kind == "email":
        return own.replace("@", " AT " if turn % 2 else " at ").replace(".", " DOT " if turn % 2 else " dot ")
    sign = OTHER_SIGNS[kind][turn % 4]
    if kind == "ip":
        return own.replace(".", sign)
    digits = re.sub("[^0-9]", "", own)
    return sign.join(digits[k : k + 4] for k in range(0, len(digits), 4))


def counted_examples(docs: DataFrame) -> DataFrame:
    """(features, answer, held, n): how often each example occurs in all texts, apart for the third of the documents held out."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*e, held.as_py()) for text, held in zip(*batch.columns) for e in examples(text.as_py())]
            columns = zip(*found) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.list_(pa.int32()), pa.int32(), pa.bool_()))], ["features", "answer", "held"])

    held = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(3)) == 0
    found = docs.where("text is not null").select("text", F.coalesce(held, F.lit(False)).alias("held"))
    found = found.mapInArrow(draw, "features array<int>, answer int, held boolean")
    return found.groupBy("features", "answer", "held").agg(F.count(F.lit(1)).alias("n"))


def learnt(counted: pa.Table, precision: float) -> tuple[Trees, dict[str, float]] | None:
    """The trees and, for each kind, the threshold that reaches ``precision`` on the examples held out."""
    y, n, held = (counted.column(c).to_numpy() for c in ("answer", "n", "held"))
    if len(np.unique(y[~held])) < 2:
        return None
    x, thresholds = np.array(counted.column("features").to_pylist()), {}
    order = np.lexsort((y, *x.T))  # sums come out alike however the rows arrived
    x, y, n, held = x[order], y[order], n[order], held[order]
    trees = Trees(x[~held], y[~held], n[~held])
    x, y, n = x[held], y[held], n[held]
    scores = trees.scores(x)
    for k, kind in enumerate(KINDS):
        order = np.flatnonzero(x[:, 0] == k)
        order = order[np.argsort(-scores[order], kind="stable")]
        reached = np.cumsum((y * n)[order]) / np.cumsum(n[order])
        last = np.diff(scores[order], append=-1.0) != 0  # a threshold takes all ties
        good = np.flatnonzero((reached >= precision) & last)
        if len(good):
            thresholds[kind] = max(0.5, float(scores[order][good[-1]]))
    return trees, thresholds


def find_personal(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Personal data in each document's whole text.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``base`` (what the
    rules find) and ``added`` (what the trees add), both lists of ``kind``,
    ``start`` and ``end`` in code points, by kind, then start.  Added spans never
    overlap the rules' or each other.  The trees learn from the
    examples in all texts, which are counted where they lie, so that only the differing
    ones are brought together.  When these do not have both answers, nothing is added, nor
    is a kind for which no threshold is precise enough.  Null
    and empty texts have empty lists.  One row per input row, repeated rows
    included; an empty table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(learnt(counted_examples(docs).toArrow(), precision))

    def added(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        found = candidates(text) if model.value else []
        if not found:
            return []
        trees, thresholds = model.value
        taken, out = sorted((a, b) for _, a, b in base), []
        starts = np.array([a for a, _ in taken])
        scores = trees.scores(np.array([described(text, *c) for c in found]))
        free_from = 0
        for (kind, start, end), score in sorted(zip(found, scores), key=lambda c: c[0][1:]):
            near = taken[max(0, int(np.searchsorted(starts, start)) - len(KINDS)) : int(np.searchsorted(starts, end))]
            if score >= thresholds.get(kind, np.inf) and start >= free_from and not any(a < end and start < b for a, b in near):
                out.append((kind, start, end))
                free_from = end
        return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base.append(rule_spans(text))
                more.append(added(text, base[-1]))
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in x], spans) for x in (base, more)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, base {kind}, added {kind}")
