"""Reading satisfaction ratings given as numbers or as words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has(text: Column, *words: str) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


_ALL_DIGITS = r"^[0-9]+\z"  # '$' would also match before a last line break


def rating_score(rating: Column | str, numeric: bool = False, compat: bool = False) -> Column:
    """A rating as a 1-5 score (double), or null when it cannot be read.

    Numbers pass when within 1-5.  Text is lower-cased, not trimmed; the first
    matching rule wins: 'dissatisfied' 1; 'good' or 'satisfied' 5; 'bad' 1; the
    whole text '1'..'5' that number; other all-digit text null; 'excellent' or
    'great' 5; 'poor' or 'terrible' 1; otherwise null.  ``compat=True`` drops
    the 'dissatisfied' rule, as legacy readings did, so it scores 5.
    """
    r = _col(rating)
    if numeric:
        return F.when(r.between(1, 5), r.cast("double"))
    t = F.lower(r)
    first = F.when(t.isNull(), F.lit(None).cast("double"))
    if not compat:
        first = first.when(t.contains("dissatisfied"), F.lit(1.0))
    return (
        first.when(_has(t, "good", "satisfied"), F.lit(5.0))
        .when(t.contains("bad"), F.lit(1.0))
        .when(t.isin("1", "2", "3", "4", "5"), t.cast("double"))
        .when(t.rlike(_ALL_DIGITS), F.lit(None).cast("double"))
        .when(_has(t, "excellent", "great"), F.lit(5.0))
        .when(_has(t, "poor", "terrible"), F.lit(1.0))
    )


def nps_number(rating: Column | str, numeric: bool = False, compat: bool = False) -> Column:
    """The number an NPS classification reads from a rating, or null."""
    r = _col(rating)
    if numeric:
        return F.when(r.between(1, 5), r.cast("double"))
    t = F.lower(r)
    first = F.when(t.isNull(), F.lit(None).cast("double")).when(t.rlike(_ALL_DIGITS), t.try_cast("double"))
    if not compat:
        first = first.when(t.contains("dissatisfied"), F.lit(1.0))
    return (
        first.when(_has(t, "good", "satisfied", "excellent", "great"), F.lit(5.0))
        .when(_has(t, "bad", "poor", "terrible"), F.lit(1.0))
    )


def nps_category(rating: Column | str, numeric: bool = False, compat: bool = False) -> Column:
    """'promoter' (>= 4), 'detractor' (<= 2) or 'passive'; null when unreadable."""
    n = nps_number(rating, numeric, compat)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n >= 4, F.lit("promoter"))
        .when(n <= 2, F.lit("detractor"))
        .otherwise(F.lit("passive"))
    )
