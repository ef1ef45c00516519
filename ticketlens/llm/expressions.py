"""Column expressions on words, evaluated by Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: space and the controls 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = "\\x20\\x09-\\x0D"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACE_CLASS}]+")).otherwise(F.array().cast("array<string>"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingles(words: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` words, in text order; none for fewer words."""

    def runs(words: Column) -> Column:
        def run(at: Column) -> Column:
            return F.xxhash64(*(F.get(words, at + k) for k in range(size)))

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        return F.when(F.size(words) >= size, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>"))

    return bound(words, runs)
