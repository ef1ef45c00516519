"""Code tables of the ticketing system as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket status codes and their names.
STATUS_NAMES = {
    2: "Open",
    3: "Pending",
    4: "Resolved",
    5: "Closed",
    6: "Waiting on Customer",
    7: "Waiting on Third Party",
}

# Survey answer codes and their labels (7-point scale 103..-103, 3-point scale 1..3).
RATING_LABELS = {
    103: "Extremely Happy",
    102: "Very Happy",
    101: "Happy",
    100: "Neutral",
    -101: "Unhappy",
    -102: "Very Unhappy",
    -103: "Extremely Unhappy",
    1: "Happy",
    2: "Neutral",
    3: "Unhappy",
}

# Survey answer codes and the 1-5 satisfaction score used by CSAT.
RATING_SCALE = {
    103: 5,
    102: 5,
    101: 4,
    1: 4,
    100: 3,
    2: 3,
    -101: 2,
    3: 2,
    -102: 1,
    -103: 1,
}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _with_unknown(code: Column, mapping: dict) -> Column:
    known = F.try_element_at(_literal_map(mapping), code)
    unknown = F.concat(F.lit("Unknown ("), code.cast("string"), F.lit(")"))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(known, unknown))


def status_name(code: Column | str) -> Column:
    """Status code to its name; other codes give ``Unknown (<code>)``; null stays null."""
    c = F.col(code) if isinstance(code, str) else code
    return _with_unknown(c, STATUS_NAMES)


def status_code(name: Column | str) -> Column:
    """Status name to its code, case-sensitive; any other text gives null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.try_element_at(_literal_map({v: k for k, v in STATUS_NAMES.items()}), c)


def rating_value(ratings: Column | str, question: str = "default_question") -> Column:
    """The answer code of the main survey question, null when absent."""
    c = F.col(ratings) if isinstance(ratings, str) else ratings
    return F.try_element_at(c, F.lit(question))


def rating_label(code: Column | str) -> Column:
    """Survey code to its label; other codes give ``Unknown (<code>)``."""
    c = F.col(code) if isinstance(code, str) else code
    return _with_unknown(c, RATING_LABELS)


def rating_scale(code: Column | str) -> Column:
    """Survey code to the 1-5 score; codes without a score give null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_literal_map(RATING_SCALE), c)


def _case_sql(column: str, mapping: dict, unknown: bool) -> str:
    arms = " ".join(
        f"WHEN {column} = {k} THEN {repr(v) if isinstance(v, str) else v}" for k, v in mapping.items()
    )
    other = f"'Unknown (' || CAST({column} AS VARCHAR) || ')'" if unknown else "NULL"
    return f"(CASE WHEN {column} IS NULL THEN NULL {arms} ELSE {other} END)"


def status_name_sql(column: str) -> str:
    """DuckDB text of :func:`status_name`."""
    return _case_sql(column, STATUS_NAMES, True)


def rating_label_sql(column: str) -> str:
    """DuckDB text of :func:`rating_label`."""
    return _case_sql(column, RATING_LABELS, True)


def rating_scale_sql(column: str) -> str:
    """DuckDB text of :func:`rating_scale`."""
    return _case_sql(column, RATING_SCALE, False)
