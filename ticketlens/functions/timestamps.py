"""Date parsing and durations as column expressions (no Python in the plan)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T', time, optional fraction, then 'Z', an offset or nothing.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def parse_iso(col: Column | str) -> Column:
    """ISO text to a UTC timestamp; text without a zone is read as UTC.

    Empty, blank, malformed or impossible dates (month 13, 31 February) give
    null.  The zone is always made explicit before the cast, so the result does
    not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    zoned = F.when(c.rlike(r"(Z|[+-]\d{2}:\d{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed days (24-hour periods) from ``start`` to ``end``, floored."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant given as ISO text or a datetime."""
    if isinstance(value, str):
        text = value.replace(" ", "T")
        if not (text.endswith("Z") or "+" in text[10:] or "-" in text[10:]):
            text += "Z"
        value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def iso_sql(column: str) -> str:
    """DuckDB text of :func:`parse_iso` for ``column``, used by SQL checks."""
    return (
        f"CASE WHEN regexp_matches({column}, '{ISO_PATTERN}') THEN timezone('UTC', try_cast("
        f"CASE WHEN regexp_matches({column}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {column} "
        f"ELSE {column} || 'Z' END AS TIMESTAMPTZ)) END"
    )


def as_timestamp(df, name: str) -> Column:
    """Column ``name`` of ``df`` as a timestamp: parsed when it is ISO text, as is when already typed."""
    from pyspark.sql.types import StringType

    if isinstance(df.schema[name].dataType, StringType):
        return parse_iso(df[name])
    return df[name].cast("timestamp")
