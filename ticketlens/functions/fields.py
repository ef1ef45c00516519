"""Flattening nested ticket fields into text, and e-mails in one spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.text import WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_tags(tags: Column | str, is_text: bool = False) -> Column:
    """A tag list joined by ', ' in list order; null elements skipped, null list stays null.

    Text input passes through unchanged.
    """
    t = _col(tags)
    return t if is_text else F.array_join(t, ", ")


def custom_fields_json(fields: Column | str, is_text: bool = False) -> Column:
    """A custom-field object as JSON text; null values are JSON null; text passes through."""
    f = _col(fields)
    return f if is_text else F.to_json(f)


def plain_email(email: Column | str) -> Column:
    """An e-mail in lower case without outer white space, by which people are told apart; null when blank."""
    trimmed = F.lower(F.regexp_replace(_col(email), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""))
    return F.when(trimmed != "", trimmed)
