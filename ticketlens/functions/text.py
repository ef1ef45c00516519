r"""Personal-data masking and text normalisation as column expressions.

All regular expressions run in the JVM (``regexp_replace``).  Only Unicode
compatibility decomposition has no Spark SQL function, so that single step is
an Arrow-batched pandas UDF that touches non-ASCII strings only.

Regex dialect notes: ``\d`` and ``\s`` are ASCII in Java as written here, and a
word boundary is spelt out over Unicode word characters (letters, digits,
underscore) so it means the same on every JVM version.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WORD = r"[\p{L}\p{N}_]"
_B = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"

# The same boundary before and after an ASCII digit.  Looking for the digit first rules out most places at once.
_BEFORE, _AFTER = rf"(?=\d)(?<!{_WORD})", rf"(?!{_WORD})"

# Masks applied in this order: (name, pattern, replacement token).
PII_RULES = [
    ("email", rf"{_B}[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{{2,}}{_B}", "[EMAIL]"),
    ("card", rf"{_BEFORE}\d{{4}}[\s-]?\d{{4}}[\s-]?\d{{4}}[\s-]?\d{{4}}{_AFTER}", "[CARD]"),
    ("cnpj", rf"{_BEFORE}\d{{2}}\.?\d{{3}}\.?\d{{3}}/?\d{{4}}-?\d{{2}}{_AFTER}", "[CNPJ]"),
    ("cpf", rf"{_BEFORE}\d{{3}}\.?\d{{3}}\.?\d{{3}}-?\d{{2}}{_AFTER}", "[CPF]"),
    ("phone", r"(\+55\s?)?(\(?\d{2}\)?\s?)?\d{4,5}[-.\s]?\d{4}", "[PHONE]"),
]

# Legacy masks, in their historical order: e-mail, then an unanchored phone
# pattern, CPF and CNPJ without word boundaries, and cards last.  Their digits
# and white space are Unicode-wide; they are written out below.
_UD = r"\p{Nd}"
_US = r"[\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
COMPAT_PII_RULES = [
    ("email", rf"{_B}[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{{2,}}{_B}", "[EMAIL]"),
    ("phone", rf"(\+55{_US}?)?(\(?{_UD}{{2}}\)?{_US}?)?({_UD}{{4,5}}(?:[-.]|{_US})?{_UD}{{4}})", "[PHONE]"),
    ("cpf", rf"{_UD}{{3}}\.?{_UD}{{3}}\.?{_UD}{{3}}-?{_UD}{{2}}", "[CPF]"),
    ("cnpj", rf"{_UD}{{2}}\.?{_UD}{{3}}\.?{_UD}{{3}}/?{_UD}{{4}}-?{_UD}{{2}}", "[CNPJ]"),
    ("card", rf"{_B}{_UD}{{4}}(?:{_US}|-)?{_UD}{{4}}(?:{_US}|-)?{_UD}{{4}}(?:{_US}|-)?{_UD}{{4}}{_B}", "[CARD]"),
]

# White space as Python's str.isspace() defines it.
WHITESPACE_CLASS = r"\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

# A URL: scheme plus the longest run of letters, digits, '$'..'_' and @ . & + ! * \ ( ) ,
URL_PATTERN = r"https?://[A-Za-z0-9$-_@.&+!*\\(),]+"

# Characters kept by clean_text besides word characters and white space.
KEPT_PUNCTUATION = r".,!?;:()\[\]{}\-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mask_chain(text: Column, rules) -> Column:
    out = text
    for _, pattern, token in rules:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(token))
    return out


# What a masked phone can lay bare, since it ends the word it was part of: 'ana@x.com12345678' holds
# an address only once its digits are gone.  These masks have boundaries of their own and the phone mask
# has none, so nothing new appears after them; cards always fall to the phone mask before.
_LAID_BARE = [r for r in PII_RULES if r[0] in ("email", "cnpj", "cpf")]


def redact_pii(text: Column | str, compat: bool = False) -> Column:
    """Mask e-mails, cards, CNPJ, CPF and phones until none is left; null gives ''.

    ``compat=True`` applies the legacy masks and order instead, under
    which bare tax ids read as phones and cards as two phones.

    Every mask but the e-mail one needs a run of three ASCII digits and the
    e-mail mask needs an '@'; the tokens add neither, so rows without them skip
    the regular expressions (most free text has no personal data).
    """
    raw = F.coalesce(_col(text), F.lit(""))
    rules = COMPAT_PII_RULES if compat else PII_RULES
    if compat:
        return _mask_chain(raw, rules)
    email_rules = [r for r in rules if r[0] == "email"]

    def masked(kept) -> Column:
        return _mask_chain(_mask_chain(raw, kept), [r for r in _LAID_BARE if r in kept])

    has_digits = raw.rlike("[0-9]{3}")
    has_at = raw.contains("@")
    return (
        F.when(has_digits & has_at, masked(rules))
        .when(has_digits, masked([r for r in rules if r not in email_rules]))
        .when(has_at, _mask_chain(raw, email_rules))
        .otherwise(raw)
    )


def _accent_folder(keep_marks: bool = False):
    """Builds the NFKD-and-drop-marks function as a closure.

    A closure is shipped to Python workers by value, so executors need only the
    standard library, not this package.
    """

    def strip_marks(value):
        if value is None or value.isascii():
            return value
        decomposed = unicodedata.normalize("NFKD", value)
        if keep_marks:
            return decomposed
        return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")

    return strip_marks


_strip_marks = _accent_folder()


def _fold_accents_udf(keep_marks: bool = False):
    strip_marks = _accent_folder(keep_marks)

    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(strip_marks, na_action="ignore")

    return pandas_udf(fold, T.StringType())


fold_accents = _fold_accents_udf()
fold_accents.__doc__ = "Unicode NFKD, then delete nonspacing marks ('não' -> 'nao', 'ﬁ' -> 'fi')."
# Declared as not repeatable, though it is: a filter on cleaned text is then not pushed below the cleaning, which would run it twice.
_fold_once = _fold_accents_udf().asNondeterministic()
decompose = _fold_accents_udf(keep_marks=True)
decompose.__doc__ = "Unicode NFKD only; the marks stay as separate characters."


def fold_accents_python(value: str) -> str:
    """Driver-side twin of :func:`fold_accents` for small fixed word lists."""
    return _strip_marks(value)


def _class_of(code_points: list[int]) -> str:
    ranges: list[list[int]] = []
    for cp in code_points:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    body = "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return f"[{body}]"


# Characters below this code point (Latin-1 and Latin Extended-A/B) fold in the JVM.
JVM_FOLD_LIMIT = 0x250


@functools.lru_cache(maxsize=1)
def decomposition_tables(limit: int = JVM_FOLD_LIMIT) -> tuple[str, str, str]:
    """Tables derived from the Unicode database by one rule: NFKD, then drop nonspacing marks.

    Returns (from, to, python_class) for characters below ``limit``: the ones
    that fold to one other character (for ``translate``), and a regex class
    matching any character that folds to several characters or lies at or
    above ``limit`` (left to Python).  No nonspacing mark lies below ``limit``.
    """
    source, target, python_side = [], [], []
    for cp in range(0x80, limit):
        ch = chr(cp)
        folded = "".join(x for x in unicodedata.normalize("NFKD", ch) if unicodedata.category(x) != "Mn")
        if folded == ch:
            continue
        if len(folded) == 1:
            source.append(ch)
            target.append(folded)
        else:
            python_side.append(cp)
    wide = f"\\x{{{limit:X}}}-\\x{{10FFFF}}"
    return "".join(source), "".join(target), _class_of(python_side)[:-1] + wide + "]"


def fold_accents_column(text: Column, landed: Column | None = None) -> Column:
    """NFKD and mark deletion, in the JVM for rows written in Latin letters.

    Rows whose characters all lie below U+0250 and fold to one character each
    are translated by a JVM expression.  Only rows holding another character
    (combining marks, other scripts, symbols such as emoji or fullwidth forms,
    ligatures) are sent to the Python function; every other row passes it a
    null, so its text does not cross to Python.

    ``landed`` is what ``text`` was made from, if only ASCII characters differ.  The
    choice is then made by it, and ``text`` is not worked out an extra time for it.
    """
    source, target, python_class = decomposition_tables()
    needs_python = F.coalesce((text if landed is None else landed).rlike(python_class), F.lit(False))
    jvm = F.translate(text, source, target)
    return F.when(needs_python, _fold_once(F.when(needs_python, text))).otherwise(jvm)


def clean_text(text: Column | str, compat: bool = False) -> Column:
    """Text normalised for analysis; case kept, HTML tags not removed.

    Steps: redact personal data; NFKD and drop nonspacing marks; URLs to
    ``[URL]``; any character that is not a word character, white space or kept
    punctuation to a space; collapse white space; trim.  ``compat=True`` uses
    the legacy masks and keeps the marks until the symbol step turns
    them into spaces ('não' -> 'na o').
    """
    redacted = redact_pii(text, compat)
    out = decompose(redacted) if compat else fold_accents_column(redacted, _col(text))
    out = F.regexp_replace(out, F.lit(URL_PATTERN), F.lit("[URL]"))
    out = F.regexp_replace(out, F.lit(rf"[^\p{{L}}\p{{N}}_{WHITESPACE_CLASS}{KEPT_PUNCTUATION}]"), F.lit(" "))
    out = F.regexp_replace(out, F.lit(rf"[{WHITESPACE_CLASS}]+"), F.lit(" "))
    return F.regexp_replace(out, F.lit(r"^ | $"), F.lit(""))
