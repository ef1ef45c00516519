"""Text masking, cleaning and rating parsing: hand cases and a row-by-row check."""

from __future__ import annotations

import pytest
import text_model
from pyspark.sql import functions as F

from ticketlens.functions import ratings_text
from ticketlens.functions.text import clean_text, redact_pii
from ticketlens.jobs.common import load_current_tickets
from ticketlens.sources import readers

# Made-up personal data for the test: none of these addresses or numbers is real.
REDACT_CASES = [
    (None, ""),
    ("ana@example.com", "[EMAIL]"),
    ("(11) 91234-5678", "[PHONE]"),
    ("123.456.789-09", "[CPF]"),
    ("12.345.678/0001-95", "[CNPJ]"),
    ("12345678909", "[CPF]"),
    ("4111 1111 1111 1111", "[CARD]"),
    ("4111111111111111", "[CARD]"),
    ("call +55 11 98765-4321 now", "call [PHONE] now"),
]

CLEAN_CASES = [
    (None, ""),
    ("não funciona", "nao funciona"),
    ("<p>ok</p>", "p ok p"),
    ("see https://example.com/a?b=1 now", "see [URL] now"),
    ("ﬁm  do\tmês!! 🙂", "fim do mes!!"),
    ("mail me: ana@example.com.", "mail me: [EMAIL]."),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_redact_cases(spark):
    got = _apply(spark, redact_pii, [c[0] for c in REDACT_CASES])
    assert got == [c[1] for c in REDACT_CASES]


def test_redact_is_idempotent(spark):
    once = _apply(spark, redact_pii, [c[0] for c in REDACT_CASES])
    assert _apply(spark, redact_pii, once) == once


def test_clean_cases(spark):
    got = _apply(spark, clean_text, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


def test_rating_text_cases(spark):
    values = ["Dissatisfied", "9", "great but bad", "GOOD", "0", "3", "meh", None, "", " 5"]
    scores = _apply(spark, ratings_text.rating_score, values)
    cats = _apply(spark, ratings_text.nps_category, values)
    assert scores == [text_model.rating_score(v) for v in values]
    assert cats == [text_model.nps_category(v) for v in values]
    assert scores[0] == 1.0 and scores[1] is None and scores[2] == 1.0
    assert cats[1] == "promoter" and cats[2] == "promoter" and cats[4] == "detractor"


def test_numeric_ratings_pass_within_range(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 3, 5, 6, None]], "r int")
    got = [r[0] for r in df.select(ratings_text.rating_score(F.col("r"), numeric=True)).collect()]
    assert got == [None, 1.0, 3.0, 5.0, None, None]


def test_text_rules_match_python_on_every_row(spark, small_dir):
    tickets = load_current_tickets(spark, small_dir).select("id", "description", clean_text("description").alias("c"))
    for row in tickets.collect():
        assert row["c"] == text_model.clean(row["description"]), row["id"]
    answers = readers.scan_ratings(spark, small_dir).select(
        "id",
        "feedback",
        redact_pii("feedback").alias("r"),
        ratings_text.rating_score("feedback").alias("s"),
        ratings_text.nps_category("feedback").alias("n"),
    )
    for row in answers.collect():
        assert row["r"] == text_model.redact(row["feedback"]), row["id"]
        assert row["s"] == text_model.rating_score(row["feedback"]), row["id"]
        assert row["n"] == text_model.nps_category(row["feedback"]), row["id"]


@pytest.mark.parametrize("folder", ["odd"])
def test_text_rules_on_odd_rows(spark, folder):
    from landed import sf_dir

    d = sf_dir(folder)
    rows = readers.scan_ratings(spark, d).select("feedback", redact_pii("feedback").alias("r"), clean_text("feedback").alias("c")).collect()
    for row in rows:
        assert row["r"] == text_model.redact(row["feedback"])
        assert row["c"] == text_model.clean(row["feedback"])


# Made-up personal data for the test; the expected values are the legacy readings.
COMPAT_CASES = [
    (redact_pii, "12345678909", "[PHONE]"),
    (redact_pii, "4111 1111 1111 1111", "[PHONE] [PHONE]"),
    (redact_pii, "4111111111111111", "[PHONE]11111"),
    (redact_pii, "ana@example.com", "[EMAIL]"),
    (clean_text, "não funciona", "na o funciona"),
    (clean_text, "<p>ok</p>", "p ok p"),
    (clean_text, "see https://example.com/a?b=1 now", "see [URL] now"),
]


@pytest.mark.parametrize("fn,value,expected", COMPAT_CASES)
def test_compat_mode_reproduces_legacy_readings(spark, fn, value, expected):
    assert _apply(spark, lambda c: fn(c, compat=True), [value]) == [expected]


def test_compat_rating_reads_dissatisfied_as_satisfied(spark):
    assert _apply(spark, lambda c: ratings_text.rating_score(c, compat=True), ["Dissatisfied"]) == [5.0]
    assert _apply(spark, lambda c: ratings_text.nps_category(c, compat=True), ["dissatisfied"]) == ["promoter"]


def test_cleaning_matches_python_on_random_unicode(spark):
    import random

    rng = random.Random(11)
    pools = [
        (0x20, 0x7E), (0xA0, 0x24F), (0x300, 0x36F), (0x370, 0x3FF), (0x400, 0x4FF), (0x1E00, 0x1EFF),
        (0x2000, 0x215F), (0x2460, 0x24FF), (0x3300, 0x33FF), (0xAC00, 0xAC40), (0xFB00, 0xFB06),
        (0xFF01, 0xFF5E), (0x1D400, 0x1D4FF), (0x1F600, 0x1F64F),
    ]
    texts = []
    for _ in range(3000):
        n = rng.randint(0, 40)
        chars = []
        for _ in range(n):
            lo, hi = rng.choice(pools)
            chars.append(chr(rng.randint(lo, hi)))
        texts.append("".join(chars))
    texts += ["não", "ﬁm", "１２３", "㎏", "½", "한국어", "𝐀𝐁𝐂", "é", "İstanbul"]
    got = _apply(spark, clean_text, texts)
    for t, g in zip(texts, got):
        assert g == text_model.clean(t), repr(t)


def test_iso_date_parsing_cases(spark):
    import datetime as dt

    from ticketlens.functions.timestamps import parse_iso

    cases = [
        ("2025-03-04T12:33:10Z", dt.datetime(2025, 3, 4, 12, 33, 10)),
        ("2025-03-04T12:33:10+00:00", dt.datetime(2025, 3, 4, 12, 33, 10)),
        ("2025-03-04T12:33:10-03:00", dt.datetime(2025, 3, 4, 15, 33, 10)),
        ("2025-03-04T12:33:10.250Z", dt.datetime(2025, 3, 4, 12, 33, 10, 250000)),
        ("2025-03-04T12:33:10", dt.datetime(2025, 3, 4, 12, 33, 10)),
        ("2024-02-29T00:00:00Z", dt.datetime(2024, 2, 29)),
        ("2025-02-31T10:00:00Z", None),
        ("2025-13-01T10:00:00Z", None),
        ("31/02/2025 10:00", None),
        ("2025-03-04", None),
        ("n/a", None),
        ("null", None),
        ("", None),
        ("   ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_iso("v")).collect()]
    assert got == [c[1] for c in cases]


def test_status_code_tables(spark):
    from ticketlens.functions import codes

    df = spark.createDataFrame([(2,), (7,), (8,), (None,)], "s int")
    names = [r[0] for r in df.select(codes.status_name("s")).collect()]
    assert names == ["Open", "Waiting on Third Party", "Unknown (8)", None]
    back = spark.createDataFrame([("Open",), ("OPEN",), (" Open ",), ("Unknown (8)",)], "n string")
    assert [r[0] for r in back.select(codes.status_code("n")).collect()] == [2, None, None, None]


def test_masking_matches_python_on_random_id_like_text(spark):
    import random

    rng = random.Random(5)
    # Made-up fragments for the test; none is a real address or number.
    pieces = ["123", "4567", "89012", ".", "-", "/", " ", "(11)", "+55", "ana", "@", "x.com", "é", "_", "\t", "9"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    got = _apply(spark, redact_pii, texts)
    for t, g in zip(texts, got):
        assert g == text_model.redact(t), repr(t)


def test_masking_leaves_nothing_to_mask(spark):
    import random
    import re

    rng = random.Random(9)
    # Made-up fragments for the test, chosen so that one mask can lay bare another match.
    pieces = ["12345678901", "12.345.678/0001-95", "123.456.789-01", "1234-5678", "ana@x.com", "a@x.co|", "é", "_", "a", "-", "/", " ", "1", "@x.com"]
    texts = ["ana@x.com12345678", *("".join(rng.choice(pieces) for _ in range(rng.randint(2, 7))) for _ in range(3000))]
    once = _apply(spark, redact_pii, texts)
    assert once[0] == "[EMAIL][PHONE]" and once == [text_model.redact(t) for t in texts]
    assert not any(re.search(pattern, t) for t in once for pattern, _ in text_model.RULES)
    assert _apply(spark, redact_pii, once) == once


def test_digits_before_a_line_break_are_no_number(spark):
    from ticketlens.functions.ratings_text import nps_category

    assert _apply(spark, nps_category, ["5", "5\n", "0", "good\n"]) == ["promoter", None, "detractor", "promoter"]
