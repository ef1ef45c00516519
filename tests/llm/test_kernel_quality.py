"""Quality scores on held-out texts, the statistics against plain counts, and tables without labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ticketlens.llm.kernel_quality import STATISTICS, score_quality, text_statistics

DOCS = "doc_id long, text string, value double, good string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


def test_statistics_match_plain_counts():
    texts = ["Some Words, some words!\nsome some 12 $é", None, "", " \n ", "one", "x " * 5000]
    got = text_statistics(pa.array(["skipped", *texts]).slice(1))
    for text, row in zip(texts, got):
        text = text or ""
        words, size = text.split(), len(text.encode())
        triples = list(zip(words, words[1:], words[2:]))
        some = max(len(words), 1)
        want = {
            "log_words": math.log1p(len(words)),
            "log_word_bytes": math.log1p(size / some),
            "capitals": sum(c.isupper() for c in text) / max(size, 1),
            "digits": sum(c.isdigit() for c in text) / max(size, 1),
            "beyond_ascii": sum(len(c.encode()) for c in text if ord(c) > 127) / max(size, 1),
            "symbols": text.count("$") / some,
            "exclamations": text.count("!") / some,
            "punctuation": text.count(",") / some,
            "line_breaks": text.count("\n") / some,
            "different_words": math.log(max(len(set(words)), 1) / some),
            "different_triples": math.log(max(len(set(triples)), 1) / max(len(words) - 2, 1)),
            "stuttered": sum(a == b for a, b in zip(words, words[1:])) / some,
        }
        assert np.allclose(row, [want[name] for name in STATISTICS])


def test_held_out_texts_are_told_apart(spark):
    draw, rows, labels = random.Random(2), [], []
    for k in range(400):
        good = k % 3 > 0
        text = prose(draw, draw.randint(20, 200))
        junk = draw.choice([text.upper(), text.replace(" ", " | "), " ".join([text.split()[0]] * 80)])
        rows.append((k, text if good else junk, 1.0, "x"))
        labels += [(k, int(good))] * (1 + k % 2)
    rows += [(900, None, None, None), (901, "", None, None), (5, rows[5][1], 0.0, ""), (902, prose(draw, 60_000), None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    marked = spark.createDataFrame([*labels, (902, 7), (901, None)], "doc_id long, quality int")
    got = score_quality(docs, marked, F.col("doc_id") < 300).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    right = [(scores[k] >= 0.5) == (k % 3 > 0) for k in range(300, 400)]
    assert sum(right) >= 97


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(k, "some text", 1.0, "x") for k in range(20)], DOCS)
    labels = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels, F.lit(True)).collect()} == {1.0}
    assert {r.score for r in score_quality(docs, labels, F.lit(False)).collect()} == {0.5}
    assert score_quality(docs.where("false"), labels, F.lit(True)).count() == 0
