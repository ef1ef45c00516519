"""The filter audit against removing documents one filter at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from ticketlens.llm.filter_audit import audit_usual_filters, meeting

DOCS = "doc_id long, text string, lang string, removed string, first boolean"


def plain_audit(docs, labels):
    """All orders by hand: every row of the result, by part, order and step."""
    seen, rows = {}, []
    for doc_id, text, lang in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 10 * len(re.findall("[A-Z]", text)) > len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": seen.setdefault(text, doc_id) < doc_id,
        }
        rows.append((lang or "", fails, *(x == 1 for x in labels.get(doc_id, (0, 0)))))
    out = {}
    for part in {r[0] for r in rows}:
        own, removals = [r for r in rows if r[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                removals[name] += len(gone)
                failing = [r for r in own if r[1][name]]
                alone = sum(sum(r[1].values()) == 1 for r in failing)
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for key, counts in out.items():
            if key[0] == part:
                counts.append(removals[key[1][key[2] - 1]])
    return out


def test_audit_matches_removing_one_filter_at_a_time(spark):
    draw, docs = random.Random(3), []
    for k in range(400):
        words = [draw.choice("abcdefghij") * draw.randint(1, 9) + str(draw.randrange(draw.choice([5, 5000]))) for _ in range(draw.choice([0, 3, 99, 100, 300]))]
        text = " ".join(words) + draw.choice(["", "", " $", " é" * 3])
        docs.append((k * 40_000 - 90_000, text.upper() if k % 7 == 0 else text, draw.choice(["x", "x", "x", "y", None, ""])))
    docs += [(10**9 + k, "the same " * 60, "x") for k in range(300)] + [(10**10, None, "z"), (10**10 + 1, "", "z"), (10**10 + 2, "long " * 30_000, "z")]
    labels = {doc_id: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for doc_id, _, _ in docs[::2]}
    frame = spark.createDataFrame([(*d, "x", True) for d in docs], DOCS)
    marked = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in audit_usual_filters(frame, marked).collect()}
    assert got == plain_audit(docs, labels)

    again = {tuple(r[:3]): list(r[3:]) for r in audit_usual_filters(frame.union(frame), marked.union(marked)).collect()}
    assert again == got  # repeated rows are the same documents
    assert audit_usual_filters(frame.where("false"), marked).count() == 0


def test_lists_meet_where_they_share_ids():
    draw = random.Random(4)
    for _ in range(300):
        a, b = (sorted(draw.sample(range(200), draw.randint(0, size))) for size in (20, 200))
        assert [(a[i], b[j]) for i, j in meeting(a, b)] == [(x, x) for x in a if x in b]
