"""Streaming upserts, runs from JSON files, customer scores, masked exports and resolution times."""

from __future__ import annotations

import os
import random
import re

import pytest
import text_model
from pyspark.sql import functions as F

from ticketlens.operators.current import current_tickets
from ticketlens.operators.enrich import enrich_tickets
from ticketlens.operators.etl import process_tickets
from ticketlens.operators.export import redacted_texts
from ticketlens.operators.resolution import resolution_times
from ticketlens.plans.customers import score_customers
from ticketlens.plans.etl import etl_from_files, etl_run, read_curated_tickets
from ticketlens.sources import readers, schemas
from ticketlens.sources.writers import write_json_snapshot
from ticketlens.streaming import sync


def versions_of_tickets() -> list[tuple]:
    """Landed versions: id, status, updated_at and minute of landing; no two of a ticket tie."""
    draw, rows = random.Random(1), []
    for k in range(120):
        ticket = draw.randrange(25)
        day = draw.choice([None, "", *(f"2026-01-{d:02d}T00:00:00Z" for d in range(1, 9))])
        rows.append((ticket, draw.randint(2, 7), day, k))
    return rows + rows[:10]


def as_tickets(spark, rows):
    made = spark.createDataFrame(rows, "id long, status int, updated_at string, minute int")
    made = made.withColumn("fetched_at", F.timestamp_seconds(F.lit(1_770_000_000) + 60 * F.col("minute")))
    given = {f.name: F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType) for f in schemas.TICKETS}
    return made.select(*(c.alias(n) for n, c in given.items()))


@pytest.mark.parametrize("seed,files_a_batch", [(1, 1), (2, 3)])
def test_newest_version_wins_in_any_order_and_after_stops(spark, tmp_path, monkeypatch, seed, files_a_batch):
    rows = versions_of_tickets()
    random.Random(seed).shuffle(rows)
    landing, table, progress = (str(tmp_path / p) for p in ("landing", "table", "progress"))
    for k in range(0, len(rows), 26):
        as_tickets(spark, rows[k : k + 26]).coalesce(1).write.parquet(os.path.join(landing, f"page-{k}"))

    made, stops = sync.create_empty, iter([True, False, False, True])

    def stopping(*args):
        """Fails now and then just before a list of parts is complete."""
        if next(stops, False):
            raise RuntimeError("stopped")
        made(*args)

    monkeypatch.setattr(sync, "create_empty", stopping)
    for _ in range(3):
        try:
            sync.sync_available(spark, f"{landing}/*", table, progress, files_a_batch, parts=4, files=2)
            break
        except Exception as stopped:  # the stream passes the failure on as its own
            assert "stopped" in str(stopped)
    monkeypatch.undo()
    want = process_tickets(current_tickets(as_tickets(spark, rows)))
    assert sorted(map(str, sync.read_synced(spark, table).collect())) == sorted(map(str, want.collect()))
    sync.take_in(as_tickets(spark, rows[:50]), table, parts=4)
    assert sorted(map(str, sync.read_synced(spark, table).collect())) == sorted(map(str, want.collect()))


def test_a_batch_rewrites_only_its_parts(spark, tmp_path):
    sync.take_in(as_tickets(spark, [(k, 2, None, 1) for k in range(40)]), str(tmp_path), parts=8)
    before = sync._places(spark, str(tmp_path))
    sync.take_in(as_tickets(spark, [(7, 4, None, 2)]), str(tmp_path), parts=8)
    after = sync._places(spark, str(tmp_path))
    assert len(before) > 4 and sum(before[p] != after[p] for p in before) == 1
    assert {r.id: r.status for r in sync.read_synced(spark, str(tmp_path)).collect()} == {k: 4 if k == 7 else 2 for k in range(40)}


def test_tables_from_json_files(spark, tiny_dir, tmp_path):
    tickets = current_tickets(readers.scan_tickets(spark, tiny_dir))
    enriched = enrich_tickets(tickets, readers.scan_ticket_details(spark, tiny_dir)).repartition(5)
    ratings = readers.scan_ratings(spark, tiny_dir)
    landed = write_json_snapshot(enriched, str(tmp_path / "tickets"))
    got = etl_from_files(spark, str(tmp_path / "a"), landed, write_json_snapshot(ratings, str(tmp_path / "ratings")))
    etl_run(str(tmp_path / "b"), enriched, ratings)
    assert sorted(map(str, got.collect())) == sorted(map(str, read_curated_tickets(spark, str(tmp_path / "b")).collect()))

    enriched.coalesce(1).select(*reversed(enriched.columns)).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "short"))
    alone = etl_from_files(spark, str(tmp_path / "c"), str(tmp_path / "short"))
    added = ["satisfaction_rating", "rating_label", "feedback"]
    assert sorted(map(str, alone.drop(*added).collect())) == sorted(map(str, got.drop(*added).collect()))
    assert alone.where("coalesce(satisfaction_rating, rating_label, feedback) is not null").isEmpty()


@pytest.mark.parametrize("broken", ['{"id": 3, "subject": "cut of', '{"id": "no number"}', "[1, 2]"])
def test_a_broken_record_fails_the_run(spark, tmp_path, broken):
    (tmp_path / "page.json").write_text('{"id": 1, "subject": "fine", "unknown": {"a": 1}}\n' + broken + "\n")  # made up: damaged on purpose
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|Malformed"):
        etl_from_files(spark, str(tmp_path / "out"), str(tmp_path / "page.json"))


def test_every_customer_is_scored(spark, tmp_path, caplog):
    draw, rows = random.Random(3), []
    for k in range(900):
        customer = draw.randrange(150)
        gone = customer % 3 == 0
        mood = draw.choice(["negative", "neutral", "positive"])
        rows.append((k, customer, 5 if gone else 4, None if customer == 7 else draw.randint(1, 4), "2026-01-01T00:00:00Z",
                     "2026-01-02T00:00:00Z" if gone else "2026-06-20T00:00:00Z", mood, draw.random()))
    rows.append((999, None, 4, 1, None, None, "neutral", 0.5))
    scored = spark.createDataFrame(rows, "id long, requester_id long, status int, priority int, created_at string, updated_at string, sentiment_label string, sentiment_score double")
    with caplog.at_level("INFO", logger="ticketlens"):
        got = {r.requester_id: r for r in score_customers(spark, scored, str(tmp_path)).collect()}
    assert set(got) == {r[1] for r in rows if r[1] is not None} and 7 in got
    assert sum(r.ticket_count for r in got.values()) == 900 and "at risk" in caplog.text
    for customer, r in got.items():
        own = [x for x in rows if x[1] == customer]
        assert round(r.negative_rate * r.ticket_count) == sum(x[6] == "negative" for x in own)
        assert abs(r.avg_sentiment - sum(x[7] for x in own) / len(own)) < 1e-9
        assert r.churn_prediction == (r.churn_probability > 0.5) == (customer % 3 == 0) and 0 <= r.satisfaction_score <= 10
    again = score_customers(spark, scored, str(tmp_path / "next"), str(tmp_path / "models"))  # with the saved models
    assert {r.requester_id: r.churn_probability for r in again.collect()} == {k: r.churn_probability for k, r in got.items()}


def test_exported_texts_are_masked_and_complete(spark, tiny_dir):
    tickets, details, ratings = readers.scan_tickets(spark, tiny_dir), readers.scan_ticket_details(spark, tiny_dir), readers.scan_ratings(spark, tiny_dir)
    got = redacted_texts(tickets, details, ratings).collect()
    assert len({(r.source, r.ticket_id, r.item) for r in got}) == len(got) and {r.source for r in got} == {"subject", "description", "message", "feedback"}
    assert not any(re.search(pattern, r.text) for r in got for pattern, _ in text_model.RULES)
    originals = {("subject", r.id, 0): r.subject for r in current_tickets(tickets).collect()}
    for r in ratings.collect():
        originals["feedback", r.ticket_id, r.id] = r.feedback
    masked = {(r.source, r.ticket_id, r.item): r.text for r in got if r.source in ("subject", "feedback")}
    assert masked == {k: text_model.redact(v) for k, v in originals.items() if v is not None}


def test_resolution_by_hand(spark):
    day = "2026-01-{:02d}T00:00:00Z".format
    rows = [
        # opened, waited for a day, solved, reopened, solved and closed
        (1, 1, 2, day(1)), (2, 1, 6, day(2)), (3, 1, 2, day(3)), (4, 1, 4, day(5)), (5, 1, 2, day(6)), (6, 1, 4, day(7)), (7, 1, 5, day(9)), (7, 1, 5, day(9)),
        # reopened and still open; the change without a time does not count
        (10, 2, 4, day(1)), (11, 2, 7, day(2)), (12, 2, 4, "soon"),
        # solved from the start, and two changes in the same second
        (20, 3, 5, day(1)), (31, 4, 4, day(1)), (30, 4, 2, day(1)),
    ]
    got = resolution_times(spark.createDataFrame(rows, "id long, ticket_id long, status int, changed_at string"))
    assert {r.ticket_id: (r.opened_at.day, r.solved_at and r.solved_at.day, r.reopen_count, r.working_hours, r.waiting_hours) for r in got.collect()} == {
        1: (1, 7, 1, 96.0, 24.0),
        2: (1, None, 1, None, None),
        3: (1, 1, 0, 0.0, 0.0),
        4: (1, 1, 0, 0.0, 0.0),
    }
