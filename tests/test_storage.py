"""Round trips and laws of the writers, the collection runs and the stream intake."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ticketlens.jobs.common import load_current_tickets
from ticketlens.operators import enrich, etl
from ticketlens.plans import collection
from ticketlens.sources import readers, schemas
from ticketlens.sources.writers import (
    append_metrics,
    append_new_rows,
    id_ranges,
    read_curated,
    read_json_snapshot,
    versions,
    write_json_snapshot,
    write_table,
)
from ticketlens.streaming.ingest import ingest_available


def _scratch():
    return tempfile.mkdtemp(prefix="ticketlens-store-")


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_json_snapshot_round_trip_keeps_values_and_versions(spark, small_dir):
    tickets = readers.scan_tickets(spark, small_dir)
    base = os.path.join(_scratch(), "snap")
    first = write_json_snapshot(tickets, base)
    before = _multiset(read_json_snapshot(spark, first, schemas.TICKETS))
    second = write_json_snapshot(tickets.limit(5), base)
    assert versions(spark, base) == [1, 2] and first != second
    back = read_json_snapshot(spark, first, schemas.TICKETS)
    assert _multiset(back) == before
    assert _multiset(back) == _multiset(tickets)


def test_table_write_replace_and_append(spark, small_dir):
    processed = etl.process_tickets(load_current_tickets(spark, small_dir))
    path = os.path.join(_scratch(), "tickets")
    write_table(processed.limit(10), path)
    write_table(processed, path, mode="replace")
    assert read_curated(spark, path).count() == processed.count()
    write_table(processed, path, mode="append")
    assert read_curated(spark, path).count() == 2 * processed.count()
    assert _multiset(read_curated(spark, path).dropDuplicates(["id"]), ["id", "cleaned_text"]) == _multiset(
        processed, ["id", "cleaned_text"]
    )


def test_insert_only_append_is_idempotent(spark, small_dir):
    tickets = readers.scan_tickets(spark, small_dir)
    cut = F.lit(dt.datetime(2026, 1, 1))
    path = os.path.join(_scratch(), "saved")
    append_new_rows(tickets.filter(F.col("fetched_at") < cut), path)
    saved = _multiset(read_curated(spark, path))
    append_new_rows(tickets.filter(F.col("fetched_at") >= cut), path)
    once = _multiset(read_curated(spark, path))
    assert set(saved) <= set(once)
    assert append_new_rows(tickets.filter(F.col("fetched_at") >= cut), path) == 0
    assert _multiset(read_curated(spark, path)) == once
    assert read_curated(spark, path).count() == tickets.select("id").distinct().count()


def test_a_batch_looks_up_saved_ids_only_near_its_own(spark):
    import glob

    import pyarrow.parquet as pq

    def batch(ids):
        return spark.createDataFrame([(i, dt.datetime(2026, 1, 1)) for i in ids], "id bigint, fetched_at timestamp")

    path = os.path.join(_scratch(), "saved")
    for start in range(0, 5000, 1000):
        assert append_new_rows(batch(range(start, start + 1000)), path, block=100) == 1000
    spans = []
    for name in glob.glob(os.path.join(path, "*.parquet")):
        found = pq.ParquetFile(name).metadata
        spans += [found.row_group(g).column(0).statistics for g in range(found.num_row_groups)]
    late = batch([*range(990, 1010), 4990, 7000, 7000])
    ranges = id_ranges(late, block=100)
    assert ranges == [(990, 999), (1000, 1009), (4990, 4990), (7000, 7000)]
    assert id_ranges(late, block=100, limit=2) == [(990, 1009), (4990, 7000)]
    assert id_ranges(late, block=100, limit=1) == [(990, 7000)]
    met = [s for s in spans if any(s.min <= high and low <= s.max for low, high in ranges)]
    assert 0 < len(met) <= 3 < len(spans)
    assert append_new_rows(late, path, block=100) == 1
    assert append_new_rows(batch([]), path) == 0
    assert read_curated(spark, path).count() == read_curated(spark, path).distinct().count() == 5001


def test_metrics_history_ids_follow_and_keep_rows(spark, small_dir):
    from ticketlens.jobs.common import load_merged_tickets
    from ticketlens.operators.kpis import KPI_ORDER, kpi_snapshot

    path = os.path.join(_scratch(), "history")
    old = readers.scan_kpi_history(spark, small_dir)
    write_table(old, path)
    rows = kpi_snapshot(load_merged_tickets(spark, small_dir))
    history = append_metrics(path, rows)
    top = old.agg(F.max("id")).first()[0]
    new = history.filter(F.col("id") > top).orderBy("id").collect()
    names = [r["metric_name"] for r in new]
    assert names == [k for k in KPI_ORDER if k in names]
    assert [r["id"] for r in new] == list(range(top + 1, top + 1 + len(new)))
    assert history.count() == old.count() + rows.count()


def test_resume_collection_rerun_changes_nothing(spark, small_dir):
    current = load_current_tickets(spark, small_dir)
    details = readers.scan_ticket_details(spark, small_dir)
    base = os.path.join(_scratch(), "enriched")
    collection.save_partial(current, details, base)
    partial = read_json_snapshot(spark, os.path.join(base, "version=000001"), collection.ENRICHED_SCHEMA)
    done = partial.filter(enrich.enriched_flag(partial))
    first = collection.resume_collection(current, details, base)
    assert first.count() == current.count()
    kept = first.join(done.select("id"), "id", "left_semi")
    assert _multiset(kept.drop("enriched")) == _multiset(done)
    second = collection.resume_collection(current, details, base)
    assert _multiset(second) == _multiset(first)
    assert versions(spark, base) == [1, 2, 3]


def test_reenrich_keeps_prior_version(spark, small_dir):
    current = load_current_tickets(spark, small_dir)
    base = os.path.join(_scratch(), "saved")
    first = write_json_snapshot(current, base)
    before = _multiset(read_json_snapshot(spark, first, schemas.TICKETS))
    fresh = collection.reenrich_saved(base, readers.scan_ticket_details(spark, small_dir))
    expected = enrich.enrich_tickets(current, readers.scan_ticket_details(spark, small_dir)).select(
        *enrich.ENRICHED_TICKET_COLUMNS
    )
    assert _multiset(fresh) == _multiset(expected)
    assert _multiset(read_json_snapshot(spark, first, schemas.TICKETS)) == before


def test_stream_intake_equals_batch_after_restart(spark):
    # Made-up ticket versions for the test, landed out of id order, with copies and ties.
    rows = [
        (1, "a", "2025-01-01T00:00:00Z", dt.datetime(2025, 1, 1, 1)),
        (1, "b", "2025-01-02T00:00:00Z", dt.datetime(2025, 1, 2, 1)),
        (2, "c", "2025-01-01T00:00:00Z", dt.datetime(2025, 1, 1, 2)),
        (2, "c", "2025-01-01T00:00:00Z", dt.datetime(2025, 1, 1, 2)),
        (3, None, None, dt.datetime(2025, 1, 3, 0)),
        (3, "d", "2025-01-04T00:00:00Z", dt.datetime(2025, 1, 4, 0)),
        (4, "e", "", dt.datetime(2025, 1, 4, 5)),
    ]
    names = [f.name for f in schemas.TICKETS.fields]
    full = [
        {**{n: None for n in names}, "id": i, "subject": s, "updated_at": u, "created_at": u, "fetched_at": f}
        for i, s, u, f in rows
    ]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in full], schemas.TICKETS)
    run = _scratch()
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "table", "ckpt"))
    days = sorted({r["fetched_at"].date() for r in full})
    for i, day in enumerate(days):
        part = df.filter(F.to_date("fetched_at") == F.lit(day))
        part.coalesce(1).write.parquet(os.path.join(landing, f"page-{i:03d}"))
        if i == 1:
            ingest_available(spark, os.path.join(landing, "*"), table, ckpt, max_files_per_trigger=1)
    ingest_available(spark, os.path.join(landing, "*"), table, ckpt, max_files_per_trigger=1)
    got = {r["id"]: r["subject"] for r in spark.read.parquet(table).collect()}
    assert got == {1: "a", 2: "c", 3: None, 4: "e"}


def test_offline_run_stages(spark, tiny_dir):
    from ticketlens.operators import models
    from ticketlens.operators.features import CHURN_FEATURES, SATISFACTION_FEATURES
    from ticketlens.plans.offline import offline_run

    out = _scratch()
    old = readers.scan_kpi_history(spark, tiny_dir)
    rows = offline_run(
        spark,
        out,
        readers.scan_tickets(spark, tiny_dir),
        readers.scan_ratings(spark, tiny_dir),
        readers.scan_contacts(spark, tiny_dir),
        readers.scan_agents(spark, tiny_dir),
        old,
    )
    assert 0 < rows.count() <= 7
    scored = read_curated(spark, os.path.join(out, "scored_tickets"))
    assert scored.filter(~F.col("sentiment_label").isin("positive", "negative", "neutral")).count() == 0
    assert scored.filter((F.col("sentiment_score") < 0) | (F.col("sentiment_score") > 1)).count() == 0
    assert scored.count() == read_curated(spark, os.path.join(out, "tickets")).count()
    history = read_curated(spark, os.path.join(out, "kpi_history"))
    assert history.count() == old.count() + rows.count()
    assert models.feature_names(models.load(os.path.join(out, "models", "churn"))) == CHURN_FEATURES
    assert models.feature_names(models.load(os.path.join(out, "models", "satisfaction"))) == SATISFACTION_FEATURES
    for name in ("status_distribution", "sentiment_distribution", "rating_distribution"):
        assert read_curated(spark, os.path.join(out, "reports", name)).count() > 0


def test_ratings_collection_counts(spark, small_dir):
    ratings = readers.scan_ratings(spark, small_dir)
    dist, counts = collection.ratings_collection(ratings, os.path.join(_scratch(), "ratings"))
    assert counts["ratings"] == ratings.select("id").distinct().count()
    assert counts["rated_tickets"] == ratings.select("ticket_id").distinct().count()
    assert sum(r["pct"] for r in dist.collect()) <= 100.0 + 1e-9


def test_json_pages_read_with_declared_schema(spark):
    import json

    from ticketlens.sources.readers import read_json_pages

    # Made-up landed list pages for the test: arrays of records, one field missing, one extra.
    pages = [
        [
            {"id": 1, "subject": "Pedido atrasado", "status": 2, "tags": [], "custom_fields": {},
             "created_at": "2025-01-01T10:00:00Z", "fetched_at": "2025-01-01T11:00:00.123456Z", "extra": 5},
            {"id": 2, "subject": None, "status": 4, "tags": ["app", " App "], "custom_fields": {"cf_canal": None}},
        ],
        [{"id": 3, "subject": "Não recebi", "priority": 3, "requester_id": 48000000001}],
    ]
    folder = os.path.join(_scratch(), "pages")
    os.makedirs(folder)
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(page, fh, ensure_ascii=False, indent=2)
    df = read_json_pages(spark, folder, "tickets")
    assert df.schema == schemas.TICKETS
    rows = {r["id"]: r for r in df.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["tags"] == [] and rows[1]["custom_fields"] == {}
    assert rows[1]["fetched_at"] == dt.datetime(2025, 1, 1, 11, 0, 0, 123456)
    assert rows[2]["subject"] is None and rows[2]["tags"] == ["app", " App "]
    assert rows[2]["custom_fields"] == {"cf_canal": None}
    assert rows[3]["subject"] == "Não recebi" and rows[3]["status"] is None


def test_first_response_ignores_customer_messages_and_private_notes(spark):
    from ticketlens.operators.selection import first_response

    # Made-up tickets and conversations for the test.
    tickets = spark.createDataFrame(
        [(1, "2025-01-01T00:00:00Z"), (2, "2025-01-01T00:00:00Z"), (3, "2025-01-01T00:00:00Z")],
        "id bigint, created_at string",
    )
    conv = "array<struct<id:bigint,user_id:bigint,incoming:boolean,private:boolean,body_text:string,created_at:string>>"
    details = spark.createDataFrame(
        [
            (1, [(1, 9, True, False, "help", "2025-01-01T00:10:00Z"),
                 (2, 7, False, True, "note", "2025-01-01T01:00:00Z"),
                 (3, 7, False, False, "reply", "2025-01-01T03:30:00Z"),
                 (4, 7, False, False, "again", "2025-01-01T02:00:00+00:00")]),
            (2, [(5, 9, True, False, "help", "2025-01-01T00:10:00Z")]),
            (3, None),
        ],
        f"id bigint, conversations {conv}",
    )
    got = {r["id"]: r["first_response_hours"] for r in first_response(tickets, details).collect()}
    assert got == {1: 2.0, 2: None, 3: None}


def test_incremental_enrichment_keeps_finished_tickets(spark):
    from ticketlens.operators.enrich import enrich_incremental

    # Made-up tickets and detail calls for the test.
    tickets = spark.createDataFrame(
        [(1, "old one", "2025-01-01T00:00:00Z"), (2, "old two", "2025-01-01T00:00:00Z"), (3, "three", None)],
        "id bigint, description string, created_at string",
    )
    conv = "array<struct<id:bigint,user_id:bigint,incoming:boolean,private:boolean,body_text:string,created_at:string>>"
    req = "struct<email:string,name:string,mobile:string,phone:string>"
    early, late = dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 1)
    details = spark.createDataFrame(
        [
            (1, "first", None, None, [(1, 5, True, False, "hi", None)], early),
            (1, "newer", None, ("x@example.com", None, None, None), [], late),
            (2, "pending", None, None, [], early),
            (2, "later", None, ("y@example.com", "Y", None, None), None, late),
        ],
        f"id bigint, description string, description_text string, requester {req}, conversations {conv}, fetched_at timestamp",
    )
    got = {r["id"]: r for r in enrich_incremental(tickets, details, cutoff=dt.datetime(2026, 1, 1)).collect()}
    assert got[1]["description"] == "first" and got[1]["requester_email"] is None and got[1]["enriched"]
    assert got[2]["description"] == "later" and got[2]["requester_email"] == "y@example.com" and got[2]["enriched"]
    assert got[3]["description"] == "three" and got[3]["conversations"] is None and not got[3]["enriched"]
