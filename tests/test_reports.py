"""Reports on small tables worked out by hand."""

from __future__ import annotations

from ticketlens.operators import reports


def test_backlog_by_age_and_priority(spark):
    rows = [
        (2, 1, "2026-06-23T01:00:00Z"),  # 7 days and 23 hours
        (3, 1, "2026-06-23T00:00:00Z"),  # 8 days
        (2, None, "2026-05-31T00:00:00Z"),  # 31 days
        (2, None, "2026-04-02T00:00:00Z"),  # 90 days
        (3, 4, "2026-04-01T00:00:00Z"),  # 91 days
        (3, 4, ""),
        (3, 4, None),
        (2, 4, "2026-07-01T00:00:01Z"),  # after the run date
        (4, 4, "2026-06-30T00:00:00Z"),  # resolved
        (None, 4, "2026-06-30T00:00:00Z"),
    ]
    got = reports.backlog_aging(spark.createDataFrame(rows, "status int, priority int, created_at string"))
    assert {tuple(r) for r in got.collect()} == {
        ("0-7", 1, 1), ("8-30", 1, 1), ("31-90", None, 2), ("91+", 4, 1), ("unknown", 4, 2)
    }


def test_due_dates_by_group(spark):
    early, due, after, future = "2026-05-01T00:00:00Z", "2026-05-02T00:00:00Z", "2026-05-03T00:00:00Z", "2026-08-01T00:00:00Z"
    tickets = [
        # id, group, status, updated_at, fr_due_by, due_by
        (1, 7, 4, due, due, due),  # both in time to the second
        (2, 7, 5, after, due, due),  # both late
        (3, 7, 4, None, due, due),  # resolved at an unknown time; never answered
        (4, 7, None, early, future, due),  # unresolved and overdue; answer not due yet
        (5, None, 2, early, due, future),  # no details: the answer is not judged
        (6, None, 2, early, due, "soon"),  # details without conversations
    ]
    replies = {1: [(due, False, False)], 2: [(early, True, False), (early, False, True), (after, False, False)], 3: [], 4: [], 6: None}
    kind = "id bigint, conversations array<struct<created_at:string,incoming:boolean,private:boolean>>"
    current = spark.createDataFrame(tickets, "id bigint, group_id bigint, status int, updated_at string, fr_due_by string, due_by string")
    got = reports.due_date_breaches(current, spark.createDataFrame(list(replies.items()), kind))
    assert {tuple(r) for r in got.collect()} == {(7, 4, 4, 2, 3, 2), (None, 2, 0, 0, 1, 0)}


def test_profiles_cover_all_tickets_and_contacts(spark):
    from landed import sf_dir

    from ticketlens.jobs.common import load_current_tickets
    from ticketlens.jobs.reports import customer_profiles_job
    from ticketlens.sources import readers

    for folder in ("sf0.01", "odd"):
        total = customer_profiles_job(spark, sf_dir(folder)).agg({"ticket_count": "sum", "contact_count": "sum", "person_id": "count"}).first()
        assert total["sum(ticket_count)"] == load_current_tickets(spark, sf_dir(folder)).where("requester_id is not null").count()
        assert total["sum(contact_count)"] == readers.scan_contacts(spark, sf_dir(folder)).select("id").distinct().count()
        assert customer_profiles_job(spark, sf_dir(folder)).select("person_id").distinct().count() == total["count(person_id)"]
