"""Erasing customers, forecasting who stays away, and surges of tickets, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.surges import ticket_surges
from ticketlens.plans import forecast
from ticketlens.plans.erasure import erase_customers

NAMES = ["contacts", "tickets", "ticket_details", "status_changes", "ratings"]


@pytest.fixture
def landed(spark):
    # Made-up people and tickets.
    contacts = [(1, "Ana@example.org "), (2, "ana@example.org"), (2, "ana@example.org"), (3, "bo@example.org"), (4, None), (5, None), (6, " ")]
    tickets = [(10, 2, "v1"), (10, 3, "v2"), (11, 3, "x"), (12, 4, "x"), (12, 4, "x"), (13, None, "x"), (14, 5, "x")]
    details = [(10, ("c@example.org",)), (13, (" ANA@example.org",)), (13, None), (14, (None,)), (15, ("ana@example.org",)), (11, (" ",))]
    changes = [(100, 10), (101, 11), (102, 12), (102, 12), (103, 99)]
    ratings = [(200, 11, 1), (201, 10, 3), (202, 11, None), (203, 12, 4), (204, 11, 3), (204, 11, 3)]
    rows = [contacts, tickets, details, changes, ratings]
    schemas = [
        "id bigint, email string", "id bigint, requester_id bigint, subject string", "id bigint, requester struct<email:string>",
        "id bigint, ticket_id bigint", "id bigint, ticket_id bigint, user_id bigint",
    ]
    return {n: spark.createDataFrame(r, s) for n, r, s in zip(NAMES, rows, schemas)}


def test_erased_people_leave_every_table_and_nobody_else_does(spark, landed, tmp_path):
    requests = spark.createDataFrame([(1,), (4,), (77,)], "id bigint")
    proof = {tuple(r) for r in erase_customers(requests, landed, str(tmp_path / "a")).collect()}
    assert proof == {
        ("contacts", 1, 1), ("contacts", 2, 2), ("contacts", 4, 1),
        ("tickets", 10, 2), ("tickets", 12, 2), ("tickets", 13, 1),
        ("ticket_details", 10, 1), ("ticket_details", 13, 2), ("ticket_details", 15, 1),
        ("status_changes", 100, 1), ("status_changes", 102, 2),
        ("ratings", 200, 1), ("ratings", 201, 1), ("ratings", 203, 1),
    }
    gone = {name: {i for n, i, _ in proof if n == name} for name in NAMES}
    written = {n: spark.read.parquet(str(tmp_path / "a" / f"{n}.parquet")) for n in NAMES}
    for name, rows in landed.items():
        kept = sorted(repr(r) for r in rows.collect() if r["id"] not in gone[name])
        assert sorted(map(repr, written[name].collect())) == kept
    assert erase_customers(requests, written, str(tmp_path / "b")).count() == 0


def test_forecast_knows_only_what_had_landed(spark, tmp_path):
    end = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    start = end - dt.timedelta(days=90)

    def ticket(i, who, status, landed, created="2026-01-01T00:00:00Z", updated="2026-01-02T00:00:00Z"):
        return (i, who, status, 1 + i % 4, created, updated, landed)

    old, late = start - dt.timedelta(seconds=1), end - dt.timedelta(days=5)
    rows = [ticket(i, 1 + i % 40, 5 if i % 40 < 20 else 2, old) for i in range(200)]
    # Customers 1 to 20 come back, one of them exactly at the start.
    rows += [ticket(1000 + c, c, 2, late, "2026-04-02T00:00:00Z" if c == 1 else "2026-05-01T00:00:00Z") for c in range(1, 21)]
    rows += [ticket(0, 1, 4, late, updated="2026-05-09T00:00:00Z"), ticket(2000, 21, 2, late, "2026-07-01T00:00:00Z"), ticket(2001, None, 2, late)]
    schema = "id bigint, requester_id bigint, status int, priority int, created_at string, updated_at string, fetched_at timestamp"

    def run(landed, name):
        def label(t):
            return t.withColumn("sentiment_label", F.when(F.col("id") % 2 == 0, "negative").otherwise("neutral"))

        got = forecast.churn_forecast(spark, spark.createDataFrame(landed, schema), label, str(tmp_path / name), end).collect()
        return {(r["as_of"].replace(tzinfo=dt.timezone.utc) == end, r["requester_id"]): r for r in got}

    got = run(rows, "a")
    assert len(got) == 80
    assert {c for (now, c), r in got.items() if r["churned"] == 0} == set(range(1, 21))
    assert all((r["churned"] is None) == now and 0 <= r["churn_probability"] <= 1 for (now, _), r in got.items())
    assert (got[False, 1]["reopened_count"], got[True, 1]["reopened_count"], got[True, 1]["ticket_count"]) == (5, 4, 6)
    assert got[False, 5]["churn_probability"] < 0.5 < got[False, 35]["churn_probability"]
    metrics = dict(map(tuple, spark.read.parquet(str(tmp_path / "a" / "metrics")).collect()))
    assert metrics == {"accuracy": 1.0, "auc": 1.0}

    assert run(rows + [ticket(3000, 30, 2, end, "2026-06-01T00:00:00Z"), ticket(3, 4, 5, end, updated="2026-06-30T00:00:00Z")], "b") == got
    with pytest.raises(ValueError, match="stayed away"):
        run(rows[:200], "c")


def test_a_new_tag_surges_with_its_fifth_ticket_of_a_day(spark):
    first = dt.date(2026, 1, 1)

    def created(day, n, tags):
        return [(f"{first + dt.timedelta(days=day)}T10:00:00Z", tags)] * n

    rows = created(0, 1, None) + created(27, 9, ["early"]) + created(28, 5, ["new", " new", "four,five"]) + created(29, 4, ["four"])
    rows += [r for day in range(60) for r in created(day, 6, ["steady"])] + created(60, 7, ["steady"]) + created(61, 7, ["steady"])
    rows += created(40, 9, [""]) + created(40, 9, []) + [("soon", ["new"])] * 9
    got = {(r["tag"], (r["day"] - first).days): tuple(r)[2:] for r in ticket_surges(spark.createDataFrame(rows, "created_at string, tags array<string>")).collect()}
    # One day of seven does not make the next one usual.
    deviation = (27 / 28**2) ** 0.5
    assert set(got) == {("new", 28), ("four", 28), ("five", 28), ("steady", 60), ("steady", 61)}
    assert got["new", 28] == (5, 0.0, 0.0) and got["steady", 60] == (7, 6.0, 0.0)
    assert got["steady", 61] == pytest.approx((7, 6 + 1 / 28, deviation))
