"""KPIs against their SQL definitions and a hand-worked case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ticketlens.operators import kpis


def _hand_tickets(spark):
    base = dt.datetime(2024, 1, 1)

    def iso(h):
        return None if h is None else (base + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ")

    rows = [
        (1, 10, 4, 1, 10, ["app", "billing"]),
        (2, 10, 5, 2, 30, ["app"]),
        (3, 20, 4, 3, 24, []),
        (4, 20, 4, 4, 50, None),
        (5, 30, 4, 1, None, ["billing"]),
        (6, 30, 5, 1, 2, ["app"]),
        (7, 30, 5, 4, 4, None),
        (8, None, 9, 2, 1, None),
    ]
    data = [(i, r, s, p, iso(0), iso(h), t) for i, r, s, p, h, t in rows]
    return spark.createDataFrame(
        data, "id bigint, requester_id bigint, status int, priority int, created_at string, updated_at string, tags array<string>"
    )


def _hand_ratings(spark):
    rows = [
        (1, 1, -103, "2024-01-02T00:00:00Z"),
        (2, 1, 103, "2024-01-03T00:00:00Z"),
        (3, 2, 1, "2024-01-02T00:00:00Z"),
        (4, 3, 100, "2024-01-02T00:00:00Z"),
        (5, 4, 3, "2024-01-02T00:00:00Z"),
        (6, 5, 102, "2024-01-02T00:00:00Z"),
        (7, 5, 999, "2024-01-03T00:00:00Z"),
        (8, 6, 102, "2024-01-02T00:00:00Z"),
        (9, 6, -102, None),
    ]
    data = [(i, t, {"default_question": c}, None, ts) for i, t, c, ts in rows]
    return spark.createDataFrame(data, "id bigint, ticket_id bigint, ratings map<string,int>, feedback string, created_at string")


def test_exact_median_matches_python(spark):
    import random
    import statistics

    rng = random.Random(7)
    for n in [1, 2, 5, 400, 3001]:
        for dup in (False, True):
            vals = [float(rng.randint(0, 4)) if dup else rng.random() * 50 for _ in range(n)]
            df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "h double")
            assert kpis.exact_median(df, "h") == pytest.approx(statistics.median(vals), abs=1e-12)


def test_hand_worked_channels(spark):
    def ticket(i, channel, hours, status=4):
        fields = None if channel is None else {"cf_canal": channel}
        updated = None if hours is None else f"2024-01-0{1 + hours // 24}T{hours % 24:02}:00:00Z"
        return i, status, fields, "2024-01-01T00:00:00Z", updated

    rows = [ticket(1, "app", 10), ticket(2, "app", 30), ticket(3, "App", 24), ticket(4, " ", 2), ticket(5, None, 4)]
    rows += [ticket(6, "chat", None), ticket(7, "site", 5, status=5)]
    tickets = spark.createDataFrame(rows, "id bigint, status int, custom_fields map<string,string>, created_at string, updated_at string")
    got = {r[0]: tuple(r)[1:] for r in kpis.response_time_by_channel(tickets).collect()}
    assert got == {
        "app": (20.0, 20.0, 50.0, 24.0, 1, 2),
        "App": (24.0, 24.0, 100.0, 24.0, 1, 1),
        None: (3.0, 3.0, 100.0, 24.0, 2, 2),
        "chat": (None, None, 0.0, 24.0, 0, 1),
    }


def test_monthly_kpis_equal_the_snapshot_of_each_month(spark):
    from ticketlens.operators.ratings import merge_ratings

    merged = merge_ratings(_hand_tickets(spark), _hand_ratings(spark))
    later = merged.where("id > 3").withColumns({"created_at": F.lit("2024-02-29T23:30:00Z"), "updated_at": F.lit("2024-03-02T00:00:00Z")})
    undated = merged.where("id = 1").withColumn("created_at", F.lit("2024-02-30T00:00:00Z"))
    got = kpis.monthly_kpis(merged.where("id <= 3").union(later).union(undated))
    january = kpis.kpi_snapshot(merged.where("id <= 3"), dt.datetime(2024, 1, 1))
    february = kpis.kpi_snapshot(later, dt.datetime(2024, 2, 1))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, january.union(february).collect()))
