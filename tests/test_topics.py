"""Topics of tickets against plain arithmetic on the same weights."""

from __future__ import annotations

import numpy as np
import pytest
from landed import sf_dir

from ticketlens.jobs.sentiment import tfidf_job
from ticketlens.operators.topics import ticket_topics


def test_every_ticket_lies_near_the_mean_of_its_topic(spark, tmp_path):
    weights = tfidf_job(spark, sf_dir("sf0.01"))
    long = weights.toPandas()
    table = long.pivot(index="id", columns="term", values="weight").fillna(0.0)
    got = ticket_topics(weights, str(tmp_path / "a")).toPandas().set_index("id").loc[table.index]
    again = ticket_topics(weights, str(tmp_path / "again")).toPandas().set_index("id").loc[table.index]
    assert (again["topic"] == got["topic"]).all()
    topic, x = got["topic"].to_numpy(), table.to_numpy()
    assert sorted(set(topic)) == list(range(1, 21)) and len(got) == len(table)
    order = [(-(topic == t).sum(), table.index[topic == t].min()) for t in range(1, 21)]
    assert order == sorted(order)

    centres = np.array([x[topic == t].mean(axis=0) for t in range(1, 21)])
    squared = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    own = squared[np.arange(len(x)), topic - 1]
    assert got["distance"].to_numpy() ** 2 == pytest.approx(own, abs=1e-9)
    assert (squared.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert own.sum() < ((x - x.mean(axis=0)) ** 2).sum()

    for row in spark.read.parquet(str(tmp_path / "a" / "topics")).collect():
        centre = dict(zip(table.columns, centres[row["topic"] - 1]))
        assert row["tickets"] == (topic == row["topic"]).sum() and len(row["terms"]) == 10
        assert [centre[t] for t in row["terms"]] == pytest.approx(sorted(centre.values(), reverse=True)[:10])


def test_few_and_no_tickets(spark, tmp_path):
    rows = [(1, "a", 1.0), (2, "a", 1.0), (3, "b", 1.0), (4, "b", 0.6), (4, "c", 0.8)]
    schema = "id bigint, term string, weight double"
    got = ticket_topics(spark.createDataFrame(rows, schema), str(tmp_path / "b"), topics=3).collect()
    assert sorted((r["id"], r["topic"], round(r["distance"], 9)) for r in got) == [(1, 1, 0.0), (2, 1, 0.0), (3, 2, 0.0), (4, 3, 0.0)]
    assert ticket_topics(spark.createDataFrame([], schema), str(tmp_path / "c")).collect() == []
