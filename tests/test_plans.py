"""Physical plan shape: what a query must not do when the tables are large."""

from __future__ import annotations

import pytest

from ticketlens.jobs import columns, etl


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_pick_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(etl.merge_ratings_job(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 4
    assert "Partial" in plan and "Final" in plan


def test_text_cleaning_ships_only_the_text_to_python(spark, small_dir):
    plan = _plan(columns.clean_text_job(spark, small_dir))
    py = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(py) == 1
