"""Every query that has a SQL statement of its result matches it at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql
from landed import duck, sf_dir

from ticketlens.jobs import columns, etl, reports
from ticketlens.operators import ratings as rating_ops
from ticketlens.operators import reports as report_ops
from ticketlens.operators import resolution, selection, surges

CASES = [
    (reports.status_distribution_job, report_ops.STATUS_DISTRIBUTION_SQL),
    (reports.priority_distribution_job, report_ops.PRIORITY_DISTRIBUTION_SQL),
    (reports.daily_tickets_job, report_ops.DAILY_TICKETS_SQL),
    (reports.rating_distribution_job, report_ops.RATING_DISTRIBUTION_SQL),
    (reports.rating_coverage_job, report_ops.RATING_COVERAGE_SQL),
    (reports.enrichment_coverage_job, report_ops.ENRICHMENT_COVERAGE_SQL),
    (reports.filter_options_job, report_ops.FILTER_OPTIONS_SQL),
    (reports.agent_workload_job, report_ops.AGENT_WORKLOAD_SQL),
    (reports.backlog_aging_job, report_ops.BACKLOG_AGING_SQL),
    (reports.ticket_surges_job, surges.TICKET_SURGES_SQL),
    (reports.resolution_times_job, resolution.RESOLUTION_TIMES_SQL),
    (reports.due_date_breaches_job, report_ops.DUE_DATE_BREACHES_SQL),
    (reports.first_response_job, selection.FIRST_RESPONSE_SQL),
    (reports.ticket_explorer_job, selection.TICKET_EXPLORER_SQL),
    (reports.tickets_updated_since_job, selection.TICKETS_UPDATED_SINCE_SQL),
    (reports.ratings_filtered_job, selection.RATINGS_FILTERED_SQL),
    (reports.ticket_conversations_job, selection.TICKET_CONVERSATIONS_SQL),
    (columns.response_hours_job, columns.RESPONSE_HOURS_SQL),
    (columns.normalize_timestamps_job, columns.NORMALIZE_TIMESTAMPS_SQL),
    (columns.status_name_job, columns.STATUS_NAME_SQL),
    (columns.status_code_job, columns.STATUS_CODE_SQL),
    (columns.rating_value_job, columns.RATING_VALUE_SQL),
    (columns.rating_label_job, columns.RATING_LABEL_SQL),
    (columns.rating_scale_job, columns.RATING_SCALE_SQL),
    (columns.rating_score_job, columns.RATING_SCORE_SQL),
    (columns.nps_category_job, columns.NPS_CATEGORY_SQL),
    (columns.flatten_tags_job, columns.FLATTEN_TAGS_SQL),
    (etl.latest_rating_job, rating_ops.LATEST_RATING_SQL),
    (etl.merge_ratings_job, etl.MERGE_RATINGS_SQL),
    (etl.enrich_tickets_job, etl.ENRICH_TICKETS_SQL),
    (etl.pending_enrichment_job, etl.PENDING_ENRICHMENT_SQL),
    (etl.process_agents_job, etl.PROCESS_AGENTS_SQL),
    (etl.scan_agents_job, etl.SCAN_AGENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), duck(d), sql)
