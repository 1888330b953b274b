"""Span, cost, ingest and analytics jobs against their DuckDB statements."""

import pytest

from tests.compare import assert_same, duck_views
from tests.conftest import data_dir
from tracelake.runs import analytics, costs, ingest, insights, jobs, reports, spans, streams

JOBS = [
    (spans, "span_durations"), (spans, "payload_previews"), (spans, "validate_span_contract"),
    (spans, "retention_tiers"), (costs, "price_llm_usage"), (costs, "cost_by_model"),
    (ingest, "decode_bodies"), (analytics, "hallucination_rate"), (analytics, "token_forecast"),
    (analytics, "cost_spike_alerts"), (analytics, "late_arrival_report"),
    (analytics, "redelivery_report"), (jobs, "stage_counts"), (streams, "stream_events_by_agent"),
    (analytics, "tool_call_summary"), (analytics, "agent_version_comparison"),
    (jobs, "hours_to_refresh"), (jobs, "silver_to_gold_hour"), (spans, "write_span_log"),
    (reports, "failure_causes"), (reports, "model_error_rate"), (reports, "silver_consistency_check"),
    (reports, "sql_agent_report"), (insights, "peak_llm_concurrency"), (insights, "frequent_step_paths"),
    (insights, "model_switch_costs"), (insights, "cost_level_shifts"), (insights, "stream_failure_alerts"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, module, job, sf):
    tables = data_dir(sf)
    assert_same(getattr(module, job)(spark, tables), duck_views(tables), getattr(module, job.upper() + "_SQL"))
