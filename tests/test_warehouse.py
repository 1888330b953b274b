"""Silver, Gold and serving jobs against their DuckDB statements."""

import pytest

from tests.compare import assert_same, duck_views
from tests.conftest import data_dir
from tracelake.runs import warehouse as W

JOBS = [
    "agent_hourly_from_bronze", "drop_malformed_spans", "dedup_spans", "conversation_roots",
    "llm_spans", "llm_rollup", "reconstruct_conversations", "orphan_llm_traces",
    "mask_user_ids", "hash_user_ids", "daily_summary_from_bronze", "hourly_rollup",
    "daily_rollup", "daily_true_metrics", "hourly_dashboard", "conversations_in_hour",
    "agent_summary", "events_by_agent_year", "preview_conversations", "customer_daily_cost",
    "read_bronze_hour", "read_bronze_range",
]
ORDERED = {"agent_summary", "preview_conversations"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, sf):
    tables = data_dir(sf)
    con = duck_views(tables)
    df = getattr(W, job)(spark, tables)
    assert_same(df, con, getattr(W, job.upper() + "_SQL"), ordered=job in ORDERED)
