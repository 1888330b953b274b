"""The hand-checked spans end to end: Silver, hourly, daily and the agent summary."""

import datetime as dt

import pytest

from tests.golden import USER_A, USER_B, bronze_df, golden_rows
from tracelake.operators import gold, serving, silver


@pytest.fixture(scope="module")
def conversations(spark):
    return silver.reconstruct_conversations(bronze_df(spark, golden_rows())).cache()


def test_silver_rows(conversations):
    rows = {r.trace_id: r for r in conversations.collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t4", "t7"]
    got = {t: (r.llm_call_count, r.total_tokens, r.total_cost_usd, r.model, r.llm_error_count)
           for t, r in rows.items()}
    assert got["t1"] == (1, 160, pytest.approx(0.00040), "model-a", 0)
    assert got["t2"] == (2, 800, pytest.approx(0.00142), "model-b", 0)
    assert got["t3"] == (1, None, None, None, 1)
    assert got["t4"] == (None, None, None, None, None)
    assert got["t7"] == (1, 100, pytest.approx(0.00030), "model-a", 0)
    assert rows["t2"].llm_steps == ["plan", "answer"]
    assert rows["t2"].user_id_hashed == USER_B and rows["t1"].user_id_hashed == USER_A
    assert rows["t4"].llm_steps is None


def test_hourly_rows(conversations):
    hourly = {(r.agent_name, r.hour_bucket.hour): r for r in gold.hourly_rollup(conversations).collect()}
    r = hourly[("research-agent", 10)]
    assert (r.conversations, r.error_count, r.error_rate_pct, r.total_tokens, r.unique_users,
            r.latency_p50_ms, r.latency_p95_ms, r.latency_p99_ms, r.avg_llm_calls_per_conversation) == (
        1, 0, 0.0, 800, 1, 3000, 3000, 3000, 2.0)
    r = hourly[("support-bot", 10)]
    assert (r.conversations, r.error_count, r.error_rate_pct, r.total_tokens, r.unique_users,
            r.latency_p50_ms, r.latency_p95_ms, r.latency_p99_ms, r.avg_llm_calls_per_conversation) == (
        3, 1, 33.33, 160, 1, 1000, 5000, 5000, 1.0)
    assert r.total_cost_usd == pytest.approx(0.0004)
    r = hourly[("support-bot", 11)]
    assert (r.conversations, r.total_tokens, r.latency_p95_ms) == (1, 100, 2000)


def test_daily_rows(conversations):
    daily = {r.agent_name: r for r in gold.daily_rollup(gold.hourly_rollup(conversations)).collect()}
    r = daily["support-bot"]
    assert (r.conversations, r.error_count, r.error_rate_pct, r.total_tokens,
            r.unique_users_sum_of_hourly, r.latency_p95_ms_day) == (4, 1, 25.0, 260, 2, 5000)
    assert r.total_cost_usd == pytest.approx(0.0007)
    r = daily["research-agent"]
    assert (r.conversations, r.error_rate_pct, r.total_tokens, r.latency_p95_ms_day) == (1, 0.0, 800, 3000)
    assert r.day_bucket == dt.date(2026, 5, 17)


def test_agent_summary(conversations):
    rows = [tuple(r) for r in serving.agent_summary(conversations).collect()]
    assert rows == [("support-bot", 4, 260, 2100.0, 1), ("research-agent", 1, 800, 3000.0, 0)]


def test_rate_divides_first(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(23, 160), (1, 3)], "e long, n long")
    got = [r.r for r in df.select(gold.error_rate_pct(F.col("e"), F.col("n")).alias("r")).collect()]
    assert got == [14.37, 33.33]


def test_daily_p95_of_hourly_p95s(spark):
    base = dt.datetime(2026, 5, 17)

    def hourly(n):
        return spark.createDataFrame(
            [("a", "c", base + dt.timedelta(hours=h), 1, 0, None, None, 1, h + 1) for h in range(n)],
            "agent_name string, customer_id string, hour_bucket timestamp, conversations long, "
            "error_count long, total_tokens long, total_cost_usd double, unique_users long, "
            "latency_p95_ms long",
        )

    assert gold.daily_rollup(hourly(19)).first().latency_p95_ms_day == 19
    assert gold.daily_rollup(hourly(24)).first().latency_p95_ms_day == 23
