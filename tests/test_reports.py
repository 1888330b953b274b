"""Reports on small made-up rows, with expected values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import DAY, USER_A, bronze_df, golden_rows, span_row
from tracelake.operators import analytics, failures, silver
from tracelake.operators.consistency import silver_consistency

TEN = DAY.replace(hour=10)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_failures_are_counted_where_they_start(spark):
    def failed(event, span, parent, name, status="error"):
        return span_row(event, "t", "agent", "agent_run", name, TEN, 10, status, None, USER_A, span_id=span, parent=parent)

    spans = bronze_df(spark, [
        failed("e1", "root", None, "outer"),
        failed("e2", "mid", "root", "middle"),
        failed("e3", "leaf", "mid", "inner"),
        failed("e4", "self", "self", "own parent"),
        failed("e5", "fine", None, "outer", "timeout"),
    ])
    got = _rows(failures.failure_causes(spans), "span_name", "error_type", "failures", "traces", "first_seen")
    assert got == [("inner", "RuntimeError", 1, 1, TEN), ("own parent", "RuntimeError", 1, 1, TEN)]


def test_failed_calls_take_the_model_that_was_asked(spark):
    def call(event, status, model):
        usage = (1, 1, 0.1, model) if model else None
        return span_row(event, "t", "agent", "llm_call", "x", TEN, 10, status, usage, USER_A)

    calls = silver.llm_spans(bronze_df(spark, [
        call("a", "ok", "m1"), call("b", "error", None), call("c", "timeout", None), call("d", "error", None),
    ]))
    asked = spark.createDataFrame([("s-a", "other"), ("s-b", "m1"), ("s-c", "m1"), ("unused", "m2")], "span_id string, model string")
    got = _rows(failures.model_error_rate(calls, asked), "model", "calls", "errors", "timeouts", "error_rate_pct", "timeout_rate_pct")
    assert got == [("m1", 3, 1, 1, 33.33, 33.33), (None, 1, 1, 0, 100.0, 0.0)]


def test_consistency_tells_null_from_zero(spark):
    rebuilt = silver.reconstruct_conversations(bronze_df(spark, golden_rows()))
    trace = F.col("trace_id")
    stored = (
        rebuilt.withColumn("total_cost_usd", F.col("total_cost_usd") + 1e-12)
        .withColumn("llm_call_count", F.when(trace == "t4", 0).otherwise(F.col("llm_call_count")))
        .withColumn("trace_id", F.when(trace == "t7", "unknown").otherwise(trace))
    )
    counts, differing = silver_consistency(stored, rebuilt)
    assert [tuple(r) for r in counts.collect()] == [(DAY.date(), 5, 1, 1)]
    assert [r.trace_id for r in differing.collect()] == ["t4"]


def test_redelivered_and_repeated_rows(spark):
    def row(event, minute):
        return span_row(event, "t", "agent", "llm_call", "x", TEN, 10, "ok", None, USER_A,
                        ingested=TEN + dt.timedelta(minutes=minute))

    spans = bronze_df(spark, [row("a", 1), row("a", 1), row("a", 2), row("b", 1), row(None, 1), row(None, 1)])
    got = analytics.redelivery_report(spans).first().asDict()
    assert got == {"agent_name": "agent", "row_count": 6, "null_event_rows": 2, "distinct_events": 2,
                   "extra_copies": 2, "exact_copies": 2}


def test_lag_counts_from_the_start_hour(spark):
    def row(event, hours):
        return span_row(event, "t", "agent", "llm_call", "x", TEN.replace(minute=59), 10, "ok", None, USER_A,
                        arrival=TEN + dt.timedelta(hours=hours))

    spans = bronze_df(spark, [row("a", 0), row("b", 1), row("c", 2), row("d", -1)])
    assert [tuple(r) for r in analytics.late_arrival_report(spans).collect()] == [(DAY.date(), 4, 1, 2, 1)]


def test_latest_score_counts_and_trend_is_a_line(spark):
    conversations = silver.reconstruct_conversations(bronze_df(spark, golden_rows()))
    scores = spark.createDataFrame(
        [(1, "t1", TEN, 0.9), (2, "t1", TEN, 0.2), (3, "t3", TEN, 0.4), (4, "t3", TEN.replace(hour=11), None), (5, "?", TEN, 1.0)],
        "score_id long, trace_id string, scored_at timestamp, hallucination_score double",
    )
    got = analytics.hallucination_rate(scores, conversations).first()
    assert (got.agent_name, got.scored_conversations, got.max_hallucination_score) == ("support-bot", 2, 0.4)
    assert abs(got.avg_hallucination_score - 0.3) < 1e-12
    days = spark.createDataFrame(
        [("a", DAY, 10), ("a", DAY + dt.timedelta(days=2), 30), ("a", DAY + dt.timedelta(days=2), None), ("b", DAY, 5)],
        "agent_name string, conversation_start timestamp, total_tokens long",
    )
    trend = analytics.token_forecast(days).orderBy("forecast_date").collect()
    assert [(r.agent_name, r.forecast_date.day, round(r.forecast_tokens, 6)) for r in trend] == [
        ("a", 20 + n, 40.0 + 10 * n) for n in range(7)
    ]
