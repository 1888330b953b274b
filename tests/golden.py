"""A small hand-checked set of spans (made up for the tests) and helpers to land them."""

from __future__ import annotations

import datetime as dt

from tracelake.schemas import BRONZE_SCHEMA

USER_A = "06c0a1fbb20ef076"  # the tracer's hash of "u123"
USER_B_RAW = "alice@example.com"
USER_B = "ff8d9819fc0e12bf"
CUSTOMER = "cust-1"
DAY = dt.datetime(2026, 5, 17)

# event, trace, agent, kind, name, hour, second, ms, status, usage, user
GOLDEN = [
    ("e01", "t1", "support-bot", "conversation", "conversation", 10, 0, 1000, "ok", None, USER_A),
    ("e02", "t1", "support-bot", "llm_call", "answer_question", 10, 1, 800, "ok", (100, 50, 0.00035, "model-a"), USER_A),
    ("e03", "t2", "research-agent", "conversation", "conversation", 10, 2, 3000, "ok", None, USER_B_RAW),
    ("e04", "t2", "research-agent", "llm_call", "plan", 10, 3, 900, "ok", (200, 100, 0.00012, "model-b"), USER_B_RAW),
    ("e05", "t2", "research-agent", "tool_call", "search", 10, 4, 300, "ok", None, USER_B_RAW),
    ("e06", "t2", "research-agent", "llm_call", "answer", 10, 5, 1500, "ok", (300, 200, 0.00130, "model-a"), USER_B_RAW),
    ("e07", "t3", "support-bot", "conversation", "conversation", 10, 6, 400, "error", None, USER_A),
    ("e08", "t3", "support-bot", "llm_call", "answer_question", 10, 7, 350, "error", None, USER_A),
    ("e09", "t4", "support-bot", "conversation", "conversation", 10, 8, 5000, "timeout", None, None),
    ("e10", "t5", "support-bot", "llm_call", "answer_question", 10, 9, 100, "ok", (10, 10, 0.00006, "model-a"), USER_A),
    ("e11", "t6", None, "conversation", "conversation", 10, 10, 100, "ok", None, USER_A),
    ("e12", "t7", "support-bot", "conversation", "conversation", 11, 0, 2000, "ok", None, USER_A),
    ("e13", "t7", "support-bot", "llm_call", "answer_question", 11, 1, 1800, "ok", (50, 50, 0.00030, "model-a"), USER_A),
]


def iso(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def span_row(event, trace, agent, kind, name, start, ms, status, usage, user, ingested=None,
             span_id=None, parent=None, customer=CUSTOMER, arrival=None):
    end = start + dt.timedelta(milliseconds=ms)
    ingested = ingested or end
    arrival = arrival or ingested
    llm_usage = None
    if usage is not None:
        i, o, c, m = usage
        llm_usage = (i, o, i + o, c, m)
    return (
        event, trace, span_id or f"s-{event}", parent, agent, "1.0.0", kind, name,
        iso(start), iso(end), ms, status,
        "RuntimeError: failed" if status == "error" else None,
        llm_usage, None, None, user, customer, "0.1.0", iso(ingested),
        arrival.year, arrival.month, arrival.day, arrival.hour,
    )


def golden_rows():
    rows = []
    for event, trace, agent, kind, name, hour, sec, ms, status, usage, user in GOLDEN:
        start = DAY.replace(hour=hour, second=sec)
        rows.append(span_row(event, trace, agent, kind, name, start, ms, status, usage, user))
    # e02 delivered again later with one more output token batch: 100 in, 60 out.
    start = DAY.replace(hour=10, second=1)
    rows.append(span_row("e02", "t1", "support-bot", "llm_call", "answer_question", start, 800, "ok",
                         (100, 60, 0.00040, "model-a"), USER_A,
                         ingested=start + dt.timedelta(milliseconds=800, seconds=5)))
    return rows


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
