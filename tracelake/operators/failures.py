"""Where failures start, and which models fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import parse_iso, utc_date
from tracelake.operators.gold import error_rate_pct


def failure_causes(spans: DataFrame) -> DataFrame:
    """Per agent, step and error type, the failures that started there.

    Takes deduplicated spans.  A failed span whose failed child names it as
    its parent only passed the failure on and is left out.  ``error_type`` is
    the error message up to its first colon.
    """
    failed = spans.where(F.col("status") == "error")
    # First and last child of each parent: a span that names itself is no child of its own.
    children = failed.where(F.col("parent_span_id").isNotNull()).groupBy(
        F.col("trace_id").alias("_trace"), F.col("parent_span_id").alias("_parent")
    ).agg(F.min("event_id").alias("_first"), F.max("event_id").alias("_last"))
    passed_on = (
        (F.col("trace_id") == F.col("_trace"))
        & (F.col("span_id") == F.col("_parent"))
        & ((F.col("_first") != F.col("event_id")) | (F.col("_last") != F.col("event_id")))
    )
    start = parse_iso("start_time")
    return (
        failed.join(children, passed_on, "left_anti")
        .withColumn("error_type", F.substring_index("error_message", ":", 1))
        .groupBy("agent_name", "span_name", "error_type")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("trace_id").alias("traces"),
            F.min(start).alias("first_seen"),
            F.max(start).alias("last_seen"),
        )
    )


def model_error_rate(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Per model and UTC day, LLM calls with their error and timeout rates.

    Takes the output of :func:`tracelake.operators.silver.llm_spans`.  Failed
    calls mostly report no usage; their model is the one the client logged in
    ``requests`` (one row per span_id) before the call.
    """
    asked = requests.select("span_id", F.col("model").alias("_asked"))
    known = (
        calls.where(F.col("start").isNotNull())
        .join(asked, "span_id", "left")
        .select(F.coalesce("model", "_asked").alias("model"), utc_date("start").alias("usage_date"), "status")
    )
    counted = known.groupBy("model", "usage_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
    )
    return counted.withColumns(
        {
            "error_rate_pct": error_rate_pct(F.col("errors"), F.col("calls")),
            "timeout_rate_pct": error_rate_pct(F.col("timeouts"), F.col("calls")),
        }
    )
