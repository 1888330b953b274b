"""Serving queries over Silver, Gold and Bronze: the analyst-facing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.aggregates import long_sum, money_sum
from tracelake.functions.times import utc_date


def agent_summary(silver: DataFrame) -> DataFrame:
    """Per agent: conversations, tokens, mean duration, LLM errors; busiest first.

    The mean is rounded half up to a whole number.  This is the one report
    with a global sort; its input is already one row per agent.
    """
    return (
        silver.groupBy("agent_name")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            long_sum("total_tokens").alias("tokens_sum"),
            F.round(F.avg("conversation_duration_ms"), 0).alias("avg_duration_ms"),
            long_sum("llm_error_count").alias("llm_errors"),
        )
        .orderBy(F.col("conversations").desc(), F.col("agent_name").asc())
    )


def events_by_agent(bronze: DataFrame) -> DataFrame:
    """Raw deliveries per agent, duplicates and malformed rows included."""
    return bronze.groupBy("agent_name").agg(F.count(F.lit(1)).alias("events"))


def preview(df: DataFrame, n: int, *order_by) -> DataFrame:
    """The first ``n`` rows of a table in a stated order (a top-n report)."""
    return df.orderBy(*order_by).limit(n)


def preview_conversations(silver: DataFrame, n: int = 20) -> DataFrame:
    """The most recent conversations: start descending, then trace id."""
    return preview(
        silver.select(
            "trace_id", "agent_name", "customer_id", "conversation_start",
            "conversation_status", "total_cost_usd",
        ),
        n,
        F.col("conversation_start").desc(),
        F.col("trace_id").asc(),
    )


def customer_daily_cost(silver: DataFrame) -> DataFrame:
    """Per customer and UTC day: conversations, agents, tokens, cost (billing)."""
    return (
        silver.withColumn("day_bucket", utc_date("conversation_start"))
        .groupBy("customer_id", "day_bucket")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_distinct("agent_name").alias("agents"),
            long_sum("total_tokens").alias("total_tokens"),
            money_sum("total_cost_usd").alias("total_cost_usd"),
        )
    )
