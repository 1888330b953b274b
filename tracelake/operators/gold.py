"""Silver to Gold: hourly and daily rollups per agent and customer.

Hourly rows are exact: distinct users are counted exactly and latency
percentiles are nearest-rank values over every conversation of the hour.
Daily rows are rolled up from hourly rows, so their user count and p95 are
rollups of rollups (a user counts once per active hour; the daily p95 is the
p95 of hourly p95s).  :func:`daily_true_metrics` gives the true daily values.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.aggregates import latency_percentiles, long_sum, money_sum, nearest_rank
from tracelake.functions.times import utc_date, utc_hour
from tracelake.schemas import DAILY_COLUMNS, HOURLY_COLUMNS

GROUP_KEYS = ["agent_name", "customer_id"]


def error_rate_pct(errors: Column, total: Column) -> Column:
    """``errors / total * 100`` rounded half up to 2 places; divide first."""
    return F.round(F.try_divide(errors.cast("double"), total.cast("double")) * 100, 2)


def filter_start_hour(silver: DataFrame, hour_start: datetime) -> DataFrame:
    """Conversations starting in the half-open UTC hour ``[h, h+1h)``.

    Compares timestamps, not text, and adds a predicate on the
    ``conversation_date`` partition column so the scan can skip other days.
    """
    start = F.lit(hour_start).cast("timestamp")
    end = F.lit(hour_start + timedelta(hours=1)).cast("timestamp")
    return silver.where(
        (F.col("conversation_date") == F.lit(hour_start.date()))
        & (F.col("conversation_start") >= start)
        & (F.col("conversation_start") < end)
    )


def filter_day(hourly: DataFrame, day: date) -> DataFrame:
    """Hourly rows of one UTC day, labelled ``day_bucket``.

    Filters on the ``bucket_date`` partition column when the table has it,
    so only that day's folders are read.
    """
    if "bucket_date" in hourly.columns:
        rows = hourly.where(F.col("bucket_date") == F.lit(day))
    else:
        rows = hourly.where(utc_date("hour_bucket") == F.lit(day))
    return rows.withColumn("day_bucket", F.lit(day))


def hourly_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(F.col("conversation_status") == "error").alias("error_count"),
        long_sum("total_tokens").alias("total_tokens"),
        long_sum("input_tokens").alias("input_tokens"),
        long_sum("output_tokens").alias("output_tokens"),
        money_sum("total_cost_usd").alias("total_cost_usd"),
        F.count_distinct("user_id_hashed").alias("unique_users"),
        *latency_percentiles("conversation_duration_ms"),
        F.avg("llm_call_count").alias("avg_llm_calls_per_conversation"),
    ]


def hourly_rollup(silver: DataFrame) -> DataFrame:
    """One row per (agent, customer, start hour) holding a conversation.

    A NULL customer is its own group.  Every start hour present is rolled up
    in the same pass, so one call covers a backfill of many hours.
    """
    rolled = (
        silver.withColumn("hour_bucket", utc_hour("conversation_start"))
        .groupBy(*GROUP_KEYS, "hour_bucket")
        .agg(*hourly_measures())
        .withColumn("error_rate_pct", error_rate_pct(F.col("error_count"), F.col("conversations")))
    )
    return rolled.select(*[c for c in HOURLY_COLUMNS if c not in ("processed_at", "bucket_date")])


def with_gold_stamps(hourly: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``processed_at`` and the ``bucket_date`` partition column."""
    return hourly.withColumn(
        "processed_at", now if now is not None else F.current_timestamp()
    ).withColumn("bucket_date", utc_date("hour_bucket")).select(*HOURLY_COLUMNS)


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Daily rows from hourly rows of the same agent, customer and UTC day.

    ``unique_users_sum_of_hourly`` sums hourly distinct counts and
    ``latency_p95_ms_day`` is the nearest-rank p95 of the hourly p95s.
    """
    rolled = (
        hourly.withColumn("day_bucket", utc_date("hour_bucket"))
        .groupBy(*GROUP_KEYS, "day_bucket")
        .agg(
            F.sum("conversations").alias("conversations"),
            F.sum("error_count").alias("error_count"),
            long_sum("total_tokens").alias("total_tokens"),
            money_sum("total_cost_usd").alias("total_cost_usd"),
            F.sum("unique_users").alias("unique_users_sum_of_hourly"),
            nearest_rank("latency_p95_ms", 0.95).cast("long").alias("latency_p95_ms_day"),
        )
        .withColumn("error_rate_pct", error_rate_pct(F.col("error_count"), F.col("conversations")))
    )
    return rolled.select(*[c for c in DAILY_COLUMNS if c != "processed_at"])


def daily_true_metrics(silver: DataFrame) -> DataFrame:
    """True daily distinct users and nearest-rank latency percentiles."""
    return (
        silver.withColumn("day_bucket", utc_date("conversation_start"))
        .groupBy(*GROUP_KEYS, "day_bucket")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_distinct("user_id_hashed").alias("unique_users"),
            *latency_percentiles("conversation_duration_ms"),
        )
    )


def hourly_dashboard(hourly: DataFrame) -> DataFrame:
    """Dashboard columns per hourly row, with cost per conversation."""
    return hourly.select(
        *GROUP_KEYS,
        "hour_bucket",
        "latency_p50_ms",
        "latency_p95_ms",
        "latency_p99_ms",
        "error_rate_pct",
        "unique_users",
        F.try_divide(F.col("total_cost_usd"), F.col("conversations").cast("double")).alias(
            "cost_per_conversation"
        ),
    )
