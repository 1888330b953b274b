"""Analytics over Silver and Bronze: quality, forecasts, alerts, delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.aggregates import money_sum
from tracelake.functions.times import arrival_date, arrival_hour, parse_iso, utc_date, utc_hour
from tracelake.operators.gold import GROUP_KEYS

FORECAST_DAYS = 7
SPIKE_WINDOW_HOURS = 24
SPIKE_Z = 3.0
# Relative standard deviation asked of the distinct-count sketch; the
# estimate must stay within 5% of the exact count.
USER_SKETCH_BITS = 14
# Relative rank error of the percentile sketch: 1 / accuracy.
APPROX_PERCENTILE_ACCURACY = 10_000


def hallucination_rate(scores: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest score per conversation, averaged per agent and UTC start day.

    Scores of unknown traces are ignored; the latest is the greatest
    ``scored_at``, then the greatest ``score_id``, whatever the evaluator.
    The latest score per trace is chosen with an aggregate (``max_by``),
    which combines map-side, before the join to Silver.
    """
    latest = (
        scores.where(F.col("hallucination_score").isNotNull())
        .groupBy("trace_id")
        .agg(F.max_by("hallucination_score", F.struct("scored_at", "score_id")).alias("score"))
    )
    conv = silver.select("trace_id", "agent_name", utc_date("conversation_start").alias("day_bucket"))
    return (
        latest.join(conv, "trace_id")
        .groupBy("agent_name", "day_bucket")
        .agg(
            F.count(F.lit(1)).alias("scored_conversations"),
            F.avg("score").alias("avg_hallucination_score"),
            F.max("score").alias("max_hallucination_score"),
        )
    )


def token_forecast(silver: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Least-squares daily token trend per agent, projected ``days`` ahead.

    y is the day's summed tokens (0 when all are NULL) over days with a
    conversation; x is the day number since 1970-01-01.  Agents need at
    least two such days.  The fit is two aggregates: one per (agent, day),
    one per agent with ``regr_slope``/``regr_intercept``.
    """
    daily = (
        silver.withColumn("x", F.unix_date(utc_date("conversation_start")))
        .groupBy("agent_name", "x")
        .agg(F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("double").alias("y"))
    )
    fit = (
        daily.groupBy("agent_name")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.regr_slope("y", F.col("x").cast("double")).alias("b"),
            F.regr_intercept("y", F.col("x").cast("double")).alias("a"),
            F.max("x").alias("last_x"),
        )
        .where(F.col("n_days") >= 2)
    )
    ahead = fit.withColumn("x", F.explode(F.sequence(F.col("last_x") + 1, F.col("last_x") + days)))
    return ahead.select(
        "agent_name",
        F.date_from_unix_date("x").alias("forecast_date"),
        (F.col("a") + F.col("b") * F.col("x").cast("double")).alias("forecast_tokens"),
        F.col("b").alias("slope_per_day"),
    )


def cost_spike_alerts(silver: DataFrame, z_threshold: float = SPIKE_Z) -> DataFrame:
    """Agent hours whose cost is ``z_threshold`` standard deviations above the
    previous 24 clock hours (hours without conversations count as cost 0).

    Hourly cost per agent is aggregated first; a range window over the hour
    number then gathers at most 24 earlier hours per row, from which mean
    and population deviation are computed exactly, zeros included.
    """
    hourly = (
        silver.withColumn("hour_bucket", utc_hour("conversation_start"))
        .groupBy("agent_name", "hour_bucket")
        .agg(F.coalesce(money_sum("total_cost_usd"), F.lit(0.0)).alias("cost"))
        .withColumn("h", (F.unix_seconds("hour_bucket") / 3600).cast("long"))
    )
    w = Window.partitionBy("agent_name").orderBy("h").rangeBetween(-SPIKE_WINDOW_HOURS, -1)
    n = float(SPIKE_WINDOW_HOURS)
    with_window = hourly.withColumn("prev", F.collect_list("cost").over(w))
    mean = F.aggregate("prev", F.lit(0.0), lambda acc, c: acc + c) / n
    stats = with_window.withColumn("trailing_mean", mean)
    sq = F.aggregate(
        "prev", F.lit(0.0), lambda acc, c: acc + (c - F.col("trailing_mean")) * (c - F.col("trailing_mean"))
    )
    zeros = (n - F.size("prev")) * F.col("trailing_mean") * F.col("trailing_mean")
    stats = stats.withColumn("trailing_std", F.sqrt((sq + zeros) / n))
    # Equal costs deviate by 0, whatever rounding leaves in the sum above.
    lowest = F.when(F.size("prev") < SPIKE_WINDOW_HOURS, F.least(F.array_min("prev"), F.lit(0.0))).otherwise(F.array_min("prev"))
    highest = F.when(F.size("prev") < SPIKE_WINDOW_HOURS, F.greatest(F.array_max("prev"), F.lit(0.0))).otherwise(F.array_max("prev"))
    stats = stats.withColumn(
        "z_score",
        F.when(
            (lowest < highest) & (F.col("trailing_std") > 0),
            (F.col("cost") - F.col("trailing_mean")) / F.col("trailing_std"),
        ),
    )
    return stats.where(F.col("z_score") >= z_threshold).select(
        "agent_name", "hour_bucket", "cost", "trailing_mean", "trailing_std", "z_score"
    )


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows landing more than an hour after their start
    hour, the largest lag, and rows with a negative lag (clock skew)."""
    start = parse_iso("start_time")
    lag = (F.unix_seconds(arrival_hour()) - F.unix_seconds(utc_hour(start))) / 3600
    return (
        bronze.where(start.isNotNull())
        .withColumn("lag_hours", lag.cast("long"))
        .groupBy(arrival_date().alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("lag_hours") > 1).alias("late_rows"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.count_if(F.col("lag_hours") < 0).alias("negative_lag_rows"),
        )
    )


def redelivery_report(bronze: DataFrame) -> DataFrame:
    """Per agent: rows, NULL-id rows, distinct events, redelivered copies and
    exact retries.  Equal rows are grouped first, by a SHA-256 of the row so
    that payloads are not shuffled, then rolled up per agent."""
    row = F.sha2(F.to_json(F.struct(*bronze.columns)), 256).alias("row")
    copies = bronze.groupBy("agent_name", "event_id", row).agg(F.count(F.lit(1)).alias("copies"))
    report = copies.groupBy("agent_name").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("copies")).otherwise(0)).alias("null_event_rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return report.select(
        "agent_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_event_rows").cast("long").alias("null_event_rows"),
        "distinct_events",
        (F.col("row_count") - F.col("null_event_rows") - F.col("distinct_events")).cast("long").alias(
            "extra_copies"
        ),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("exact_copies"),
    )


def unique_users_hourly_approx(silver: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct users per agent, customer and hour; small counts are exact."""
    return (
        silver.withColumn("hour_bucket", utc_hour("conversation_start"))
        .groupBy(*GROUP_KEYS, "hour_bucket")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id_hashed", USER_SKETCH_BITS)).alias("approx_unique_users"))
    )


def latency_percentiles_approx(silver: DataFrame) -> DataFrame:
    """Daily latency percentiles per agent from a mergeable quantile sketch
    (rank error at most n / 10,000), with the exact count."""
    pct = F.percentile_approx(
        "conversation_duration_ms", [0.5, 0.95, 0.99], APPROX_PERCENTILE_ACCURACY
    )
    return (
        silver.where(F.col("conversation_duration_ms").isNotNull())
        .withColumn("day_bucket", utc_date("conversation_start"))
        .groupBy("agent_name", "day_bucket")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
        .select(
            "agent_name", "day_bucket", "n",
            F.col("p")[0].cast("long").alias("p50_ms"),
            F.col("p")[1].cast("long").alias("p95_ms"),
            F.col("p")[2].cast("long").alias("p99_ms"),
        )
    )


def tool_call_summary(spans: DataFrame) -> DataFrame:
    """Per agent, tool and UTC day: tool calls, failures, timeouts, error rate
    and nearest-rank p50/p95 latency of deduplicated ``tool_call`` spans.

    Tool spans are landed but feed no other rollup; this is their
    reliability report.  Spans whose start does not parse are left out.
    """
    from tracelake.functions.aggregates import nearest_rank
    from tracelake.operators.gold import error_rate_pct

    start = parse_iso("start_time")
    return (
        spans.where((F.col("span_kind") == "tool_call") & start.isNotNull())
        .select(
            "agent_name",
            F.col("span_name").alias("tool_name"),
            utc_date(start).alias("day_bucket"),
            "status",
            "duration_ms",
        )
        .groupBy("agent_name", "tool_name", "day_bucket")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status") == "error").alias("error_count"),
            F.count_if(F.col("status") == "timeout").alias("timeout_count"),
            nearest_rank("duration_ms", 0.5).cast("long").alias("latency_p50_ms"),
            nearest_rank("duration_ms", 0.95).cast("long").alias("latency_p95_ms"),
        )
        .withColumn("error_rate_pct", error_rate_pct(F.col("error_count"), F.col("calls")))
    )


def agent_version_comparison(silver: DataFrame) -> DataFrame:
    """Per agent and version: conversations, error rate, mean duration, mean
    LLM calls and cost per conversation, to compare releases of an agent."""
    from tracelake.operators.gold import error_rate_pct

    return (
        silver.groupBy("agent_name", "agent_version")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_if(F.col("conversation_status") == "error").alias("error_count"),
            F.avg("conversation_duration_ms").alias("avg_duration_ms"),
            F.avg("llm_call_count").alias("avg_llm_calls"),
            money_sum("total_cost_usd").alias("total_cost_usd"),
            F.min("conversation_start").alias("first_seen"),
            F.max("conversation_start").alias("last_seen"),
        )
        .withColumn("error_rate_pct", error_rate_pct(F.col("error_count"), F.col("conversations")))
        .withColumn(
            "cost_per_conversation",
            F.try_divide(F.col("total_cost_usd"), F.col("conversations").cast("double")),
        )
    )
