"""Summaries that merge over time, and lasting changes of an agent's cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.aggregates import money_sum
from tracelake.functions.times import utc_date, utc_hour
from tracelake.operators.gold import GROUP_KEYS

PERIODS = ["day", "week", "month"]
USER_SKETCH_BITS = 14  # standard error 0.8%; small counts are exact
LATENCY_SKETCH_SIZE = 800  # rank error about 0.4%; exact up to so many values
SHIFT_SCORE = 1.36  # about the 5% level of the largest deviation of a steady series
NO_SPREAD = 1e-12


def summarize_hours(conversations: DataFrame) -> DataFrame:
    """Per agent, customer and start hour: a count and mergeable sketches of users and latencies."""
    return (
        conversations.groupBy(*GROUP_KEYS, utc_hour("conversation_start").alias("hour_bucket"))
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.hll_sketch_agg("user_id_hashed", USER_SKETCH_BITS).alias("users"),
            F.kll_sketch_agg_bigint(F.col("conversation_duration_ms").cast("bigint"), LATENCY_SKETCH_SIZE).alias("latencies"),
        )
        .withColumn("bucket_date", utc_date("hour_bucket"))
    )


def period_summary(hours: DataFrame) -> DataFrame:
    """Per agent, users and latency percentiles of every day, week (from Monday) and month.

    Takes the rows of :func:`summarize_hours`.  Sketches are merged to days
    first and days to longer periods, so a long period merges few sketches.  A
    user active in many hours counts once.
    """

    def merged(rows: DataFrame, *keys: Column) -> DataFrame:
        return rows.groupBy("agent_name", *keys).agg(
            F.sum("conversations").alias("conversations"), F.hll_union_agg("users").alias("users"),
            F.kll_merge_agg_bigint("latencies").alias("latencies"),
        )

    starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "bucket_date")).alias("period_start")) for p in PERIODS]
    days = merged(hours, F.col("bucket_date"))
    periods = merged(days.withColumn("_of", F.explode(F.array(*starts))), F.col("_of"))
    known = F.kll_sketch_get_n_bigint("latencies") > 0
    return periods.select(
        "agent_name", "_of.*", "conversations", F.hll_sketch_estimate("users").alias("unique_users"),
        *[
            F.when(known, F.kll_sketch_get_quantile_bigint("latencies", F.lit(p / 100))).alias(f"latency_p{p}_ms")
            for p in (50, 95, 99)
        ],
    )


def cost_level_shifts(conversations: DataFrame) -> DataFrame:
    """Per agent, the day from which its mean cost per conversation is on another level.

    A cumulative sum of the daily means' deviations from their mean is farthest
    from zero at a change of level.  The distance, divided by the standard
    deviation and the root of the number of days, is the score; from
    ``SHIFT_SCORE`` on the level has shifted.  Days without a known cost are left
    out, and agents with fewer than two days.
    """
    daily = conversations.where("total_cost_usd IS NOT NULL").groupBy(
        "agent_name", utc_date("conversation_start").alias("day")
    ).agg((money_sum("total_cost_usd") / F.count(F.lit(1))).alias("cost"))
    agent = Window.partitionBy("agent_name")
    upto = agent.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = daily.select(
        "agent_name", "cost",
        F.lead("day").over(agent.orderBy("day")).alias("next_day"),
        F.count(F.lit(1)).over(upto).alias("k"), F.sum("cost").over(upto).alias("sum_to_k"),
        F.count(F.lit(1)).over(agent).alias("days"), F.sum("cost").over(agent).alias("total"),
        F.stddev_pop("cost").over(agent).alias("spread"),
    ).where("days > 1 AND k < days")
    deviation = F.abs(F.col("sum_to_k") - F.col("k") * F.col("total") / F.col("days"))
    largest = sums.withColumn("deviation", deviation).withColumn("largest", F.max("deviation").over(agent))
    change = largest.where(F.col("deviation") >= F.col("largest") - NO_SPREAD).groupBy("agent_name").agg(
        F.min_by(F.struct(*largest.columns), "k").alias("at")
    ).select("at.*")
    varies = F.col("spread") >= NO_SPREAD
    score = F.when(varies, F.col("deviation") / (F.col("spread") * F.sqrt("days")))
    return change.select(
        "agent_name", "days",
        F.when(varies, F.col("next_day")).alias("change_date"),
        F.when(varies, F.col("sum_to_k") / F.col("k")).alias("mean_before"),
        F.when(varies, (F.col("total") - F.col("sum_to_k")) / (F.col("days") - F.col("k"))).alias("mean_after"),
        score.alias("score"), F.coalesce(score >= SHIFT_SCORE, F.lit(False)).alias("shifted"),
    )
