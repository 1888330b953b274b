"""Where the time of conversations goes, and how many calls run at once.

Both are sweeps over the moments at which spans start and end: a running count
of the spans under way tells what was going on between two moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import parse_iso, utc_date
from tracelake.operators import silver
from tracelake.operators.sequence import running_sums

TOOL_KIND = "tool_call"
PAYLOADS = ["llm_usage", "input_payload", "output_payload"]


def _moments(start: Column, end: Column, **running: Column) -> Column:
    """The start and end of a span, with what it adds to each running count."""
    return F.inline(
        F.array(
            F.struct(start.alias("at"), *[r.cast("bigint").alias(name) for name, r in running.items()]),
            F.struct(end.alias("at"), *[(-r.cast("bigint")).alias(name) for name, r in running.items()]),
        )
    )


def latency_breakdown(bronze: DataFrame) -> DataFrame:
    """Per agent, how long conversations waited for LLM calls, for tools, and for neither.

    Takes raw Bronze spans.  Conversations that have no end or end before they
    start are left out.  Time counts within the conversation only, and once
    however many spans of a kind run; a moment with both kinds counts for both.
    Times are summed in microseconds and then cut to whole milliseconds.
    """
    spans = silver.clean_spans(bronze).drop(*PAYLOADS).checkpoint(eager=True)
    conversations = (
        silver.latest_root_per_trace(silver.conversation_roots(spans))
        .where(F.col("conversation_end") >= F.col("conversation_start"))
        .select(
            "trace_id", "agent_name",
            F.unix_micros("conversation_start").alias("from_us"), F.unix_micros("conversation_end").alias("to_us"),
        )
    )
    calls = spans.where(F.col("span_kind").isin(silver.LLM_KIND, TOOL_KIND)).select(
        "trace_id", "span_kind",
        F.unix_micros(parse_iso("start_time")).alias("start_us"), F.unix_micros(parse_iso("end_time")).alias("end_us"),
    )
    # Times count from the start of the conversation, which keeps their sums small.
    inside = calls.where("start_us <= end_us").join(conversations, "trace_id").select(
        "trace_id", "agent_name", "span_kind",
        (F.greatest("start_us", "from_us") - F.col("from_us")).alias("start"),
        (F.least("end_us", "to_us") - F.col("from_us")).alias("end"),
    ).where("start < end")
    moments = inside.select(
        "agent_name", "trace_id",
        _moments(
            F.col("start"), F.col("end"),
            llm=F.col("span_kind") == silver.LLM_KIND, tool=F.col("span_kind") == TOOL_KIND, any=F.lit(1),
        ),
    )
    kinds = ["llm", "tool", "any"]
    changes = moments.groupBy("agent_name", "trace_id", "at").agg(*[F.sum(k).alias(k) for k in kinds])
    swept = running_sums(changes, ["agent_name", "trace_id"], "at", kinds)

    def busy(kind: str) -> Column:
        """Ends minus starts of the stretches in which spans of this kind ran."""
        after = F.col(f"running_{kind}")
        before = after - F.col(kind)
        return F.sum(F.when(after == 0, F.col("at")).otherwise(0) - F.when(before == 0, F.col("at")).otherwise(0))

    times = swept.groupBy(F.col("agent_name").alias("_agent")).agg(*[busy(k).alias(f"{k}_us") for k in kinds])
    totals = conversations.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("conversations"), F.sum(F.col("to_us") - F.col("from_us")).alias("total_us")
    )

    joined = totals.join(times, F.col("agent_name") == F.col("_agent"), "left").fillna(0, [f"{k}_us" for k in kinds])
    return joined.selectExpr(
        "agent_name", "conversations", "total_us div 1000 AS total_ms", "llm_us div 1000 AS llm_ms",
        "tool_us div 1000 AS tool_ms", "(total_us - any_us) div 1000 AS other_ms",
    )


def peak_llm_concurrency(spans: DataFrame) -> DataFrame:
    """Per agent and start day, the most LLM calls in flight when one starts, and when first.

    Takes deduplicated spans.  A call is in flight from its start up to, but not
    including, its end; calls begun on earlier days count while they last.
    Calls whose times do not parse or that do not end after their start are left out.
    """
    calls = spans.where(F.col("span_kind") == silver.LLM_KIND).select(
        "agent_name", parse_iso("start_time").alias("start"), parse_iso("end_time").alias("end")
    ).where("start < end")
    moments = calls.select("agent_name", _moments(F.col("start"), F.col("end"), calls=F.lit(1)))
    changes = moments.groupBy("agent_name", "at").agg(
        F.sum("calls").alias("calls"), F.count_if(F.col("calls") > 0).alias("started")
    )
    swept = running_sums(changes, ["agent_name"], "at", ["calls"]).where("started > 0")
    # The greatest count, and of those the earliest moment.
    peak = F.min(F.struct((-F.col("running_calls")).alias("less"), F.col("at")))
    return swept.groupBy("agent_name", utc_date("at").alias("day")).agg(peak.alias("peak")).select(
        "agent_name", "day", (-F.col("peak.less")).alias("peak_calls"), F.col("peak.at").alias("peak_at")
    )
