"""Bronze to Silver: clean, deduplicate, mask and fold spans into conversations.

Silver holds one row per trace that has a usable ``conversation`` root span:
the root's fields joined with a rollup of the trace's ``llm_call`` spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.aggregates import long_sum, money_sum
from tracelake.functions.hashing import mask_user_id
from tracelake.functions.times import parse_iso, utc_date
from tracelake.schemas import SILVER_COLUMNS

# Fields a span needs to reach Silver; NULL in any of them drops the row.
REQUIRED_FOR_SILVER = ["event_id", "trace_id", "span_id", "agent_name", "span_kind", "start_time"]

ROOT_KIND = "conversation"
LLM_KIND = "llm_call"


def drop_malformed(spans: DataFrame) -> DataFrame:
    """Drop rows with a NULL in a field Silver needs; empty strings survive."""
    return spans.dropna(how="any", subset=REQUIRED_FOR_SILVER)


def _latest_copy_order(columns: list[str]) -> list[Column]:
    """Latest parsed ``ingested_at`` first (unparseable counts as earliest),
    then the greatest row comparing columns in order, NULLs lowest."""
    keys = [parse_iso("ingested_at").desc_nulls_last()]
    keys += [F.col(c).desc_nulls_last() for c in columns]
    return keys


def dedup_latest(spans: DataFrame) -> DataFrame:
    """One row per ``event_id``: the latest ingested copy, with a total tie-break.

    ``row_number() == 1`` over a window is planned as a group limit that keeps
    one row per key before the shuffle as well as after it, so redelivered
    copies are dropped map-side.
    """
    columns = [c for c in spans.columns]
    w = Window.partitionBy("event_id").orderBy(*_latest_copy_order(columns))
    return (
        spans.withColumn("_copy_rank", F.row_number().over(w))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank")
    )


def clean_spans(bronze: DataFrame) -> DataFrame:
    """Drop malformed rows, then keep the latest copy of each event."""
    return dedup_latest(drop_malformed(bronze))


def conversation_roots(spans: DataFrame) -> DataFrame:
    """Root spans (kind exactly ``conversation``) with conversation-level names.

    Takes deduplicated spans; the parent link is ignored.
    """
    return spans.where(F.col("span_kind") == ROOT_KIND).select(
        "event_id",
        "trace_id",
        "agent_name",
        "agent_version",
        mask_user_id("user_id_hashed").alias("user_id_hashed"),
        "customer_id",
        parse_iso("start_time").alias("conversation_start"),
        parse_iso("end_time").alias("conversation_end"),
        F.col("duration_ms").alias("conversation_duration_ms"),
        F.col("status").alias("conversation_status"),
        F.col("error_message").alias("conversation_error"),
        parse_iso("ingested_at").alias("_ingested_ts"),
    )


def llm_spans(spans: DataFrame) -> DataFrame:
    """LLM call spans (kind exactly ``llm_call``, any status), usage flattened."""
    return spans.where(F.col("span_kind") == LLM_KIND).select(
        "event_id",
        "trace_id",
        "span_id",
        "span_name",
        parse_iso("start_time").alias("start"),
        "status",
        F.col("llm_usage.input_tokens").alias("input_tokens"),
        F.col("llm_usage.output_tokens").alias("output_tokens"),
        F.col("llm_usage.total_tokens").alias("total_tokens"),
        F.col("llm_usage.cost_usd").alias("cost_usd"),
        F.col("llm_usage.model").alias("model"),
    )


def llm_rollup(calls: DataFrame) -> DataFrame:
    """Per trace: call count, token and cost sums, model, errors, step names.

    Takes the output of :func:`llm_spans`; calls whose start does not parse
    are skipped.  ``model`` is the greatest model id by code point.  Steps are
    ordered by start, then ``span_id``; NULL names are skipped.
    """
    steps = F.array_sort(
        F.collect_list(
            F.when(
                F.col("span_name").isNotNull(),
                F.struct(F.col("start"), F.col("span_id"), F.col("span_name")),
            )
        )
    )
    return (
        calls.where(F.col("start").isNotNull())
        .groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("llm_call_count"),
            long_sum("input_tokens").alias("input_tokens"),
            long_sum("output_tokens").alias("output_tokens"),
            long_sum("total_tokens").alias("total_tokens"),
            money_sum("cost_usd").alias("total_cost_usd"),
            F.max("model").alias("model"),
            F.count_if(F.col("status") == "error").alias("llm_error_count"),
            F.transform(steps, lambda s: s["span_name"]).alias("llm_steps"),
        )
    )


def latest_root_per_trace(roots: DataFrame) -> DataFrame:
    """One usable root per trace: start parses; latest ingested, then greatest event id."""
    usable = roots.where(F.col("conversation_start").isNotNull())
    w = Window.partitionBy("trace_id").orderBy(
        F.col("_ingested_ts").desc_nulls_last(), F.col("event_id").desc()
    )
    return (
        usable.withColumn("_root_rank", F.row_number().over(w))
        .where(F.col("_root_rank") == 1)
        .drop("_root_rank", "_ingested_ts", "event_id")
    )


def stamp_processed_at(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the run time; pass a fixed timestamp literal for reproducible runs."""
    return df.withColumn("processed_at", now if now is not None else F.current_timestamp())


def reconstruct_conversations(spans: DataFrame, now: Column | None = None) -> DataFrame:
    """Silver rows from raw Bronze spans (see :func:`conversations_from_clean`)."""
    return conversations_from_clean(clean_spans(spans), now)


def conversations_from_clean(spans: DataFrame, now: Column | None = None) -> DataFrame:
    """Silver rows from deduplicated spans: one per trace with a usable root.

    The result is that of joining each trace's latest usable root (see
    :func:`latest_root_per_trace`) with the rollup of its LLM calls (see
    :func:`llm_rollup`) by a left join: a conversation without calls has
    NULL call measures, and calls without a root are dropped.

    Both sides come from the same deduplicated spans and share the key, so
    they are computed in one aggregate per trace: the root is the
    ``max_by`` of root fields over (parsed ``ingested_at``, ``event_id``)
    among usable roots, and the call measures are conditional aggregates
    over LLM calls.  That is one shuffle by ``event_id`` and one by
    ``trace_id``, with partial aggregation before the second, instead of
    deduplicating twice and joining.
    """
    start = parse_iso("start_time")
    is_root = (F.col("span_kind") == ROOT_KIND) & start.isNotNull()
    is_call = (F.col("span_kind") == LLM_KIND) & start.isNotNull()

    def calls(c: str) -> Column:
        return F.when(is_call, F.col(f"llm_usage.{c}"))

    root = F.struct(
        F.col("agent_name"),
        F.col("agent_version"),
        mask_user_id("user_id_hashed").alias("user_id_hashed"),
        F.col("customer_id"),
        start.alias("conversation_start"),
        parse_iso("end_time").alias("conversation_end"),
        F.col("duration_ms").alias("conversation_duration_ms"),
        F.col("status").alias("conversation_status"),
        F.col("error_message").alias("conversation_error"),
    )
    root_order = F.when(is_root, F.struct(parse_iso("ingested_at"), F.col("event_id")))
    step = F.when(is_call & F.col("span_name").isNotNull(), F.struct(start, F.col("span_id"), F.col("span_name")))
    per_trace = spans.groupBy("trace_id").agg(
        F.max_by(root, root_order).alias("root"),
        F.count_if(is_root).alias("_roots"),
        F.count_if(is_call).alias("_calls"),
        long_sum(calls("total_tokens")).alias("total_tokens"),
        long_sum(calls("input_tokens")).alias("input_tokens"),
        long_sum(calls("output_tokens")).alias("output_tokens"),
        money_sum(calls("cost_usd")).alias("total_cost_usd"),
        F.max(calls("model")).alias("model"),
        F.count_if(is_call & (F.col("status") == "error")).alias("_errors"),
        F.array_sort(F.collect_list(step)).alias("_steps"),
    )
    has_calls = F.col("_calls") > 0
    joined = per_trace.where(F.col("_roots") > 0).select(
        "trace_id",
        "root.*",
        F.when(has_calls, F.col("_calls")).alias("llm_call_count"),
        "total_tokens",
        "input_tokens",
        "output_tokens",
        "total_cost_usd",
        "model",
        F.when(has_calls, F.col("_errors")).alias("llm_error_count"),
        F.when(has_calls, F.transform("_steps", lambda s: s["span_name"])).alias("llm_steps"),
    ).withColumn("conversation_date", utc_date("conversation_start"))
    return stamp_processed_at(joined, now).select(*SILVER_COLUMNS)


def orphan_llm_traces(spans: DataFrame) -> DataFrame:
    """Traces with parseable LLM calls but no usable root, which Silver drops.

    One aggregate per trace over deduplicated spans: the calls' count,
    earliest start and cost, and whether any root with a parseable start
    exists.
    """
    start = parse_iso("start_time")
    is_call = (F.col("span_kind") == LLM_KIND) & start.isNotNull()
    is_root = (F.col("span_kind") == ROOT_KIND) & start.isNotNull()
    return (
        spans.groupBy("trace_id")
        .agg(
            F.count_if(is_call).alias("llm_calls"),
            F.min(F.when(is_call, start)).alias("first_start"),
            money_sum(F.when(is_call, F.col("llm_usage.cost_usd"))).alias("total_cost_usd"),
            F.count_if(is_root).alias("_roots"),
        )
        .where((F.col("llm_calls") > 0) & (F.col("_roots") == 0))
        .drop("_roots")
    )
