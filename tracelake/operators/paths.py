"""The shape of agent runs: how deep their spans nest, and which steps they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sizing import broadcast_if_small
from tracelake.functions.times import parse_iso
from tracelake.operators import silver
from tracelake.operators.enrich import span_depths, span_order
from tracelake.operators.sequence import number_within_groups
from tracelake.operators.timing import PAYLOADS, TOOL_KIND
from tracelake.sources.scratch import new_work_dir

MIN_CONVERSATIONS = 2
MIN_PERCENT = 5


def trace_depth_report(bronze: DataFrame) -> DataFrame:
    """Per agent and depth of nesting, the number of traces and the most spans one of them has.

    Takes raw Bronze spans.  Depths follow the parents that
    :func:`~tracelake.operators.enrich.link_spans` derives.  A trace belongs to
    the agent of its first span.
    """
    spans = silver.clean_spans(bronze).select(
        "event_id", "trace_id", "span_id", "span_kind", "start_time", "end_time", "agent_name"
    ).checkpoint(eager=True)
    start, end = F.unix_micros(parse_iso("start_time")), F.unix_micros(parse_iso("end_time"))
    first = F.min_by("agent_name", F.struct(*[c.alias(f"_{n}") for n, c in enumerate(span_order(start, end))]))
    agents = spans.where(start.isNotNull() & end.isNotNull()).groupBy("trace_id").agg(first.alias("agent_name"))
    depths = span_depths(spans).groupBy("trace_id").agg(F.max("depth").alias("depth"), F.count(F.lit(1)).alias("spans"))
    return depths.join(agents, "trace_id").groupBy("agent_name", "depth").agg(
        F.count(F.lit(1)).alias("traces"), F.max("spans").alias("max_spans")
    )


def frequent_step_paths(bronze: DataFrame) -> DataFrame:
    """Per agent, the runs of two or more LLM and tool steps that many conversations take.

    Takes raw Bronze spans.  A run of steps counts if at least
    ``MIN_CONVERSATIONS`` of the agent's conversations and ``MIN_PERCENT`` percent
    of them all have its names directly after each other.  Runs grow by one step
    a round: a run can only be frequent if the runs without its first and without
    its last step are, so each round joins the frequent runs at neighbouring places.
    Rounds are cut by written tables; checkpoints would hand on ever more
    constraints for the optimizer to combine.
    """
    work = new_work_dir(bronze.sparkSession, "step-paths")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{work}/{name}")

    spans = silver.clean_spans(bronze).drop(*PAYLOADS).checkpoint(eager=True)
    conversations = silver.latest_root_per_trace(silver.conversation_roots(spans)).select(
        "trace_id", "agent_name", F.coalesce(F.col("conversation_status") == "error", F.lit(False)).alias("failed")
    ).checkpoint(eager=True)
    least = conversations.groupBy("agent_name").agg(
        F.greatest(F.lit(MIN_CONVERSATIONS), F.ceil(F.count(F.lit(1)) * MIN_PERCENT / 100)).alias("least")
    )
    steps = spans.where(F.col("span_kind").isin(silver.LLM_KIND, TOOL_KIND) & F.col("span_name").isNotNull()).select(
        "trace_id", "span_id", "event_id", "span_name", parse_iso("start_time").alias("start")
    ).where("start IS NOT NULL")
    numbered = number_within_groups(steps, "trace_id", [F.col("start"), F.col("span_id"), F.col("event_id")], out="place")
    runs = numbered.join(conversations, "trace_id").select(
        "trace_id", "agent_name", "failed", "place", F.array("span_name").alias("steps")
    )

    def counted(runs: DataFrame, length: int) -> DataFrame:
        once = runs.select("trace_id", "agent_name", "failed", "steps").distinct()
        counts = once.groupBy("agent_name", "steps").agg(
            F.count(F.lit(1)).alias("conversations"), F.count_if("failed").alias("failed_conversations")
        )
        often = counts.join(broadcast_if_small(least), "agent_name").where("conversations >= least").drop("least")
        return written(often, f"frequent-{length}")

    length = 1
    runs = written(runs, "runs-1")
    frequent = counted(runs, 1)
    found = frequent.where("false")
    while not frequent.isEmpty():
        length += 1
        runs = runs.join(broadcast_if_small(frequent.select("agent_name", "steps")), ["agent_name", "steps"], "left_semi")
        following = runs.select("trace_id", (F.col("place") - 1).alias("place"), F.element_at("steps", -1).alias("next"))
        longer = runs.join(following, ["trace_id", "place"]).select(
            "trace_id", "agent_name", "failed", "place", F.concat("steps", F.array("next")).alias("steps")
        )
        runs = written(longer, f"runs-{length}")
        frequent = counted(runs, length)
        found = found.union(frequent)
    return found
