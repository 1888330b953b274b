"""Span-level derivations: durations, status, tree links, error propagation,
payload previews.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracelake.functions.sizing import broadcast_if_small
from tracelake.functions.times import elapsed_ms, parse_iso

PREVIEW_CHARS = 500

# Ranking of span kinds when two spans share start and end: the enclosing
# kinds come first, so a root encloses its children and links stay acyclic.
KIND_RANK = ["conversation", "agent_run", "llm_call", "tool_call"]


def span_durations(pairs: DataFrame) -> DataFrame:
    """Add ``elapsed_ms`` for (start_time, end_time) text pairs; NULL if either
    does not parse.  Offsets are honoured."""
    return pairs.withColumn(
        "elapsed_ms", elapsed_ms(parse_iso("start_time"), parse_iso("end_time"))
    )


def span_status(error_type: Column, error_text: Column) -> Column:
    """Status and message of a span from a caught exception, as a struct.

    No exception gives ``ok`` and no message; otherwise ``error`` with the
    message ``<Type>: <text>``.
    """
    failed = error_type.isNotNull()
    return F.struct(
        F.when(failed, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.when(failed, F.concat(error_type, F.lit(": "), F.coalesce(error_text, F.lit("")))).alias(
            "error_message"
        ),
    )


def split_error_message(message: Column) -> tuple[Column, Column]:
    """``Type: text`` back into (type, text); NULL type when there is no message."""
    parts = F.split(message, ": ", 2)
    has_type = message.isNotNull() & (F.size(parts) == 2)
    return (
        F.when(has_type, parts.getItem(0)).when(message.isNotNull(), message),
        F.when(has_type, parts.getItem(1)),
    )


def payload_previews(spans: DataFrame) -> DataFrame:
    """Whole system prompt, first 500 code points of user message and response."""
    return spans.where(
        F.col("input_payload").isNotNull() | F.col("output_payload").isNotNull()
    ).select(
        "event_id",
        F.col("input_payload.system").alias("system"),
        F.substring("input_payload.user_message", 1, PREVIEW_CHARS).alias("user_message_preview"),
        F.substring("output_payload.response_preview", 1, PREVIEW_CHARS).alias("response_preview"),
    )


def _kind_rank(kind: Column) -> Column:
    rank = F.lit(len(KIND_RANK))
    for i, k in reversed(list(enumerate(KIND_RANK))):
        rank = F.when(kind == k, F.lit(i)).otherwise(rank)
    return rank


LINK_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("trace_id", StringType()),
        StructField("span_id", StringType()),
        StructField("derived_parent_span_id", StringType()),
    ]
)


WALK_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("trace_id", StringType()),
        StructField("span_id", StringType()),
        StructField("end_us", LongType()),
        StructField("task", IntegerType()),
        StructField("parent", StringType()),
        StructField("unresolved", BooleanType()),
        StructField("enclosing", IntegerType()),
        StructField("outer_end", LongType()),
        StructField("summary", BooleanType()),
        StructField("stack_ends", ArrayType(LongType())),
        StructField("stack_ids", ArrayType(StringType())),
    ]
)
CARRY_SCHEMA = StructType(
    [
        StructField("trace_id", StringType()),
        StructField("task", IntegerType()),
        StructField("carry_ends", ArrayType(LongType())),
        StructField("carry_ids", ArrayType(StringType())),
    ]
)


def span_order(start: Column, end: Column) -> list[Column]:
    """Order in which a span of a trace comes after all that enclose it; the event id settles full ties."""
    return [
        start, -end, _kind_rank(F.col("span_kind")), F.coalesce(F.col("span_kind"), F.lit("")), F.col("span_id"),
        F.col("event_id"),
    ]


def _walk_traces(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every span with the spans enclosing it, as far as one task sees them, and
    the stacks that tasks take over from those before them.

    The parent is found with a stack of the spans that may still enclose a
    later one (ends non-increasing from bottom to top).  Spark range-
    partitions the spans on (trace, order), so a large trace spans many
    tasks, and sorts each task's rows.  Each task walks its rows with a
    local stack: a row whose stack is non-empty has its parent on top; a
    row that finds it empty ends after every earlier span of its task, so
    its parent is the top span of the stack carried in from earlier tasks
    that ends no earlier.  Each task also reports its final stack per
    trace; a fold over those small stacks, in task order, for each trace cut
    by a task boundary gives every task its carried-in stack (the carried stack loses the spans
    ending before the task's longest span, then gains the task's stack).
    """
    timed = spans.select(
        "event_id",
        "trace_id",
        "span_id",
        "span_kind",
        F.unix_micros(parse_iso("start_time")).alias("start_us"),
        F.unix_micros(parse_iso("end_time")).alias("end_us"),
    ).where(F.col("start_us").isNotNull() & F.col("end_us").isNotNull())
    order = [F.col("trace_id"), *span_order(F.col("start_us"), F.col("end_us"))]
    ranged = (
        timed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("task", F.spark_partition_id())
    )

    # Defined here so they are shipped to Python workers by value.
    def walk(batches):
        rows, summaries = [], []
        trace, task, stack = None, None, []  # stack of (end_us, span_id)

        def close_segment():
            if trace is not None:
                summaries.append((trace, task, [e for e, _ in stack], [i for _, i in stack]))

        for pdf in batches:
            for event_id, t, span_id, end, tk in zip(
                pdf["event_id"], pdf["trace_id"], pdf["span_id"], pdf["end_us"], pdf["task"]
            ):
                if t != trace:
                    close_segment()
                    trace, task, stack = t, int(tk), []
                while stack and stack[-1][0] < end:
                    stack.pop()
                parent = stack[-1][1] if stack else None
                outer_end = stack[0][0] if stack else int(end)
                rows.append((event_id, t, span_id, int(end), int(tk), parent, not stack, len(stack), outer_end))
                stack.append((int(end), span_id))
            if len(rows) >= 10_000:
                yield _walk_rows(rows)
                rows = []
        close_segment()
        if rows:
            yield _walk_rows(rows)
        if summaries:
            n = len(summaries)
            yield pd.DataFrame(
                {
                    "event_id": [None] * n,
                    "trace_id": [s[0] for s in summaries],
                    "span_id": [None] * n,
                    "end_us": pd.array([None] * n, dtype="Int64"),
                    "task": [s[1] for s in summaries],
                    "parent": [None] * n,
                    "unresolved": [None] * n,
                    "enclosing": pd.array([None] * n, dtype="Int32"),
                    "outer_end": pd.array([None] * n, dtype="Int64"),
                    "summary": [True] * n,
                    "stack_ends": [s[2] for s in summaries],
                    "stack_ids": [s[3] for s in summaries],
                }
            )

    def _walk_rows(rows):
        return pd.DataFrame(
            rows,
            columns=[
                "event_id", "trace_id", "span_id", "end_us", "task", "parent", "unresolved", "enclosing", "outer_end"
            ],
        ).assign(summary=False, stack_ends=None, stack_ids=None)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("task")
        carry: list = []
        out = []
        for task, ends, ids in zip(pdf["task"], pdf["stack_ends"], pdf["stack_ids"]):
            out.append((pdf["trace_id"].iloc[0], int(task), [e for e, _ in carry], [i for _, i in carry]))
            segment = list(zip(list(ends), list(ids)))
            if segment:
                longest = segment[0][0]
                carry = [c for c in carry if c[0] >= longest] + segment
        return pd.DataFrame(out, columns=["trace_id", "task", "carry_ends", "carry_ids"])

    walked = ranged.mapInPandas(walk, WALK_SCHEMA).checkpoint(eager=True)
    rows = walked.where(~F.col("summary"))
    # Only a trace cut by a task boundary needs a fold, so there are at most
    # as many folded traces as tasks.
    summaries = walked.where(F.col("summary")).select("trace_id", "task", "stack_ends", "stack_ids")
    split = summaries.groupBy("trace_id").count().where(F.col("count") > 1).select("trace_id")
    carry = (
        summaries.join(split, "trace_id", "left_semi")
        .groupBy("trace_id")
        .applyInPandas(fold, CARRY_SCHEMA)
    )
    return rows, carry


def link_spans(spans: DataFrame) -> DataFrame:
    """Each span's parent: the innermost earlier span of its trace enclosing it.

    Spans are ordered by start ascending, end descending, kind rank, kind,
    then span id; span A encloses B when A comes first and ends no earlier,
    and B's parent is the last such A.  Spans whose start or end does not
    parse are left out.
    """
    rows, carry = _walk_traces(spans)
    from_carry = F.try_element_at(
        F.filter(
            F.arrays_zip(F.col("carry_ends").alias("e"), F.col("carry_ids").alias("i")),
            lambda x: x["e"] >= F.col("end_us"),
        ),
        F.lit(-1),
    )["i"]
    fixed = rows.where(F.col("unresolved")).join(carry, ["trace_id", "task"], "left").select(
        "event_id", "trace_id", "span_id", from_carry.alias("derived_parent_span_id")
    )
    local = rows.where(~F.col("unresolved")).select(
        "event_id", "trace_id", "span_id", F.col("parent").alias("derived_parent_span_id")
    )
    return local.unionByName(fixed)


def span_depths(spans: DataFrame) -> DataFrame:
    """``(event_id, trace_id, depth)``: 1 for a span without a parent in
    :func:`link_spans`, else one more than that very parent."""
    rows, carry = _walk_traces(spans)
    # The outermost span of a task's stack is itself enclosed by spans of earlier tasks.
    further = F.size(F.filter("carry_ends", lambda end: end >= F.col("outer_end")))
    return rows.join(broadcast_if_small(carry), ["trace_id", "task"], "left").select(
        "event_id", "trace_id",
        (1 + F.col("enclosing") + F.when(F.col("carry_ends").isNull(), 0).otherwise(further)).cast("bigint").alias("depth"),
    )


def propagate_errors(spans: DataFrame) -> DataFrame:
    """Mark every ancestor of a failed span with that failure.

    Ancestors follow the stored ``parent_span_id`` within a trace; every span
    carrying the parent's id is a parent.  Each span takes the first failure
    (earliest parsed start, unparseable last, then smallest span id) among
    itself and all spans below it.  The failures flow one level up per round
    as a join and an aggregate over the child-to-parent edges.  Only spans whose
    first failure changed in the last round are lifted, until none did, so
    depth is unbounded and cycles settle too.  Each round is checkpointed to
    keep the plan short.
    """
    base = spans.select(
        "event_id", "trace_id", "span_id", "parent_span_id", "status", "error_message",
        F.when(
            F.col("status") == "error",
            F.struct(
                parse_iso("start_time").isNull().alias("no_start"),
                parse_iso("start_time").alias("start"),
                F.col("span_id").alias("span_id"),
                F.col("error_message").alias("message"),
            ),
        ).alias("own"),
    ).checkpoint(eager=True)
    edges = base.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", F.col("parent_span_id").alias("node"), F.col("span_id").alias("child"), "own"
    )
    # below[node] = first failure among all spans under any span with id `node`.
    below = (
        edges.where(F.col("own").isNotNull())
        .groupBy("trace_id", "node")
        .agg(F.min("own").alias("best"))
        .checkpoint(eager=True)
    )
    changed = below
    while True:
        lifted = (
            edges.join(changed.select("trace_id", F.col("node").alias("child"), "best"), ["trace_id", "child"])
            .groupBy("trace_id", "node")
            .agg(F.min("best").alias("best"))
        )
        changed = (
            lifted.join(below.withColumnRenamed("best", "old"), ["trace_id", "node"], "left")
            .where(F.col("old").isNull() | (F.col("best") < F.col("old")))
            .drop("old")
            .checkpoint(eager=True)
        )
        if changed.isEmpty():
            break
        below = below.unionByName(changed).groupBy("trace_id", "node").agg(F.min("best").alias("best")).checkpoint(eager=True)
    result = base.join(below.withColumnRenamed("node", "span_id"), ["trace_id", "span_id"], "left")
    first = F.least("own", "best")
    return result.select(
        "event_id",
        "trace_id",
        "span_id",
        F.when(first.isNotNull(), F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(first.isNotNull(), first["message"]).otherwise(F.col("error_message")).alias(
            "error_message"
        ),
    )
