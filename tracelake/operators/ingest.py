"""Ingest: decode, parse and gate raw request bodies, then type them for Bronze.

Every step is a narrow projection, so ingest runs without a shuffle in batch
and in a stream alike.  The gate reproduces the endpoint's rules: first
failure wins, ``invalid_json`` (HTTP 400) for bodies that do not decode or
parse, ``invalid_event`` (400) for values that are not objects or lack a
required key, else ``accepted`` (202).  The gate tests key presence only;
typing happens at conversion, where a wrongly typed value makes the row a
conversion reject.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.json_body import (
    decode_body,
    first_value,
    is_single_json,
    json_type,
    member,
    string_member,
    typed_columns,
    wrapped_value,
)
from tracelake.operators.sequence import number_within_groups
from tracelake.schemas import SPAN_SCHEMA

# Keys a body must carry to be accepted, in the order they are reported.
REQUIRED_KEYS = ["trace_id", "span_id", "agent_name", "span_kind", "start_time"]

ACCEPTED, INVALID_JSON, INVALID_EVENT, CONVERSION_ERROR = (
    "accepted", "invalid_json", "invalid_event", "conversion_error",
)


def _observed(df: DataFrame, stage: str, *metrics) -> DataFrame:
    """Attach per-run counts (reported with the query's metrics).

    The observation also stops Spark from pushing a later filter on these
    columns below the parse, which would evaluate the parse twice.
    """
    return df.observe(f"{stage}_{uuid.uuid4().hex[:8]}", *metrics)


def decode_bodies(raw: DataFrame) -> DataFrame:
    """Add ``text``: the body as UTF-8 text (see :func:`decode_body`)."""
    return raw.withColumn("text", decode_body(F.col("body"), F.col("is_base64")))


def parse_bodies(decoded: DataFrame) -> DataFrame:
    """Add ``is_json`` and the parsed ``value`` (a variant) of ``text``."""
    wrapped = wrapped_value(F.col("text"))
    parsed = (
        decoded.withColumn("_wrapped", wrapped)
        .withColumn("is_json", is_single_json(F.col("text"), F.col("_wrapped")))
        .withColumn("value", F.when(F.col("is_json"), first_value(F.col("_wrapped"))))
        .drop("_wrapped")
    )
    return _observed(parsed, "parse_bodies", F.count_if(F.col("is_json")).alias("json_bodies"))


def missing_required_keys(parsed: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``missing``: required keys absent from the object.

    A key holding null counts as present; names match exactly.  ``missing``
    is NULL for values that are not objects.
    """
    v = F.col("value")
    absent = [F.when(member(v, k).isNull(), F.lit(k)) for k in REQUIRED_KEYS]
    is_object = F.coalesce(json_type(v) == "object", F.lit(False))
    return parsed.withColumn("is_object", is_object).withColumn(
        "missing", F.when(is_object, F.array_compact(F.array(*absent)))
    )


def ingest_outcomes(raw: DataFrame) -> DataFrame:
    """Classify every request: outcome, HTTP status and the accepted event id.

    Keeps ``text`` and ``value`` so conversion can reuse the parse.  Counts
    of requests per outcome are observed on the result.
    """
    checked = missing_required_keys(parse_bodies(decode_bodies(raw)))
    outcome = (
        F.when(F.col("text").isNull() | ~F.col("is_json"), F.lit(INVALID_JSON))
        .when(~F.col("is_object") | (F.size("missing") > 0), F.lit(INVALID_EVENT))
        .otherwise(F.lit(ACCEPTED))
    )
    classified = (
        checked.withColumn("outcome", outcome)
        .withColumn("status_code", F.when(F.col("outcome") == ACCEPTED, 202).otherwise(400))
        .withColumn(
            "event_id",
            F.when(F.col("outcome") == ACCEPTED, string_member(F.col("value"), "event_id")),
        )
    )
    return _observed(
        classified,
        "ingest_outcomes",
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("outcome") == INVALID_JSON).alias("invalid_json"),
        F.count_if(F.col("outcome") == INVALID_EVENT).alias("invalid_event"),
    )


def conform_to_bronze(accepted: DataFrame) -> DataFrame:
    """Type the 20 declared span fields of each accepted body, by exact key.

    Other keys are ignored and no defaults are filled.  A value of the wrong
    JSON type makes the whole row a conversion reject: ``conversion_error``
    is true and all 20 fields are NULL.
    """
    staged, converted, all_fit = typed_columns(accepted, "value", SPAN_SCHEMA)
    keep = [c for c in accepted.columns if c not in SPAN_SCHEMA.fieldNames()]
    typed = staged.select(
        *keep,
        (~all_fit).alias("conversion_error"),
        *[conv.alias(f.name) for conv, f in zip(converted, SPAN_SCHEMA.fields)],
    )
    conformed = typed.select(
        *keep,
        "conversion_error",
        *[
            F.when(~F.col("conversion_error"), F.col(f.name)).alias(f.name)
            for f in SPAN_SCHEMA.fields
        ],
    )
    return _observed(
        conformed, "conform_to_bronze", F.count_if(F.col("conversion_error")).alias("conversion_errors")
    )


def classify_requests(raw: DataFrame) -> DataFrame:
    """Outcome of every request plus its typed span fields when accepted.

    ``error_type`` is NULL for rows that land in Bronze, else one of
    ``invalid_json``, ``invalid_event`` or ``conversion_error``.
    """
    outcomes = ingest_outcomes(raw)
    typed = conform_to_bronze(outcomes.drop("event_id"))
    error_type = (
        F.when(F.col("outcome") != ACCEPTED, F.col("outcome"))
        .when(F.col("conversion_error"), F.lit(CONVERSION_ERROR))
    )
    return typed.withColumn("error_type", error_type)


def spread_for_parsing(raw: DataFrame) -> DataFrame:
    """Spread a batch that arrived in fewer splits than there are cores.

    Parsing is CPU-bound per row; a batch read from one large unsplittable
    file would otherwise be parsed by a single task.  Inputs that already
    have enough splits are left alone (no shuffle).
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.isStreaming or raw.rdd.getNumPartitions() >= cores:
        return raw
    return raw.repartition(cores)


def order_spans_by_trace(raw: DataFrame) -> DataFrame:
    """Number each trace's accepted requests in arrival order, from 1.

    Keyed by the body's ``trace_id`` (NULL when it is not a JSON string, and
    then one possibly large group); equal arrival times are ordered by body
    text.  Numbering is skew-safe (see :func:`number_within_groups`).
    """
    accepted = ingest_outcomes(raw).where(F.col("outcome") == ACCEPTED)
    keyed = accepted.select(
        string_member(F.col("value"), "trace_id").alias("trace_id"),
        "arrival_ts",
        "event_id",
        "body",
    )
    numbered = number_within_groups(keyed, "trace_id", [F.col("arrival_ts"), F.col("body")])
    return numbered.select("trace_id", F.col("seq").cast("long"), "arrival_ts", "event_id")
