"""Alerts on failing LLM calls, kept current as Bronze streams in.

A span may be delivered again and change, long after it was counted.  The
stream's state remembers for every event its latest copy, without payloads, and
the start days of all its copies.  So each micro-batch knows which days of the
calls table hold what it has to take back, and reads and rewrites those days only.
Rewriting a day gives the same result again, so a micro-batch replayed after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.functions.times import parse_iso, utc_date, utc_hour
from tracelake.operators import silver
from tracelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from tracelake.sources.table_store import (
    TableSpec,
    distinct_dates,
    ensure_table,
    on_dates,
    read_managed,
    replace_keys,
    replace_rows,
    schema_of,
)
from tracelake.streaming.control import DEFAULT_TRIGGER, read_file_stream, trigger_options

MIN_FAILURES = 2
MIN_FAILURE_PERCENT = 20

CALLS_TABLE = TableSpec(
    "llm_calls",
    schema_of(event_id="string", agent_name="string", hour_bucket="timestamp", failed="boolean", start_date="date"),
    ["event_id"], ["start_date"], keys_fix_partition=False, always_set="event_id",
)
ALERTS_TABLE = TableSpec(
    "llm_failure_alerts",
    schema_of(
        agent_name="string", hour_bucket="timestamp", calls="long", failures="long", alert="boolean", start_date="date"
    ),
    ["agent_name", "hour_bucket"], ["start_date"], always_set="calls",
)


def latest_copies(spans: DataFrame) -> DataFrame:
    """``(event_id, latest, dates)``: each event's latest copy up to its status, and the start days of all copies.

    Copies compare like those of :func:`~tracelake.operators.silver.dedup_latest`:
    by ingest time, then by their columns in order.  Columns after the status
    only decide between copies that are the same up to it, so the state can do
    without them.
    """
    compared = BRONZE_COLUMNS[1 : BRONZE_COLUMNS.index("status") + 1]
    copy = F.struct(parse_iso("ingested_at").alias("ingested"), *compared)
    return silver.drop_malformed(spans).groupBy("event_id").agg(
        F.max(copy).alias("latest"), F.collect_set(utc_date(parse_iso("start_time"))).alias("dates")
    )


def failure_alerts(calls: DataFrame) -> DataFrame:
    """Calls and failures per agent and start hour, with an alert where enough of them failed."""
    counts = calls.groupBy("agent_name", "hour_bucket", "start_date").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures")
    )
    many = (F.col("failures") >= MIN_FAILURES) & (F.col("failures") * 100 >= F.col("calls") * MIN_FAILURE_PERCENT)
    return counts.withColumn("alert", many)


def stream_failure_alerts(
    spark: SparkSession,
    source_dir: str,
    calls_path: str,
    alerts_path: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the alerts table current while Bronze streams in.

    A call counts in the hour it started in, however late it lands, and as its
    latest copy says; so it can raise an alert or withdraw one.
    """
    for path, spec in ((calls_path, CALLS_TABLE), (alerts_path, ALERTS_TABLE)):
        ensure_table(spark, path, spec)
    spans = read_file_stream(spark, source_dir, BRONZE_SCHEMA, file_glob, max_files_per_trigger)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        start = parse_iso("latest.start_time")
        calls = changed.where((F.col("latest.span_kind") == silver.LLM_KIND) & start.isNotNull()).select(
            "event_id", "latest.agent_name", utc_hour(start).alias("hour_bucket"),
            F.coalesce(F.col("latest.status") == "error", F.lit(False)).alias("failed"), utc_date(start).alias("start_date"),
        )
        touched = changed.select(F.explode("dates").alias("start_date")).distinct().checkpoint(eager=True)
        replace_keys(spark, calls_path, changed.select("event_id"), touched, calls, CALLS_TABLE)
        days = on_dates("start_date", distinct_dates(touched, "start_date"))
        current = failure_alerts(read_managed(spark, calls_path, CALLS_TABLE).where(days))
        replace_rows(spark, alerts_path, days, current, ALERTS_TABLE)

    return (
        latest_copies(spans).writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )
