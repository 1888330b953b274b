"""Streams over Bronze: live dedup, live counts, and keeping Silver fresh.

Each keeps its results in a keyed Parquet table that ``foreachBatch``
upserts after every micro-batch.  The upsert replaces rows by key, so a
micro-batch replayed after a failure writes the same rows again and the
table is unchanged: together with the checkpointed offsets and state this
gives exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tracelake.functions.times import arrival_date
from tracelake.operators import silver
from tracelake.plans.hourly_jobs import arrival_hour_number, conversations_of_last_run
from tracelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from tracelake.sources.bronze import read_bronze
from tracelake.sources.table_store import SILVER, TableSpec, ensure_table, read_managed, upsert
from tracelake.streaming.control import DEFAULT_TRIGGER, read_file_stream, trigger_options

# Copies of an event can arrive on different days.
DEDUP_TABLE = TableSpec(
    "bronze_deduplicated", BRONZE_SCHEMA, ["event_id"], ["year", "month", "day"],
    keys_fix_partition=False, always_set="event_id",
)
AGENT_COUNTS_TABLE = TableSpec(
    "events_by_agent_day",
    StructType(
        [
            StructField("agent_name", StringType()),
            StructField("arrival_date", DateType()),
            StructField("events", LongType()),
        ]
    ),
    ["agent_name", "arrival_date"],
    ["arrival_date"],
    always_set="events",
)


def _upsert_each_batch(spark: SparkSession, path: str, spec: TableSpec):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, path, batch, spec)

    return write


def stream_dedup(
    spark: SparkSession,
    source_dir: str,
    dedup_path: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the latest copy of every event as Bronze streams in.

    Each micro-batch is put together with the stored rows of the same events,
    deduplicated like a batch table, and upserted.  So a later copy replaces an
    earlier one even when it arrives in a later micro-batch, and nothing but
    the table itself has to be remembered.
    """
    ensure_table(spark, dedup_path, DEDUP_TABLE)
    spans = read_file_stream(spark, source_dir, BRONZE_SCHEMA, file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = read_managed(spark, dedup_path, DEDUP_TABLE).join(batch.select("event_id").distinct(), "event_id", "left_semi")
        latest = silver.clean_spans(batch.select(*BRONZE_COLUMNS).unionByName(known.select(*BRONZE_COLUMNS)))
        upsert(spark, dedup_path, latest.select(*BRONZE_COLUMNS), DEDUP_TABLE)

    return (
        spans.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def stream_events_by_agent(
    spark: SparkSession,
    source_dir: str,
    counts_path: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of delivered spans per agent and arrival day.

    Every micro-batch emits the counts it changed (update mode) and they
    replace the stored counts of those keys.
    """
    ensure_table(spark, counts_path, AGENT_COUNTS_TABLE)
    spans = read_file_stream(spark, source_dir, BRONZE_SCHEMA, file_glob, max_files_per_trigger)
    counts = spans.groupBy("agent_name", arrival_date().alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_each_batch(spark, counts_path, AGENT_COUNTS_TABLE))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def refresh_conversations(
    bronze: DataFrame, batch: DataFrame, context_hours: int = 1, now: Column | None = None
) -> DataFrame:
    """Conversations of the traces in ``batch``, each from its spans in
    ``context_hours`` around its latest arrival hour that yields one.

    All arrival hours of a trace count, not only those of the batch: a late
    span can complete the conversation of an hour before it.  Every trace is
    rebuilt from its own rows alone, even if another has events of the same id,
    so the result does not depend on which traces share a batch.  Hours are found by
    trace id alone; whole spans are then read from those hours only.
    """
    traces = batch.select("trace_id").distinct()
    runs = (
        bronze.join(traces, "trace_id", "left_semi")
        .select("trace_id", arrival_hour_number().alias("_run"))
        .distinct()
        .checkpoint(eager=True)
    )
    hours = [r["_run"] for r in runs.select("_run").distinct().collect()]
    near = bronze.where(arrival_hour_number().isin(hours))
    return conversations_of_last_run(near, runs, context_hours, now, traces_apart=True)


def stream_silver_refresh(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    silver_path: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    context_hours: int = 1,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """After each Bronze micro-batch, rebuild and upsert the touched conversations.

    ``source_dir`` delivers new Bronze files; ``bronze_path`` is the Bronze
    table the context spans are read from.
    """
    ensure_table(spark, silver_path, SILVER)
    spans = read_file_stream(spark, source_dir, BRONZE_SCHEMA, file_glob, max_files_per_trigger)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        conversations = refresh_conversations(read_bronze(spark, bronze_path), batch, context_hours)
        upsert(spark, silver_path, conversations, SILVER)

    return (
        spans.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )
