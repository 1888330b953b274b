"""Continuous ingest of raw request bodies into Bronze and rejects.

The same narrow decode, gate and conversion as the batch ingest runs on each
micro-batch.  Each output is a file sink with its own checkpoint, which
gives exactly-once output across stops and restarts.  No watermark is set:
Bronze keeps late rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.plans.ingest_job import REJECT_PARTITIONS, split_for_bronze
from tracelake.schemas import ARRIVAL_COLUMNS, RAW_REQUEST_SCHEMA
from tracelake.sources.bronze import write_bronze
from tracelake.streaming.control import DEFAULT_TRIGGER, read_file_stream


def _file_sink(df: DataFrame, path: str, checkpoint: str, partitions: list[str], trigger: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("compression", "gzip")
        .partitionBy(*partitions)
        .trigger(processingTime=trigger)
        .start()
    )


def stream_to_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the Bronze and rejects sinks over raw request files; returns both queries.

    Restarting with the same ``checkpoint_dir`` resumes where the previous
    run committed, so no row is lost or written twice.
    """
    raw = read_file_stream(spark, source_dir, RAW_REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    landed, rejects = split_for_bronze(raw)
    return [
        _file_sink(landed, bronze_path, f"{checkpoint_dir}/bronze", ARRIVAL_COLUMNS, trigger),
        _file_sink(rejects, rejects_path, f"{checkpoint_dir}/rejects", REJECT_PARTITIONS, trigger),
    ]


def replay_to_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    start: datetime,
    end: datetime,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Re-ingest retained requests that arrived in [start, end) into Bronze.

    Runs from a fresh checkpoint with an ``availableNow`` trigger and
    appends each micro-batch to the existing Bronze folder (never
    overwrites).  Delivery is at-least-once; deduplication downstream
    absorbs the repeats, since they share event id and ingest time.
    """
    raw = read_file_stream(spark, source_dir, RAW_REQUEST_SCHEMA, file_glob).where(
        (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        landed, _ = split_for_bronze(batch)
        write_bronze(landed, bronze_path)

    return (
        raw.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
