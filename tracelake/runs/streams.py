"""Streaming jobs run to catch-up over the given tables, then read back.

Each starts its stream over the table's file in ``tables_dir``, waits until
every row present has been consumed, stops the stream and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tracelake.schemas import BRONZE_SCHEMA
from tracelake.session import prepare
from tracelake.sources.bronze import read_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import read_managed
from tracelake.sources.tables import read_table
from tracelake.streaming import bronze_streams, ingest_stream
from tracelake.streaming.control import await_rows, stop_all, table_glob

RAW_FILES = table_glob("raw_requests")
BRONZE_FILES = table_glob("bronze_spans")


def stream_requests_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw requests streamed into a new Bronze (60-second trigger), read back."""
    prepare(spark)
    work = new_work_dir(spark, "ingest-stream")
    total = read_table(spark, tables_dir, "raw_requests").count()
    queries = ingest_stream.stream_to_bronze(
        spark, tables_dir, f"{work}/bronze", f"{work}/rejects", f"{work}/checkpoints", file_glob=RAW_FILES
    )
    try:
        await_rows(queries, total)
    finally:
        stop_all(queries)
    try:
        return read_bronze(spark, f"{work}/bronze")
    except AnalysisException:
        # A stream that consumed no rows never created its sink folder.
        return spark.createDataFrame([], BRONZE_SCHEMA)


def stream_dedup_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze streamed through live dedup; the dedup table once caught up."""
    prepare(spark)
    work = new_work_dir(spark, "dedup-stream")
    path = f"{work}/bronze_deduplicated"
    q = bronze_streams.stream_dedup(spark, tables_dir, path, f"{work}/checkpoint", file_glob=BRONZE_FILES, trigger=None)
    q.awaitTermination()
    return read_managed(spark, path, bronze_streams.DEDUP_TABLE)


def stream_events_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-agent, per-arrival-day delivery counts once Bronze is consumed."""
    prepare(spark)
    work = new_work_dir(spark, "agent-counts")
    path = f"{work}/events_by_agent_day"
    q = bronze_streams.stream_events_by_agent(
        spark, tables_dir, path, f"{work}/checkpoint", file_glob=BRONZE_FILES, trigger=None
    )
    q.awaitTermination()
    return read_managed(spark, path, bronze_streams.AGENT_COUNTS_TABLE)


STREAM_EVENTS_BY_AGENT_SQL = """SELECT agent_name, make_date(year, month, day) AS arrival_date,
  count(*) AS events FROM bronze_spans GROUP BY agent_name, make_date(year, month, day)"""
