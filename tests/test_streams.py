"""Streams stopped and restarted between micro-batches lose and repeat nothing."""

import datetime as dt
import time
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import USER_A, bronze_df, span_row
from tracelake.operators import silver
from tracelake.plans.ingest_job import split_for_bronze
from tracelake.schemas import BRONZE_SCHEMA, RAW_REQUEST_SCHEMA
from tracelake.sources.bronze import read_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import SILVER, read_managed, upsert
from tracelake.streaming import bronze_streams, ingest_stream
from tracelake.streaming.control import await_rows, stop_all


def _split_files(df, folder, n):
    """Write ``df`` as ``n`` files, one per slice of arrival order."""
    for i in range(n):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_survives_restart(spark):
    raw = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(data_dir("odd") + "/raw_requests.parquet")
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/landing"
    _split_files(raw.withColumn("_slice", F.ntile(3).over(Window.orderBy("arrival_ts")) - 1), src, 3)
    total = raw.count()
    args = (spark, src, f"{work}/bronze", f"{work}/rejects", f"{work}/ckpt")
    first = ingest_stream.stream_to_bronze(*args, max_files_per_trigger=1, trigger="1 second")
    # Stop after the first micro-batch, then resume from the checkpoint.
    await_rows(first, 1)
    stop_all(first)
    second = ingest_stream.stream_to_bronze(*args, max_files_per_trigger=1, trigger="1 second")
    t0 = time.monotonic()
    while time.monotonic() - t0 < 300:
        landed = spark.read.schema(BRONZE_SCHEMA).parquet(f"{work}/bronze").count()
        if landed + spark.read.parquet(f"{work}/rejects").count() >= total:
            break
        time.sleep(1)
    stop_all(second)
    want_landed, want_rejects = split_for_bronze(raw)
    got = sorted(map(str, read_bronze(spark, f"{work}/bronze").collect()))
    assert got == sorted(map(str, want_landed.collect()))
    assert spark.read.parquet(f"{work}/rejects").count() == want_rejects.count()


def test_stream_dedup_takes_a_later_copy_from_a_later_batch(spark):
    start = dt.datetime(2026, 5, 17, 10)
    early = span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, 2, 0.1, "m"), USER_A)
    late = span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, 3, 0.1, "m"), USER_A,
                    ingested=start + dt.timedelta(hours=2), arrival=start + dt.timedelta(hours=2))
    other = span_row("f", "t", "agent", "conversation", "conversation", start, 10, "ok", None, USER_A)
    work = new_work_dir(spark, "test-dedup-stream")
    src = f"{work}/bronze-files"
    bronze_df(spark, [early, other]).coalesce(1).write.parquet(src)
    args = (spark, src, f"{work}/dedup", f"{work}/ckpt")
    q = bronze_streams.stream_dedup(*args, trigger="1 second")
    await_rows([q], 2)
    stop_all([q])
    bronze_df(spark, [late]).coalesce(1).write.mode("append").parquet(src)
    q = bronze_streams.stream_dedup(*args, trigger="1 second")
    await_rows([q], 1)
    stop_all([q])
    got = read_managed(spark, f"{work}/dedup", bronze_streams.DEDUP_TABLE)
    want = silver.clean_spans(bronze_df(spark, [early, other, late]))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert got.where("event_id = 'e'").first().llm_usage.output_tokens == 3


def test_stream_dedup_replaces_a_copy_of_another_day(spark):
    start = dt.datetime(2026, 5, 17, 23)
    copies = [
        span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, tokens, 0.1, "m"), USER_A,
                 ingested=start + dt.timedelta(hours=hours))
        for tokens, hours in ((2, 0), (3, 2))
    ]
    work = new_work_dir(spark, "test-dedup-days")
    for copy in copies:
        bronze_df(spark, [copy]).coalesce(1).write.mode("append").parquet(f"{work}/files")
        bronze_streams.stream_dedup(
            spark, f"{work}/files", f"{work}/dedup", f"{work}/ckpt", trigger=None
        ).awaitTermination()
    got = read_managed(spark, f"{work}/dedup", bronze_streams.DEDUP_TABLE).collect()
    assert [(r.event_id, r.day, r.llm_usage.output_tokens) for r in got] == [("e", 18, 3)]


def test_stream_counts_are_replaced_by_later_batches(spark):
    start = dt.datetime(2026, 5, 17, 10)
    work = new_work_dir(spark, "test-agent-counts")
    for agents in (["a", "b", None], ["a", None]):
        rows = [span_row(f"e{n}", "t", a, "llm_call", "x", start, 10, "ok", None, USER_A) for n, a in enumerate(agents)]
        bronze_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/files")
        bronze_streams.stream_events_by_agent(
            spark, f"{work}/files", f"{work}/counts", f"{work}/ckpt", trigger=None
        ).awaitTermination()
    got = read_managed(spark, f"{work}/counts", bronze_streams.AGENT_COUNTS_TABLE).collect()
    assert {(r.agent_name, r.events) for r in got} == {("a", 2), ("b", 1), (None, 2)} and len(got) == 3


def test_stream_silver_keeps_the_last_hour_with_a_conversation(spark):
    start = dt.datetime(2026, 5, 17, 9)

    def span(event, trace, kind, hours):
        usage = (1, 1, 0.1, "m") if kind == "llm_call" else None
        return span_row(event, trace, "agent", kind, event, start, 10, "ok", usage, USER_A,
                        ingested=start + dt.timedelta(hours=hours))

    batches = [
        # "far" gets its root together with a straggler five hours later.
        [span("root", "far", "conversation", 0), span("late", "far", "llm_call", 5),
         span("root2", "near", "conversation", 0), span("one", "near", "llm_call", 1)],
        # The hour of "two" sees no root, but the hour before it sees both.
        [span("two", "near", "llm_call", 2)],
    ]
    work = new_work_dir(spark, "test-silver-stream")
    for rows in batches:
        bronze_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/files")
        bronze_streams.stream_silver_refresh(
            spark, f"{work}/files", f"{work}/files", f"{work}/silver", f"{work}/ckpt", trigger=None
        ).awaitTermination()
    got = read_managed(spark, f"{work}/silver", SILVER).collect()
    assert sorted((r.trace_id, r.llm_call_count) for r in got) == [("far", None), ("near", 2)]


@pytest.mark.parametrize("batches", [1, 2])
def test_stream_silver_keeps_traces_apart_that_share_event_ids(spark, batches):
    start = dt.datetime(2026, 5, 17, 9)

    def span(event, trace, kind, minute):
        usage = (1, minute, 0.1, "m") if kind == "llm_call" else None
        return span_row(event, trace, "agent", kind, event, start, 10, "ok", usage, USER_A,
                        ingested=start + dt.timedelta(minutes=minute))

    rows = [span("root", "a", "conversation", 1), span("call", "a", "llm_call", 2),
            span("root", "b", "conversation", 3), span("call", "b", "llm_call", 4), span("call", "b", "llm_call", 5)]
    work = new_work_dir(spark, "test-shared-ids")
    for part in [rows] if batches == 1 else [rows[:2], rows[2:]]:
        bronze_df(spark, part).coalesce(1).write.mode("append").parquet(f"{work}/files")
        bronze_streams.stream_silver_refresh(
            spark, f"{work}/files", f"{work}/files", f"{work}/silver", f"{work}/ckpt", trigger=None
        ).awaitTermination()
    got = read_managed(spark, f"{work}/silver", SILVER).collect()
    assert sorted((r.trace_id, r.llm_call_count, r.output_tokens) for r in got) == [("a", 1, 2), ("b", 1, 5)]


def test_upsert_creates_only_an_absent_table(spark):
    path = f"{new_work_dir(spark, 'test-absent')}/counts"
    row = spark.createDataFrame([("a", dt.date(2026, 5, 17), 1)], bronze_streams.AGENT_COUNTS_TABLE.schema)
    upsert(spark, path, row, bronze_streams.AGENT_COUNTS_TABLE)
    with pytest.raises(AnalysisException):
        upsert(spark, path, row, replace(bronze_streams.AGENT_COUNTS_TABLE, always_set="unknown"))
    assert spark.read.parquet(path).count() == 1


def test_registered_streams_equal_their_batch_forms(spark):
    from tracelake.runs import ingest, streams, warehouse

    tables = data_dir("odd")

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(streams.stream_dedup_spans(spark, tables)) == rows(warehouse.dedup_spans(spark, tables))
    assert rows(streams.stream_requests_to_bronze(spark, tables)) == rows(
        ingest.ingest_requests_to_bronze(spark, tables)
    )
