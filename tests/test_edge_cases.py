"""Small made-up inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import USER_A, bronze_df, span_row
from tracelake.functions.json_body import json_type
from tracelake.functions.times import parse_iso
from tracelake.operators.analytics import cost_spike_alerts
from tracelake.operators.enrich import propagate_errors
from tracelake.plans import hourly_jobs
from tracelake.runs import streams
from tracelake.schemas import SILVER_SCHEMA
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import SILVER, read_managed

TEN = dt.datetime(2026, 5, 17, 10, 5)


def hours(n):
    return dt.timedelta(hours=n)


def silver_after(spark, rows):
    """Silver after hour-by-hour runs, and as the backfill builds it."""
    now = F.lit(dt.datetime(2026, 7, 1)).cast("timestamp")
    work = new_work_dir(spark, "test-edge")
    bronze = bronze_df(spark, rows)
    bronze.write.partitionBy("year", "month", "day", "hour").parquet(f"{work}/bronze")
    start, end = dt.datetime(2026, 5, 17, 10), dt.datetime(2026, 5, 17, 13)
    for n in range(3):
        hourly_jobs.bronze_to_silver_hour(spark, f"{work}/bronze", f"{work}/silver", start + hours(n), 1, now)
    by_hour = read_managed(spark, f"{work}/silver", SILVER)
    at_once = hourly_jobs.backfill_conversations(bronze, start, end, 1, now).select(*by_hour.columns)
    return sorted(map(str, by_hour.collect())), sorted(map(str, at_once.collect()))


def test_backfill_keeps_a_conversation_whose_root_is_later_redelivered_broken(spark):
    root = span_row("r", "t", "a", "conversation", "conversation", TEN, 10, "ok", None, USER_A)
    call = span_row("c", "t", "a", "llm_call", "x", TEN, 10, "ok", (1, 2, 0.1, "m"), USER_A, arrival=TEN + hours(1))
    broken = list(span_row("r", "t", "a", "conversation", "conversation", TEN, 10, "ok", None, USER_A, ingested=TEN + hours(2)))
    broken[8] = "no time"
    by_hour, at_once = silver_after(spark, [root, call, tuple(broken)])
    assert at_once == by_hour and len(by_hour) == 1


def test_backfill_of_an_event_id_shared_by_two_traces(spark):
    rows = [
        span_row("r1", "t1", "a", "conversation", "conversation", TEN, 10, "ok", None, USER_A),
        span_row("r2", "t2", "a", "conversation", "conversation", TEN, 10, "ok", None, USER_A, arrival=TEN + hours(2)),
        span_row("c", "t1", "a", "llm_call", "x", TEN, 10, "ok", (1, 2, 0.1, "m"), USER_A),
        span_row("c", "t2", "a", "llm_call", "y", TEN, 10, "ok", (3, 4, 0.1, "m"), USER_A, ingested=TEN + hours(2)),
    ]
    by_hour, at_once = silver_after(spark, rows)
    assert at_once == by_hour and len(by_hour) == 2


def conversations(spark, costs):
    """One conversation of agent ``a`` per hour with the given costs."""
    names = SILVER_SCHEMA.fieldNames()
    rows = []
    for n, cost in enumerate(costs):
        values = {"trace_id": str(n), "agent_name": "a", "conversation_start": TEN + hours(n), "total_cost_usd": cost}
        rows.append(tuple(values.get(c) for c in names))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


# The last hour against the 24 before it; missing hours cost 0, so 0.1 and 23 zeros do deviate.
@pytest.mark.parametrize("costs,alerts", [([0.1] * 24 + [0.15], 0), ([0.1] * 23 + [0.2, 5.0], 1), ([0.0] * 30, 0)])
def test_equal_costs_are_no_spike(spark, costs, alerts):
    last = TEN + hours(len(costs) - 1)
    found = cost_spike_alerts(conversations(spark, costs)).where(F.col("hour_bucket") == F.date_trunc("hour", F.lit(last)))
    assert found.count() == alerts


def test_json_types_of_numbers(spark):
    texts = {"5": "integer", "5.0": "number", "5.5": "number", "-1e2": "number", "9" * 20: "integer", '"5"': "string"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_type(F.try_parse_json("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_times_with_many_fraction_digits(spark):
    row = spark.createDataFrame([("2026-05-17T10:05:00.123456789012Z",)], "t string").select(parse_iso("t")).first()
    assert row[0] == TEN.replace(microsecond=123456)


def test_errors_climb_chains_and_cycles(spark):
    def span(n, parent, status="ok"):
        return span_row(f"e{n}", "t", "a", "agent_run", "x", TEN, 10, status, None, USER_A, span_id=f"s{n}", parent=parent)

    chain = [span(n, f"s{n - 1}" if n else None, "error" if n == 7 else "ok") for n in range(9)]
    cycle = [span(20, "s21"), span(21, "s22"), span(22, "s20", "error"), span(30, None)]
    rows = propagate_errors(bronze_df(spark, chain + cycle)).collect()
    failed = {r["event_id"] for r in rows if r["status"] == "error"}
    assert failed == {f"e{n}" for n in range(8)} | {"e20", "e21", "e22"}


def test_streams_read_tables_stored_in_any_way(spark):
    """One file, several part files and partition folders give the same counts."""
    bronze = spark.read.parquet(data_dir("odd") + "/bronze_spans.parquet")
    work = new_work_dir(spark, "test-layouts")
    bronze.repartition(3).write.parquet(f"{work}/parts/bronze_spans.parquet")
    bronze.write.partitionBy("year", "month", "day", "hour").parquet(f"{work}/folders/bronze_spans.parquet")
    results = []
    for tables in (data_dir("odd"), f"{work}/parts", f"{work}/folders"):
        results.append(sorted(map(str, streams.stream_events_by_agent(spark, tables).collect())))
        results.append(sorted(map(str, streams.stream_dedup_spans(spark, tables).collect())))
    assert results[0] == results[2] == results[4] and results[0]
    assert results[1] == results[3] == results[5] and results[1]
