"""Time, depth, path and trend reports against counting by hand, and alerts over split streams."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_views
from tests.conftest import data_dir
from tests.golden import DAY, USER_A, bronze_df, iso, span_row
from tracelake.operators import analytics, gold, paths, silver, timing, trends
from tracelake.operators.enrich import KIND_RANK
from tracelake.plans import full_run
from tracelake.runs import insights
from tracelake.schemas import RAW_REQUEST_SCHEMA
from tracelake.sources.bronze import read_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import DAILY, HOURLY, SILVER, read_managed
from tracelake.sources.tables import read_table
from tracelake.streaming import alerts


@pytest.fixture
def many_tasks(spark):
    """Small data in many tasks, so that groups are cut between them."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def made_up_span(event, trace, agent, kind, start_us, end_us, span_id=None):
    row = list(span_row(event, trace, agent, kind, "x", DAY + dt.timedelta(microseconds=start_us), 0, "ok", None, USER_A, span_id=span_id))
    row[9] = iso(DAY + dt.timedelta(microseconds=end_us))
    return tuple(row)


def test_latency_counts_every_microsecond(spark, many_tasks):
    dice = random.Random(3)
    rows, want = [], defaultdict(lambda: [0, 0, 0, 0, 0])
    for t in range(12):
        agent, start, end = f"agent {t % 2}", dice.randrange(2000), dice.randrange(2000, 6000)
        rows.append(made_up_span(f"root {t}", f"t{t}", agent, "conversation", start, end))
        busy = {"llm_call": set(), "tool_call": set(), "other": set()}
        for n in range(40 if t == 0 else 3):
            a, b = dice.randrange(7000), dice.randrange(7000)
            kind = dice.choice(list(busy))
            rows.append(made_up_span(f"{t}-{n}", f"t{t}", "whoever", kind, a, max(a, b) if n % 9 else b))
            busy[kind] |= set(range(max(a, start), min(b, end)))
        llm, tool = busy["llm_call"], busy["tool_call"]
        for k, value in enumerate((1, end - start, len(llm), len(tool), end - start - len(llm | tool))):
            want[agent][k] += value
    rows.append(made_up_span("r", "backwards", "agent 0", "conversation", 9, 3))
    rows.append(made_up_span("c", "no root", "agent 0", "llm_call", 3, 9))
    got = {r[0]: tuple(r)[1:] for r in timing.latency_breakdown(bronze_df(spark, rows)).collect()}
    assert got == {a: (n, *(us // 1000 for us in times)) for a, (n, *times) in want.items()}


def test_latency_of_a_conversation_without_calls(spark):
    rows = [made_up_span("r", "t", "a", "conversation", 0, 5000)]
    assert [tuple(r) for r in timing.latency_breakdown(bronze_df(spark, rows)).collect()] == [("a", 1, 5, 0, 0, 5)]


def test_calls_that_meet_do_not_overlap(spark):
    rows = [made_up_span(str(n), "t", "a", "llm_call", *times) for n, times in enumerate([(0, 5), (5, 9), (5, 6), (7, 7), (8, 2)])]
    got = timing.peak_llm_concurrency(bronze_df(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("a", DAY.date(), 2, DAY + dt.timedelta(microseconds=5))]


def plain_depths(spans):
    """Depth of each span of one trace; ``spans`` are (start, end, kind, span_id, event, agent)."""
    order = sorted(spans, key=lambda s: (s[0], -s[1], KIND_RANK.index(s[2]) if s[2] in KIND_RANK else 9, s[2], s[3], s[4]))
    depths = []
    for n, span in enumerate(order):
        enclosing = [m for m in range(n) if order[m][1] >= span[1]]
        depths.append(depths[enclosing[-1]] + 1 if enclosing else 1)
    return max(depths), order[0][5]


def test_depth_of_traces_cut_between_tasks(spark, many_tasks):
    dice = random.Random(8)
    traces = {f"t{t}": [] for t in range(9)}
    for n in range(400):
        start = dice.randrange(300)
        traces[f"t{dice.choice([0, 0, 0, 0, *range(1, 9)])}"].append(
            (start, start + dice.randrange(60), dice.choice([*KIND_RANK, "retrieval"]), f"s{n % 7}", f"e{n}", f"agent {n % 3}")
        )
    traces["deep"] = [(n, 1000 - n, "agent_run", "same", f"d{n}", "deep agent") for n in range(300)]
    traces["deep"] += [(2000, 2001, "tool_call", "same", "d-last", "deep agent")]
    rows = [made_up_span(e, t, agent, kind, a, b, s) for t, spans in traces.items() for a, b, kind, s, e, agent in spans]
    want = defaultdict(list)
    for spans in traces.values():
        depth, agent = plain_depths(spans)
        want[agent, depth].append(len(spans))
    got = paths.trace_depth_report(bronze_df(spark, rows + rows[:50])).collect()
    assert {(r.agent_name, r.depth): (r.traces, r.max_spans) for r in got} == {k: (len(v), max(v)) for k, v in want.items()}
    assert ("deep agent", 300) in want


def test_a_loop_is_found_at_any_length(spark):
    rows = []
    for t in range(3):
        rows.append(span_row(f"r{t}", f"t{t}", "a", "conversation", "c", DAY, 10, "error" if t else "ok", None, USER_A))
        for n in range(15 if t < 2 else 1):
            rows.append(span_row(f"{t}-{n}", f"t{t}", "a", "tool_call", "again", DAY + dt.timedelta(seconds=n), 10, "ok", None, USER_A))
    got = {len(r.steps): (set(r.steps), r.conversations, r.failed_conversations) for r in paths.frequent_step_paths(bronze_df(spark, rows)).collect()}
    assert got == {n: ({"again"}, 2, 1) for n in range(2, 16)}


def test_period_summary_is_close_to_exact(spark):
    snapshot = [tuple(r) for r in read_table(spark, data_dir("sf0.1"), "silver_snapshot").select(
        "agent_name", "conversation_start", "user_id_hashed", "conversation_duration_ms").collect()]
    groups = defaultdict(list)
    for agent, start, user, ms in snapshot:
        day = start.date()
        for period, first in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            groups[agent, period, first].append((user, ms))
    rows = insights.gold_period_summary(spark, data_dir("sf0.1")).collect()
    assert {(r.agent_name, r.period, r.period_start) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        own = groups[r.agent_name, r.period, r.period_start]
        users = len({u for u, _ in own if u is not None})
        assert r.conversations == len(own) and abs(r.unique_users - users) <= max(1, 0.05 * users)
        times = sorted(ms for _, ms in own if ms is not None)
        for p in (50, 95, 99):
            got = r[f"latency_p{p}_ms"]
            if not times:
                assert got is None
                continue
            rank = math.ceil(p * len(times) / 100)
            places = [n for n, ms in enumerate(times, 1) if ms == got]
            assert places and min(abs(n - rank) for n in places) <= max(1, 0.02 * len(times))


def test_cost_shift_is_found_and_steady_cost_is_not(spark):
    rows = [("up", DAY + dt.timedelta(days=n), 1.0 if n < 12 else 3.0) for n in range(20)]
    rows += [("flat", DAY + dt.timedelta(days=n), 0.5) for n in range(9)] + [("once", DAY, 1.0), ("up", DAY, None)]
    rows += [("spike", DAY + dt.timedelta(days=n), 50.0 if n == 9 else 1.0) for n in range(20)]
    silver_rows = spark.createDataFrame(rows, "agent_name string, conversation_start timestamp, total_cost_usd double")
    got = {r.agent_name: r for r in trends.cost_level_shifts(silver_rows).collect()}
    assert set(got) == {"up", "flat", "spike"} and [got[a].shifted for a in ("up", "flat", "spike")] == [True, False, False]
    assert (got["up"].change_date, got["up"].mean_before, got["up"].mean_after) == (DAY.date() + dt.timedelta(days=12), 1.0, 3.0)
    assert got["flat"].score is None and got["flat"].change_date is None


def test_small_user_counts_are_exact(spark):
    users = spark.range(9 * 3000).selectExpr(
        "concat('agent ', id % 3000) AS agent_name", "'c' AS customer_id", "timestamp'2026-05-17 10:00' AS conversation_start",
        "sha2(string(id), 256) AS user_id_hashed",
    )
    assert analytics.unique_users_hourly_approx(users).where("approx_unique_users <> 9").count() == 0


def gold_rows(df):
    return sorted(map(str, df.drop("processed_at", "bucket_date").collect()))


def test_requests_to_gold_runs_twice_with_the_same_result(spark):
    raw = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(data_dir("odd") + "/raw_requests.parquet")
    work = new_work_dir(spark, "test-full-run")
    tables = [f"{work}/{name}" for name in ("bronze", "rejects", "silver", "hourly", "daily")]
    first = full_run.requests_to_gold(spark, raw, *tables)
    hourly, daily = gold_rows(read_managed(spark, tables[3], HOURLY)), gold_rows(read_managed(spark, tables[4], DAILY))
    expected = gold.hourly_rollup(silver.reconstruct_conversations(read_bronze(spark, tables[0])))
    assert hourly == gold_rows(expected) and daily == gold_rows(gold.daily_rollup(expected))
    assert first["requests_read"] == first["requests_landed"] + first["requests_rejected"] == raw.count()
    assert (first["silver_written"], first["hourly_rows"], first["daily_rows"]) == (
        read_managed(spark, tables[2], SILVER).count(), len(hourly), len(daily))
    second = full_run.requests_to_gold(spark, raw, *tables)
    assert second["rows_loaded"] == 2 * first["rows_loaded"] and second["silver_written"] == first["silver_written"]
    assert gold_rows(read_managed(spark, tables[3], HOURLY)) == hourly
    assert gold_rows(read_managed(spark, tables[4], DAILY)) == daily


def test_alerts_do_not_depend_on_micro_batches(spark):
    bronze = read_table(spark, data_dir("odd"), "bronze_spans")
    work = new_work_dir(spark, "test-alerts")
    # Copies of an event meet in different micro-batches, in any order, across a restart.
    dealt = bronze.withColumn("_slice", F.ntile(3).over(Window.orderBy(F.xxhash64(*[c for c in bronze.columns if c != "event_id"]))))
    dealt = dealt.checkpoint()
    for n in (1, 2, 3):
        dealt.where(F.col("_slice") == n).drop("_slice").coalesce(1).write.mode("append").parquet(f"{work}/files")
        alerts.stream_failure_alerts(
            spark, f"{work}/files", f"{work}/calls", f"{work}/alerts", f"{work}/ckpt", trigger=None
        ).awaitTermination()
    got = read_managed(spark, f"{work}/alerts", alerts.ALERTS_TABLE).drop("start_date")
    assert_same(got, duck_views(data_dir("odd")), insights.STREAM_FAILURE_ALERTS_SQL)


def test_a_later_copy_withdraws_an_alert(spark):
    work = new_work_dir(spark, "test-withdrawn")
    start = DAY.replace(hour=10)

    def call(event, status, hours=0, begin=start, kind="llm_call"):
        return span_row(event, "t", "a", kind, "x", begin, 10, status, None, USER_A, ingested=start + dt.timedelta(hours=hours))

    steps = [
        ([call("e1", "error"), call("e2", "error"), call("e3", "timeout")], [(10, 3, 2, True)]),
        ([call("e2", "ok", hours=30)], [(10, 3, 1, False)]),
        # Moved to the day before, then no call at all.
        ([call("e1", "error", 31, start - dt.timedelta(hours=11))], [(10, 2, 0, False), (23, 1, 1, False)]),
        ([call("e1", "error", 32, kind="tool_call")], [(10, 2, 0, False)]),
    ]
    for rows, want in steps:
        bronze_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/files")
        alerts.stream_failure_alerts(
            spark, f"{work}/files", f"{work}/calls", f"{work}/alerts", f"{work}/ckpt", trigger=None
        ).awaitTermination()
        got = read_managed(spark, f"{work}/alerts", alerts.ALERTS_TABLE).collect()
        assert sorted((r.hour_bucket.hour, r.calls, r.failures, r.alert) for r in got) == want
