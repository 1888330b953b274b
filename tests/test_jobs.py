"""Hourly jobs, upserts and backfills on small made-up Bronze tables."""

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import CUSTOMER, USER_A, bronze_df, golden_rows, span_row
from tracelake.functions.times import parse_iso, utc_hour
from tracelake.operators import silver
from tracelake.plans import hourly_jobs
from tracelake.sources.bronze import write_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import DAILY, HOURLY, SILVER, read_managed, upsert, write_table


def _rows(df, drop=("processed_at",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_hour_of_times_with_fractions_and_offsets(spark):
    df = spark.createDataFrame(
        [("2026-05-17T10:00:00.123456Z",), ("2026-05-17T12:00:00+02:00",), ("2026-05-17T10:59:59",),
         ("2026-06-01T00:00:00.5Z",), ("2026-05-31T23:59:59.999999Z",), ("2026-02-30T00:00:00Z",),
         ("2026-05-17",), ("",)],
        "t string",
    )
    got = [r.h for r in df.select(utc_hour(parse_iso("t")).alias("h")).collect()]
    assert got[:5] == [dt.datetime(2026, 5, 17, 10)] * 3 + [dt.datetime(2026, 6, 1, 0), dt.datetime(2026, 5, 31, 23)]
    assert got[5:] == [None, None, None]


def test_two_roots_keep_the_later_one(spark):
    start = dt.datetime(2026, 5, 17, 10)
    rows = [
        span_row("r1", "t", "old-agent", "conversation", "conversation", start, 10, "ok", None, USER_A),
        span_row("r2", "t", "new-agent", "conversation", "conversation", start, 10, "ok", None, USER_A,
                 ingested=start + dt.timedelta(minutes=5)),
    ]
    got = silver.reconstruct_conversations(bronze_df(spark, rows)).collect()
    assert [r.agent_name for r in got] == ["new-agent"]


def test_equal_copies_tie_break_is_order_free(spark):
    start = dt.datetime(2026, 5, 17, 10)
    a = span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, 2, 0.1, "m"), USER_A)
    b = span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, 3, 0.1, "m"), USER_A)
    one = silver.dedup_latest(bronze_df(spark, [a, b])).collect()
    two = silver.dedup_latest(bronze_df(spark, [b, a]).repartition(3)).collect()
    assert one == two and one[0].llm_usage.output_tokens == 3


def _bronze_path(spark, rows):
    path = f"{new_work_dir(spark, 'test-bronze')}/bronze"
    write_bronze(bronze_df(spark, rows), path)
    return path


def test_context_hours_join_a_trace_across_the_hour(spark):
    root_start = dt.datetime(2026, 5, 17, 10, 59, 58)
    rows = [
        span_row("c1", "t", "agent", "llm_call", "x", root_start + dt.timedelta(milliseconds=100), 500, "ok",
                 (1, 1, 0.1, "m"), USER_A, arrival=dt.datetime(2026, 5, 17, 10, 59, 59)),
        span_row("r1", "t", "agent", "conversation", "conversation", root_start, 3000, "ok", None, USER_A,
                 arrival=dt.datetime(2026, 5, 17, 11, 0, 1)),
    ]
    bronze = _bronze_path(spark, rows)
    work = new_work_dir(spark, "test-context")
    hourly_jobs.bronze_to_silver_hour(spark, bronze, f"{work}/s1", dt.datetime(2026, 5, 17, 10), 1)
    got = read_managed(spark, f"{work}/s1", SILVER).collect()
    assert len(got) == 1 and got[0].llm_call_count == 1
    hourly_jobs.bronze_to_silver_hour(spark, bronze, f"{work}/s0", dt.datetime(2026, 5, 17, 10), 0)
    assert read_managed(spark, f"{work}/s0", SILVER).count() == 0


def test_upsert_moves_a_key_without_a_stale_copy(spark):
    path = f"{new_work_dir(spark, 'test-upsert')}/silver"
    base = silver.reconstruct_conversations(bronze_df(spark, golden_rows()))
    write_table(base, path, SILVER)
    moved = base.where(F.col("trace_id") == "t3").withColumn("agent_name", F.lit("Support-Bot "))
    moved = moved.withColumn("conversation_date", F.lit(dt.date(2026, 5, 18)))
    upsert(spark, path, moved, SILVER)
    after = read_managed(spark, path, SILVER)
    assert after.count() == 5
    assert [tuple(r) for r in after.where("trace_id = 't3'").select("agent_name").collect()] == [("Support-Bot ",)]
    # An agent named by empty text survives the partition folder round trip.
    renamed = base.where(F.col("trace_id") == "t4").withColumn("agent_name", F.lit(""))
    upsert(spark, path, renamed, SILVER)
    upsert(spark, path, renamed, SILVER)
    after = read_managed(spark, path, SILVER)
    assert after.count() == 5
    assert after.where("trace_id = 't4'").first().agent_name == ""


def test_gold_rerun_with_null_customer_changes_nothing(spark):
    start = dt.datetime(2026, 5, 17, 10)
    rows = [span_row("r", "t", "agent", "conversation", "conversation", start, 10, "ok", None, USER_A, customer=None)]
    conversations = silver.reconstruct_conversations(bronze_df(spark, rows))
    work = new_work_dir(spark, "test-gold")
    for _ in range(2):
        hourly_jobs.silver_to_gold_hour(spark, conversations, f"{work}/h", f"{work}/d", start)
    hourly = read_managed(spark, f"{work}/h", HOURLY).collect()
    daily = read_managed(spark, f"{work}/d", DAILY).collect()
    assert len(hourly) == 1 and hourly[0].customer_id is None and hourly[0].conversations == 1
    assert len(daily) == 1 and daily[0].conversations == 1


def test_empty_hour_writes_nothing(spark):
    conversations = silver.reconstruct_conversations(bronze_df(spark, golden_rows()))
    work = new_work_dir(spark, "test-empty")
    counts = hourly_jobs.silver_to_gold_hour(
        spark, conversations, f"{work}/h", f"{work}/d", dt.datetime(2026, 5, 17, 3)
    )
    assert counts.hourly_rows == 0
    assert read_managed(spark, f"{work}/h", HOURLY).count() == 0


def _spread_rows():
    """Traces whose spans land over several arrival hours, some roots late."""
    rows = []
    base = dt.datetime(2026, 5, 31, 20)
    for t in range(12):
        start = base + dt.timedelta(minutes=37 * t)
        root_arrival = start + dt.timedelta(hours=(t % 4))
        rows.append(span_row(f"r{t}", f"t{t}", f"agent-{t % 3}", "conversation", "conversation", start, 4000,
                             "error" if t % 5 == 0 else "ok", None, USER_A if t % 2 else None,
                             customer=None if t % 3 == 0 else CUSTOMER, arrival=root_arrival))
        for c in range(3):
            arrival = start + dt.timedelta(hours=c * (t % 3))
            rows.append(span_row(f"c{t}-{c}", f"t{t}", f"agent-{t % 3}", "llm_call", f"step{c}",
                                 start + dt.timedelta(milliseconds=10 + c), 100 * (c + 1), "ok",
                                 (10 * c, 5, 0.001 * c, "m"), USER_A, arrival=arrival))
    return rows


def test_backfill_equals_hour_by_hour(spark):
    bronze = _bronze_path(spark, _spread_rows())
    start, end = dt.datetime(2026, 5, 31, 21), dt.datetime(2026, 6, 1, 4)
    now = F.lit(dt.datetime(2026, 7, 1)).cast("timestamp")
    work = new_work_dir(spark, "test-backfill")
    hourly_jobs.backfill(spark, bronze, f"{work}/b/s", f"{work}/b/h", f"{work}/b/d", start, end, 1, now)
    # Hour by hour: Silver for every arrival hour, then Gold for every start hour written.
    h = start
    while h < end:
        hourly_jobs.bronze_to_silver_hour(spark, bronze, f"{work}/x/s", h, 1, now)
        h += dt.timedelta(hours=1)
    written = read_managed(spark, f"{work}/x/s", SILVER)
    hours = sorted({r.h for r in written.select(utc_hour("conversation_start").alias("h")).collect()})
    for hour in hours:
        hourly_jobs.silver_to_gold_hour(spark, written, f"{work}/x/h", f"{work}/x/d", hour, now)
    assert _rows(read_managed(spark, f"{work}/b/s", SILVER)) == _rows(written)
    assert _rows(read_managed(spark, f"{work}/b/h", HOURLY)) == _rows(read_managed(spark, f"{work}/x/h", HOURLY))
    assert _rows(read_managed(spark, f"{work}/b/d", DAILY)) == _rows(read_managed(spark, f"{work}/x/d", DAILY))
    # A second backfill changes nothing but the run time.
    hourly_jobs.backfill(spark, bronze, f"{work}/b/s", f"{work}/b/h", f"{work}/b/d", start, end, 1)
    assert _rows(read_managed(spark, f"{work}/b/h", HOURLY)) == _rows(read_managed(spark, f"{work}/x/h", HOURLY))


def test_hours_to_refresh_flags_earlier_start_hours(spark):
    bronze = bronze_df(spark, _spread_rows())
    start, end = dt.datetime(2026, 6, 1, 0), dt.datetime(2026, 6, 1, 4)
    got = hourly_jobs.hours_to_refresh(bronze, start, end).collect()
    assert got and any(r.before_range for r in got)
    assert all(r.before_range == (r.start_hour < start) for r in got)


def test_hourly_silver_job_reports_stage_counts(spark):
    bronze = _bronze_path(spark, golden_rows())
    work = new_work_dir(spark, "test-stages")
    counts = hourly_jobs.bronze_to_silver_hour(spark, bronze, f"{work}/s", dt.datetime(2026, 5, 17, 10), 1)
    stages = counts.stages
    # Trace t7 arrives in hour 11 only, so it is not among the traces read.
    assert stages["rows_loaded"] == 12 and stages["rows_malformed"] == 1
    assert stages["rows_unique"] == 10 and stages["conversations"] == 4 == counts.conversations
    assert stages["traces_without_root"] == 1


def test_retention_tiers_and_rows_to_keep(spark):
    from tracelake.operators.contract import retention_tiers

    as_of = dt.date(2026, 6, 30)
    rows = []
    for i, age in enumerate([29, 30, 364, 365, -3]):
        arrival = dt.datetime.combine(as_of - dt.timedelta(days=age), dt.time(5))
        rows.append(span_row(f"e{i}", "t", "agent", "llm_call", "x", arrival, 10, "ok", None, USER_A, arrival=arrival))
    report, keep = retention_tiers(bronze_df(spark, rows), as_of)
    got = {r.tier: (r.partitions, r.row_count) for r in report.collect()}
    assert got == {"hot": (2, 2), "archive": (2, 2), "expired": (1, 1)}
    assert sorted(r.event_id for r in keep.collect()) == ["e0", "e1", "e2", "e4"]


def test_replacing_an_hour_removes_groups_that_moved_away(spark):
    start = dt.datetime(2026, 5, 17, 10)
    rows = [
        span_row("r1", "t1", "old-agent", "conversation", "conversation", start, 10, "ok", None, USER_A),
        span_row("r2", "t2", "agent", "conversation", "conversation", start, 10, "ok", None, USER_A),
        span_row("r3", "t3", "old-agent", "conversation", "conversation", start + dt.timedelta(days=1), 10, "ok",
                 None, USER_A),
    ]
    before = silver.reconstruct_conversations(bronze_df(spark, rows))
    after = before.withColumn("agent_name", F.when(F.col("trace_id") == "t1", "agent").otherwise(F.col("agent_name")))
    work = new_work_dir(spark, "test-replace")
    hourly, daily = f"{work}/h", f"{work}/d"
    for hour in (start, start + dt.timedelta(days=1)):
        hourly_jobs.silver_to_gold_hour(spark, before, hourly, daily, hour)

    def groups(path, spec, bucket):
        return sorted((r.agent_name, r[bucket].day, r.conversations) for r in read_managed(spark, path, spec).collect())

    hourly_jobs.silver_to_gold_hour(spark, after, hourly, daily, start)
    assert groups(hourly, HOURLY, "hour_bucket") == [("agent", 17, 2), ("old-agent", 17, 1), ("old-agent", 18, 1)]
    for _ in range(2):
        hourly_jobs.silver_to_gold_hour(spark, after, hourly, daily, start, replace_range=True)
        assert groups(hourly, HOURLY, "hour_bucket") == [("agent", 17, 2), ("old-agent", 18, 1)]
        assert groups(daily, DAILY, "day_bucket") == [("agent", 17, 2), ("old-agent", 18, 1)]
    # An hour that lost all its conversations disappears as well.
    empty = after.where("trace_id = 't3'")
    hourly_jobs.silver_to_gold_hour(spark, empty, hourly, daily, start, replace_range=True)
    assert groups(hourly, HOURLY, "hour_bucket") == [("old-agent", 18, 1)] == groups(daily, DAILY, "day_bucket")


def test_backfill_can_replace_gold(spark):
    bronze = _bronze_path(spark, _spread_rows())
    work = new_work_dir(spark, "test-backfill-replace")
    paths = [f"{work}/{t}" for t in ("s", "h", "d")]
    span = (dt.datetime(2026, 5, 31, 21), dt.datetime(2026, 6, 1, 4))
    hourly_jobs.backfill(spark, bronze, *paths, *span)
    want = _rows(read_managed(spark, paths[1], HOURLY)), _rows(read_managed(spark, paths[2], DAILY))
    # A group that no conversation backs.
    gone = read_managed(spark, paths[1], HOURLY).limit(1).withColumn("customer_id", F.lit("moved"))
    upsert(spark, paths[1], gone, HOURLY)
    hourly_jobs.backfill(spark, bronze, *paths, *span, replace_range=True)
    assert (_rows(read_managed(spark, paths[1], HOURLY)), _rows(read_managed(spark, paths[2], DAILY))) == want


def test_stored_layers_answer_sql(spark):
    from tracelake.sources.sql_views import open_warehouse

    bronze = _bronze_path(spark, golden_rows())
    work = new_work_dir(spark, "test-views")
    paths = [f"{work}/{t}" for t in ("s", "h", "d")]
    hourly_jobs.backfill(spark, bronze, *paths, dt.datetime(2026, 5, 17, 10), dt.datetime(2026, 5, 17, 12))
    open_warehouse(spark, bronze, *paths)
    assert spark.sql("SELECT count(*) FROM bronze_events").first()[0] == len(golden_rows())
    counts = {
        spark.sql(f"SELECT {total} FROM {view}").first()[0]
        for total, view in (("count(*)", "silver_conversations"), ("sum(conversations)", "gold_agent_hourly"),
                            ("sum(conversations)", "gold_daily_summary"))
    }
    assert counts == {5}
