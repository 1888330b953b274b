"""The hourly Silver and Gold jobs, and backfills over ranges of hours.

Three clocks meet here: Bronze is partitioned by *arrival* hour, Gold buckets
by conversation *start* hour, and ``processed_at`` stamps the *run* time.

* :func:`bronze_to_silver_hour` rebuilds the conversations of traces seen in
  one arrival hour, reading their spans from ``context_hours`` either side
  (a trace's spans can straddle the hour), and upserts them into Silver.
* :func:`silver_to_gold_hour` rolls one start hour of Silver up, upserts the
  hourly rows, then rebuilds that whole day's summary from the hourly table.
* :func:`backfill` reaches the state of running the first job for every
  arrival hour of a range in order, then the second for every start hour
  those runs wrote, in one distributed pass instead of a driver loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.times import arrival_hour, utc_hour
from tracelake.operators import gold, silver
from tracelake.plans import audit
from tracelake.sources.bronze import hour_predicate, range_predicate, read_bronze
from tracelake.sources.table_store import (
    DAILY,
    HOURLY,
    SILVER,
    distinct_dates,
    ensure_table,
    on_dates,
    read_managed,
    replace_rows,
    upsert,
)


@dataclass
class RunCounts:
    """What one run read and wrote; ``conversations`` is Silver rows upserted."""

    rows_loaded: int
    conversations: int
    hourly_rows: int = 0
    daily_rows: int = 0
    stages: dict[str, int] = field(default_factory=dict)


def spans_of_traces(bronze: DataFrame, traces: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The spans of ``traces`` that arrived in [start, end)."""
    return bronze.where(range_predicate(start, end)).join(traces, "trace_id", "left_semi")


def bronze_to_silver_hour(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    hour: datetime,
    context_hours: int = 1,
    now: Column | None = None,
) -> RunCounts:
    """Rebuild and upsert the conversations of traces seen in one arrival hour.

    Returns the run's counts, with the audit's stage counts over the span
    rows it read.
    """
    ensure_table(spark, silver_path, SILVER)
    bronze = read_bronze(spark, bronze_path)
    traces = bronze.where(hour_predicate(hour)).select("trace_id").distinct()
    ctx = timedelta(hours=context_hours)
    rows = spans_of_traces(bronze, traces, hour - ctx, hour + timedelta(hours=1) + ctx)
    clean = audit.spans_for_silver(rows)
    stages = audit.stage_counts(rows, clean, include_gold=False).first().asDict()
    written = upsert(spark, silver_path, silver.conversations_from_clean(clean, now), SILVER)
    return RunCounts(rows_loaded=stages["rows_loaded"], conversations=written, stages=stages)


def _stamp(df: DataFrame, now: Column | None) -> DataFrame:
    return df.withColumn("processed_at", now if now is not None else F.current_timestamp())


def refresh_gold(
    spark: SparkSession,
    silver_rows: DataFrame,
    hourly_path: str,
    daily_path: str,
    days: list[date],
    now: Column | None = None,
) -> RunCounts:
    """Upsert hourly rows for every start hour in ``silver_rows`` (all of
    Silver's rows of those hours), then rebuild the daily rows of ``days``,
    the UTC days of those hours, from the whole day of hourly rows."""
    hourly = gold.with_gold_stamps(gold.hourly_rollup(silver_rows), now)
    n_hourly = upsert(spark, hourly_path, hourly, HOURLY)
    if n_hourly == 0:
        return RunCounts(0, 0)
    day_rows = read_managed(spark, hourly_path, HOURLY).where(on_dates("bucket_date", days))
    n_daily = upsert(spark, daily_path, _stamp(gold.daily_rollup(day_rows), now), DAILY)
    return RunCounts(0, 0, n_hourly, n_daily)


def days_between(start: datetime, end: datetime) -> list[date]:
    """The calendar days that [start, end) touches."""
    first, last = start.date(), (end - timedelta(microseconds=1)).date()
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def rebuild_gold(
    spark: SparkSession,
    silver_table: DataFrame,
    hourly_path: str,
    daily_path: str,
    days: list[date],
    start: datetime | None = None,
    end: datetime | None = None,
    now: Column | None = None,
) -> RunCounts:
    """Replace the Gold rows of ``days`` by what Silver holds now.

    ``start`` and ``end`` narrow the start hours to [start, end).  Groups whose
    conversations moved to another agent, customer or hour disappear, which an
    upsert would leave behind.  The daily rows of all ``days`` are then
    replaced from the hourly rows.
    """
    for path, spec in ((hourly_path, HOURLY), (daily_path, DAILY)):
        ensure_table(spark, path, spec)

    def processed(day: str, time: str) -> Column:
        chosen = on_dates(day, days)
        if start is not None:
            chosen &= F.col(time) >= F.lit(start)
        if end is not None:
            chosen &= F.col(time) < F.lit(end)
        return chosen

    conversations = silver_table.where(processed("conversation_date", "conversation_start"))
    hourly = gold.with_gold_stamps(gold.hourly_rollup(conversations), now)
    n_hourly = replace_rows(spark, hourly_path, processed("bucket_date", "hour_bucket"), hourly, HOURLY)
    day_rows = read_managed(spark, hourly_path, HOURLY).where(on_dates("bucket_date", days))
    daily = _stamp(gold.daily_rollup(day_rows), now)
    n_daily = replace_rows(spark, daily_path, on_dates("day_bucket", days), daily, DAILY)
    return RunCounts(0, 0, n_hourly, n_daily)


def rebuild_gold_range(
    spark: SparkSession,
    silver_table: DataFrame,
    hourly_path: str,
    daily_path: str,
    start: datetime,
    end: datetime,
    now: Column | None = None,
) -> RunCounts:
    """Replace the Gold rows of start hours [start, end), and of the UTC days they touch."""
    return rebuild_gold(spark, silver_table, hourly_path, daily_path, days_between(start, end), start, end, now)


def silver_to_gold_hour(
    spark: SparkSession,
    silver_table: DataFrame,
    hourly_path: str,
    daily_path: str,
    hour: datetime,
    now: Column | None = None,
    replace_range: bool = False,
) -> RunCounts:
    """Roll one UTC start hour of Silver into Gold; an empty hour writes nothing.

    Both Gold tables are created (empty) if absent.  With ``replace_range`` the
    hour and its day are replaced instead of upserted, so that groups without
    conversations disappear, also when the whole hour is empty.
    """
    if replace_range:
        return rebuild_gold_range(
            spark, silver_table, hourly_path, daily_path, hour, hour + timedelta(hours=1), now
        )
    ensure_table(spark, hourly_path, HOURLY)
    ensure_table(spark, daily_path, DAILY)
    rows = gold.filter_start_hour(silver_table, hour)
    return refresh_gold(spark, rows, hourly_path, daily_path, [hour.date()], now)


def arrival_hour_number() -> Column:
    """Bronze's arrival hour as whole hours since 1970."""
    return (F.unix_seconds(arrival_hour()) / 3600).cast("bigint")


def conversations_of_last_run(
    bronze: DataFrame,
    runs: DataFrame,
    context_hours: int = 1,
    now: Column | None = None,
    traces_apart: bool = False,
) -> DataFrame:
    """Per trace, the conversation of its last run that yields one.

    ``runs`` has distinct (trace_id, _run), the hours for which a trace is
    built; each run reads the trace's spans within ``context_hours``.  The run
    hour is put before the event and trace ids, so spans are deduplicated and
    conversations built per run.  An event id that several traces share counts
    once in a run, or once per trace with ``traces_apart``.
    """
    rows = bronze.join(runs, "trace_id").where(F.abs(arrival_hour_number() - F.col("_run")) <= context_hours)
    run = F.concat(F.col("_run").cast("string"), F.lit("/"))
    event = F.concat("trace_id", F.lit("/"), "event_id") if traces_apart else F.col("event_id")
    per_run = rows.withColumns({"event_id": F.concat(run, event), "trace_id": F.concat(run, "trace_id")}).drop("_run")
    built = silver.reconstruct_conversations(per_run, now)
    run_hour = F.substring_index("trace_id", "/", 1).cast("bigint")
    trace = F.expr("substring(trace_id, locate('/', trace_id) + 1)")
    fields = F.struct(*[c for c in built.columns if c != "trace_id"])
    last = built.groupBy(trace.alias("trace_id")).agg(F.max_by(fields, run_hour).alias("last"))
    return last.select("trace_id", "last.*").select(*built.columns)


def backfill_conversations(
    bronze: DataFrame, start: datetime, end: datetime, context_hours: int = 1, now: Column | None = None
) -> DataFrame:
    """The conversations hour-by-hour runs over [start, end) would leave in Silver."""
    ctx = timedelta(hours=context_hours)
    seen = bronze.where(range_predicate(start, end))
    runs = seen.select("trace_id", arrival_hour_number().alias("_run")).distinct()
    return conversations_of_last_run(bronze.where(range_predicate(start - ctx, end + ctx)), runs, context_hours, now)


def backfill(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    hourly_path: str,
    daily_path: str,
    start: datetime,
    end: datetime,
    context_hours: int = 1,
    now: Column | None = None,
    replace_range: bool = False,
) -> RunCounts:
    """Silver and Gold over arrival hours [start, end), as hour-by-hour runs would.

    Gold is refreshed for every start hour of the conversations written,
    which can precede the range, from all of Silver's rows of those hours.
    With ``replace_range`` the whole UTC days of those hours and of the range
    are replaced in Gold, so that groups without conversations disappear.
    """
    for path, spec in ((silver_path, SILVER), (hourly_path, HOURLY), (daily_path, DAILY)):
        ensure_table(spark, path, spec)
    bronze = read_bronze(spark, bronze_path)
    conversations = backfill_conversations(bronze, start, end, context_hours, now)
    written = conversations.checkpoint(eager=True)
    n = upsert(spark, silver_path, written, SILVER)
    if n == 0:
        return RunCounts(0, 0)
    days = distinct_dates(written, "conversation_date")
    silver_table = read_managed(spark, silver_path, SILVER)
    if replace_range:
        days = sorted({*days, *days_between(start, end)})
        counts = rebuild_gold(spark, silver_table, hourly_path, daily_path, days, now=now)
    else:
        hours = written.select(utc_hour("conversation_start").alias("_hour")).distinct()
        silver_rows = silver_table.where(on_dates("conversation_date", days)).join(
            hours, utc_hour("conversation_start") == F.col("_hour"), "left_semi"
        )
        counts = refresh_gold(spark, silver_rows, hourly_path, daily_path, days, now)
    return RunCounts(0, n, counts.hourly_rows, counts.daily_rows)


def hours_to_refresh(bronze: DataFrame, start: datetime, end: datetime, context_hours: int = 1) -> DataFrame:
    """Start hours whose Gold rows a backfill of arrival hours [start, end) must refresh."""
    ctx = timedelta(hours=context_hours)
    traces = bronze.where(range_predicate(start, end)).select("trace_id").distinct()
    conversations = silver.reconstruct_conversations(spans_of_traces(bronze, traces, start - ctx, end + ctx))
    return (
        conversations.groupBy(utc_hour("conversation_start").alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("conversations"))
        .withColumn("before_range", F.col("start_hour") < F.lit(start))
    )
