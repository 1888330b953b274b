"""Bronze: the raw span table, partitioned by arrival year, month, day, hour.

Arrival time is when a span landed, not when it started, so late spans sit
in later partitions.  Readers here express arrival ranges as predicates on
the partition columns alone, so Spark prunes folders (``PartitionFilters``)
or, for a single file, skips row groups (``PushedFilters``).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.times import arrival_hour
from tracelake.schemas import ARRIVAL_COLUMNS, BRONZE_SCHEMA


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All of Bronze with the declared schema (a file or a partitioned folder)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def _floor_hour(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def hour_predicate(hour_start: datetime) -> Column:
    """Rows of exactly one arrival hour, as equalities on partition columns."""
    h = _floor_hour(hour_start)
    return (
        (F.col("year") == h.year)
        & (F.col("month") == h.month)
        & (F.col("day") == h.day)
        & (F.col("hour") == h.hour)
    )


def _day_predicate(d: date, first_hour: int, last_hour: int) -> Column:
    pred = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    if first_hour > 0 or last_hour < 23:
        pred = pred & F.col("hour").between(first_hour, last_hour)
    return pred


def range_predicate(start: datetime, end: datetime) -> Column:
    """Arrival hours in ``[start, end)``, as a predicate on partition columns.

    Whole days inside a month collapse into one ``day BETWEEN`` term, so the
    predicate grows with the number of months, not hours.
    """
    start, end = _floor_hour(start), end.replace(tzinfo=None)
    if end <= start:
        return F.lit(False)
    last = _floor_hour(end - timedelta(microseconds=1))
    terms: list[Column] = []
    first_day, last_day = start.date(), last.date()
    if first_day == last_day:
        terms.append(_day_predicate(first_day, start.hour, last.hour))
    else:
        terms.append(_day_predicate(first_day, start.hour, 23))
        terms.append(_day_predicate(last_day, 0, last.hour))
        d = first_day + timedelta(days=1)
        while d < last_day:
            month_end = (d.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)
            stop = min(month_end, last_day - timedelta(days=1))
            terms.append(
                (F.col("year") == d.year)
                & (F.col("month") == d.month)
                & F.col("day").between(d.day, stop.day)
            )
            d = stop + timedelta(days=1)
    pred = terms[0]
    for t in terms[1:]:
        pred = pred | t
    # The exact bound keeps the result right whatever the pruning terms cover.
    exact = (arrival_hour() >= F.lit(start)) & (arrival_hour() < F.lit(end))
    return pred & exact


def read_bronze_hour(spark: SparkSession, path: str, hour_start: datetime) -> DataFrame:
    """Exactly one arrival-hour partition of Bronze."""
    return read_bronze(spark, path).where(hour_predicate(hour_start))


def read_bronze_range(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Bronze rows whose arrival hour lies in ``[start, end)``."""
    return read_bronze(spark, path).where(range_predicate(start, end))


def with_arrival_columns(df: DataFrame, ts_col: str) -> DataFrame:
    """Add year, month, day, hour of a timestamp in UTC."""
    ts = F.col(ts_col)
    return (
        df.withColumn("year", F.year(ts))
        .withColumn("month", F.month(ts))
        .withColumn("day", F.dayofmonth(ts))
        .withColumn("hour", F.hour(ts))
    )


def write_bronze(
    spans: DataFrame, path: str, compression: str = "gzip", observation: Observation | None = None
) -> None:
    """Append spans to Bronze, partitioned by arrival year, month, day, hour.

    Rows are rebalanced by arrival hour first, so each hour gets few files;
    adaptive execution splits a busy hour across several tasks rather than
    giving it to one.  ``observation`` receives the number of ``rows`` written.
    It counts after the shuffle, where a repeated task is not counted twice.
    """
    rows = spans.hint("rebalance", *ARRIVAL_COLUMNS)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        rows.write.mode("append")
        .option("compression", compression)
        .partitionBy(*ARRIVAL_COLUMNS)
        .parquet(path)
    )
