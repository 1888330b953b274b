"""Time-partitioned JSON-lines span logs.

A log holds one JSON object per line with the 20 span fields (NULLs written
as ``null``) under ``year=YYYY/month=MM/day=DD/hour=HH`` folders of each
span's ingest time in UTC, zero-padded.  Reading parses every line strictly
and case-sensitively against the declared span schema: a key must match a
field name exactly, and a value of the wrong JSON type reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.json_body import first_value, is_single_json, typed_columns, wrapped_value
from tracelake.functions.times import parse_iso
from tracelake.schemas import ARRIVAL_COLUMNS, SPAN_COLUMNS, SPAN_SCHEMA

LOG_FOLDERS = [("year", "yyyy"), ("month", "MM"), ("day", "dd"), ("hour", "HH")]
LINE_SCHEMA = "value string, year int, month int, day int, hour int"


def write_span_log(spans: DataFrame, path: str) -> None:
    """Append spans as JSON lines under UTC hour folders of ``ingested_at``.

    Rows whose ``ingested_at`` is NULL or does not parse are not written.
    Rows are rebalanced by hour, so each hour gets few files.
    """
    ts = parse_iso("ingested_at")
    dated = spans.where(ts.isNotNull()).select(
        *SPAN_COLUMNS, *[F.date_format(ts, fmt).alias(name) for name, fmt in LOG_FOLDERS]
    )
    folders = [name for name, _ in LOG_FOLDERS]
    (
        dated.hint("rebalance", *folders)
        .write.mode("append")
        .option("ignoreNullFields", False)
        .partitionBy(*folders)
        .json(path)
    )


def parse_span_lines(lines: DataFrame) -> DataFrame:
    """Typed span rows from JSON text lines (``value``) plus folder columns."""
    wrapped = wrapped_value(F.col("value"))
    parsed = lines.withColumn("_w", wrapped).withColumn(
        "_v", F.when(is_single_json(F.col("value"), F.col("_w")), first_value(F.col("_w")))
    )
    staged, converted, _ = typed_columns(parsed, "_v", SPAN_SCHEMA)
    return staged.select(
        *[c.alias(f.name) for c, f in zip(converted, SPAN_SCHEMA.fields)], *ARRIVAL_COLUMNS
    )


def read_span_log(spark: SparkSession, path: str) -> DataFrame:
    """A span log as typed rows, with the four folder values as integers."""
    lines = spark.read.format("text").schema(LINE_SCHEMA).load(path)
    return parse_span_lines(lines)


def read_span_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same rows as :func:`read_span_log`, incrementally as files arrive."""
    lines = spark.readStream.format("text").schema(LINE_SCHEMA).load(path)
    return parse_span_lines(lines)
