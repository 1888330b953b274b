"""Ingest jobs over the ``raw_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.times import arrival_hour
from tracelake.operators import ingest
from tracelake.plans.ingest_job import ingest_to_bronze
from tracelake.schemas import BRONZE_COLUMNS, REJECT_SCHEMA
from tracelake.session import prepare
from tracelake.sources.bronze import read_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.spread_for_parsing(read_table(prepare(spark), tables_dir, "raw_requests"))


def decode_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw request body as text."""
    return ingest.decode_bodies(_raw(spark, tables_dir)).select(
        "arrival_ts", "is_base64", "body", "text"
    )


DECODE_BODIES_SQL = r"""SELECT arrival_ts, is_base64, body,
  CASE WHEN NOT is_base64 THEN coalesce(body, '')
       WHEN regexp_full_match(body, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
       THEN try(decode(from_base64(body))) END AS text
FROM raw_requests"""


def parse_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each decoded body is exactly one JSON value."""
    return ingest.parse_bodies(ingest.decode_bodies(_raw(spark, tables_dir))).select(
        "arrival_ts", "body", "is_json"
    )


def missing_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For JSON bodies: whether an object, and which required keys are absent."""
    parsed = ingest.parse_bodies(ingest.decode_bodies(_raw(spark, tables_dir)))
    return ingest.missing_required_keys(parsed.where(F.col("is_json"))).select(
        "arrival_ts", "body", "is_object", "missing"
    )


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest endpoint's outcome for every raw request."""
    return ingest.ingest_outcomes(_raw(spark, tables_dir)).select(
        "arrival_ts", "body", "is_base64", F.col("status_code").cast("int"), "outcome", "event_id"
    )


def conform_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bodies typed into the 20 span columns, or conversion rejects."""
    accepted = ingest.ingest_outcomes(_raw(spark, tables_dir)).where(
        F.col("outcome") == ingest.ACCEPTED
    )
    typed = ingest.conform_to_bronze(accepted.drop("event_id"))
    return typed.select("arrival_ts", "conversion_error", *BRONZE_COLUMNS[:20])


def order_spans_by_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests numbered per trace in arrival order."""
    return ingest.order_spans_by_trace(_raw(spark, tables_dir))


def ingest_requests_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw request in a new Bronze table and return it read back."""
    work = new_work_dir(spark, "ingest")
    bronze_path, rejects_path = f"{work}/bronze", f"{work}/rejects"
    ingest_to_bronze(_raw(spark, tables_dir), bronze_path, rejects_path)
    return read_bronze(spark, bronze_path)


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: requests the endpoint accepted vs rows landed in Bronze."""
    accepted = (
        ingest.ingest_outcomes(_raw(spark, tables_dir))
        .where(F.col("outcome") == ingest.ACCEPTED)
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("arrival_hour"))
        .agg(F.count(F.lit(1)).alias("accepted_requests"))
    )
    landed = (
        read_table(spark, tables_dir, "bronze_spans")
        .groupBy(arrival_hour().alias("arrival_hour"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
    )
    joined = accepted.join(landed, "arrival_hour", "full_outer")
    return joined.select(
        "arrival_hour",
        F.coalesce("accepted_requests", F.lit(0)).alias("accepted_requests"),
        F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
    ).withColumn("difference", F.col("bronze_rows") - F.col("accepted_requests"))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(path)
