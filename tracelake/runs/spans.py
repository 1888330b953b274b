"""Span-level jobs over ``bronze_spans``: derivations and the producer contract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import contract, enrich, silver
from tracelake.runs.sql_fragments import iso_ts
from tracelake.session import prepare
from tracelake.sources.tables import read_table

RETENTION_AS_OF = date(2026, 6, 30)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "bronze_spans")


def span_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed milliseconds for every distinct start and end time pair."""
    pairs = (
        _bronze(spark, tables_dir)
        .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        .select("start_time", "end_time")
        .distinct()
    )
    return enrich.span_durations(pairs)


SPAN_DURATIONS_SQL = f"""WITH p AS (
  SELECT DISTINCT start_time, end_time FROM bronze_spans
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL
), d AS (
  SELECT start_time, end_time,
         epoch_us({iso_ts('end_time')}) - epoch_us({iso_ts('start_time')}) AS us FROM p
)
SELECT start_time, end_time,
       CASE WHEN us >= 0 THEN us // 1000 ELSE -((-us) // 1000) END AS elapsed_ms FROM d"""


def span_status_from_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-derive each span's status from the exception recorded in its message.

    The reported ``Type: text`` message is split back into exception type and
    text, and the status rule applied; ``consistent`` says whether the
    reported status and message agree with the derived ones (a timeout has
    no exception, so it is not consistent).
    """
    spans = _bronze(spark, tables_dir)
    error_type, error_text = enrich.split_error_message(F.col("error_message"))
    derived = spans.select(
        "event_id", "status", "error_message",
        error_type.alias("error_type"), error_text.alias("error_text"),
    ).withColumn("derived", enrich.span_status(F.col("error_type"), F.col("error_text")))
    return derived.select(
        "event_id",
        "error_type",
        "error_text",
        F.col("derived.status").alias("derived_status"),
        F.col("derived.error_message").alias("derived_error_message"),
        "status",
        (
            F.col("status").eqNullSafe(F.col("derived.status"))
            & F.col("error_message").eqNullSafe(F.col("derived.error_message"))
        ).alias("consistent"),
    )


def link_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived parent of every deduplicated span with parseable times."""
    return enrich.link_spans(silver.clean_spans(_bronze(spark, tables_dir)))


def propagate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and message of every span after failures flow up the tree."""
    return enrich.propagate_errors(silver.clean_spans(_bronze(spark, tables_dir)))


def payload_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload previews of every span that has a payload."""
    return enrich.payload_previews(_bronze(spark, tables_dir))


PAYLOAD_PREVIEWS_SQL = """SELECT event_id, input_payload.system AS system,
  substring(input_payload.user_message, 1, 500) AS user_message_preview,
  substring(output_payload.response_preview, 1, 500) AS response_preview
FROM bronze_spans WHERE input_payload IS NOT NULL OR output_payload IS NOT NULL"""


def apply_span_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with the producer's defaults filled in."""
    return contract.apply_span_defaults(_bronze(spark, tables_dir))


def validate_span_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations of every Bronze row."""
    return contract.validate_span_contract(_bronze(spark, tables_dir))


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {iso_ts(c)} IS NULL)"


VALIDATE_SPAN_CONTRACT_SQL = f"""SELECT event_id, trace_id, list_filter([
  CASE WHEN trace_id IS NULL THEN 'missing_trace_id' END,
  CASE WHEN agent_name IS NULL THEN 'missing_agent_name' END,
  CASE WHEN span_kind IS NULL THEN 'missing_span_kind' END,
  CASE WHEN span_name IS NULL THEN 'missing_span_name' END,
  CASE WHEN start_time IS NULL THEN 'missing_start_time' END,
  CASE WHEN span_kind NOT IN ('conversation', 'llm_call', 'tool_call', 'agent_run') THEN 'bad_span_kind' END,
  CASE WHEN status NOT IN ('ok', 'error', 'timeout') THEN 'bad_status' END,
  CASE WHEN {_bad('start_time')} THEN 'bad_start_time' END,
  CASE WHEN {_bad('end_time')} THEN 'bad_end_time' END,
  CASE WHEN {_bad('ingested_at')} THEN 'bad_ingested_at' END,
  CASE WHEN llm_usage IS NOT NULL AND llm_usage.model IS NULL THEN 'missing_usage_model' END
], lambda x: x IS NOT NULL) AS violations FROM bronze_spans"""


def retention_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age tiers of Bronze partitions as of 30 June 2026 (the report output)."""
    report, _ = contract.retention_tiers(_bronze(spark, tables_dir), RETENTION_AS_OF)
    return report


RETENTION_TIERS_SQL = """WITH t AS (
  SELECT *, CASE WHEN date_diff('day', make_date(year, month, day), DATE '2026-06-30') < 30 THEN 'hot'
                 WHEN date_diff('day', make_date(year, month, day), DATE '2026-06-30') < 365 THEN 'archive'
                 ELSE 'expired' END AS tier
  FROM bronze_spans
)
SELECT tier, count(DISTINCT (year, month, day, hour)) AS partitions, count(*) AS row_count
FROM t GROUP BY tier"""



def write_span_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze span written to a new JSON-lines log, read back."""
    from tracelake.sources import span_log
    from tracelake.sources.scratch import new_work_dir

    path = f"{new_work_dir(prepare(spark), 'span-log')}/spans"
    span_log.write_span_log(_bronze(spark, tables_dir), path)
    return span_log.read_span_log(spark, path)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields raw request bodies add, omit or retype against the span schema."""
    from tracelake.operators import ingest

    raw = ingest.spread_for_parsing(read_table(prepare(spark), tables_dir, "raw_requests"))
    checked = ingest.ingest_outcomes(raw)
    return contract.schema_drift_report(checked.where(F.col("is_object")), "value")


WRITE_SPAN_LOG_SQL = f"""SELECT * EXCLUDE (t) REPLACE (year(t) AS year, month(t) AS month, day(t) AS day,
                                   hour(t) AS hour)
FROM (SELECT *, {iso_ts('ingested_at')} AS t FROM bronze_spans) WHERE t IS NOT NULL"""
