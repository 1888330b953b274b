"""Bronze, Silver and Gold jobs over the given tables, and their SQL twins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.hashing import hash_user_id, mask_user_id
from tracelake.operators import gold, serving, silver
from tracelake.runs.sql_fragments import (
    DAILY_FROM_HOURLY,
    DEDUP_CTE,
    LLM_CTE,
    ROOTS_CTE,
    SILVER_CTE,
    SNAPSHOT_CTE,
    hourly_from,
    mask,
    nearest_rank,
)
from tracelake.session import prepare
from tracelake.sources import bronze as bronze_io
from tracelake.sources.tables import read_table, table_path

SAMPLE_HOUR = datetime(2026, 5, 31, 23)
SAMPLE_RANGE = (datetime(2026, 5, 30), datetime(2026, 6, 2))
SAMPLE_YEAR = 2026


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "bronze_spans")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "silver_snapshot")


# --- Bronze to Silver steps -------------------------------------------------

def drop_malformed_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with every field Silver needs; empty strings kept."""
    return silver.drop_malformed(_bronze(spark, tables_dir))


DROP_MALFORMED_SPANS_SQL = f"WITH {DEDUP_CTE} SELECT * FROM clean"


def dedup_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: the latest ingested copy, with a total tie-break."""
    return silver.clean_spans(_bronze(spark, tables_dir))


DEDUP_SPANS_SQL = f"WITH {DEDUP_CTE} SELECT * FROM dedup"


def conversation_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated root spans with conversation-level names; user ids masked."""
    return silver.conversation_roots(silver.clean_spans(_bronze(spark, tables_dir))).drop(
        "_ingested_ts"
    )


CONVERSATION_ROOTS_SQL = f"WITH {DEDUP_CTE}, {ROOTS_CTE} SELECT * EXCLUDE (ingested_ts) FROM roots"


def llm_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated LLM call spans with usage fields pulled out."""
    return silver.llm_spans(silver.clean_spans(_bronze(spark, tables_dir)))


LLM_SPANS_SQL = f"WITH {DEDUP_CTE}, {LLM_CTE} SELECT * FROM llm"


def llm_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace: LLM call count, token and cost sums, model, errors, steps."""
    rollup = silver.llm_rollup(silver.llm_spans(silver.clean_spans(_bronze(spark, tables_dir))))
    return rollup.select(
        "trace_id", "llm_call_count", "input_tokens", "output_tokens", "total_tokens",
        "total_cost_usd", "model", "llm_error_count", "llm_steps",
    )


LLM_ROLLUP_SQL = f"""WITH {DEDUP_CTE}, {LLM_CTE}
SELECT trace_id, llm_call_count, input_tokens, output_tokens, total_tokens, total_cost_usd,
       model, llm_error_count, llm_steps FROM rollup"""


def reconstruct_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from every Bronze span in one batch."""
    return silver.reconstruct_conversations(_bronze(spark, tables_dir))


RECONSTRUCT_CONVERSATIONS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"


def orphan_llm_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces with parseable LLM calls but no usable root, which Silver drops."""
    return silver.orphan_llm_traces(silver.clean_spans(_bronze(spark, tables_dir)))


ORPHAN_LLM_TRACES_SQL = f"""WITH {SILVER_CTE}
SELECT trace_id, count(*) AS llm_calls, min(start) AS first_start,
       CAST(sum(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost_usd
FROM llm WHERE start IS NOT NULL AND trace_id NOT IN (SELECT trace_id FROM silver)
GROUP BY trace_id"""


def mask_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user id with its masked form."""
    values = _bronze(spark, tables_dir).select("user_id_hashed").distinct()
    return values.withColumn("masked", mask_user_id("user_id_hashed"))


MASK_USER_IDS_SQL = f"""SELECT user_id_hashed, {mask('user_id_hashed')} AS masked
FROM (SELECT DISTINCT user_id_hashed FROM bronze_spans)"""


def hash_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user id with the tracer's hash of it."""
    values = _bronze(spark, tables_dir).select("user_id_hashed").distinct()
    return values.withColumn("hashed", hash_user_id("user_id_hashed"))


HASH_USER_IDS_SQL = """SELECT user_id_hashed,
  CASE WHEN user_id_hashed IS NULL OR user_id_hashed = '' THEN NULL
       ELSE substr(sha256(user_id_hashed), 1, 16) END AS hashed
FROM (SELECT DISTINCT user_id_hashed FROM bronze_spans)"""


# --- Gold -------------------------------------------------------------------

def agent_hourly_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per agent, customer and hour, cost, latency and errors
    of conversations rebuilt from every Bronze span in one batch."""
    return gold.hourly_rollup(silver.reconstruct_conversations(_bronze(spark, tables_dir)))


AGENT_HOURLY_FROM_BRONZE_SQL = f"WITH {SILVER_CTE}, {hourly_from('silver')} SELECT * FROM hourly"


def daily_summary_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily rows built from every Bronze span through hourly rows."""
    return gold.daily_rollup(agent_hourly_from_bronze(spark, tables_dir))


DAILY_SUMMARY_FROM_BRONZE_SQL = (
    f"WITH {SILVER_CTE}, {hourly_from('silver')}, {DAILY_FROM_HOURLY} SELECT * FROM daily"
)


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold hourly rows from the Silver snapshot."""
    return gold.hourly_rollup(_silver(spark, tables_dir))


HOURLY_ROLLUP_SQL = f"WITH {SNAPSHOT_CTE}, {hourly_from('snap')} SELECT * FROM hourly"


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily rows rolled up from the snapshot's hourly rows."""
    return gold.daily_rollup(gold.hourly_rollup(_silver(spark, tables_dir)))


DAILY_ROLLUP_SQL = (
    f"WITH {SNAPSHOT_CTE}, {hourly_from('snap')}, {DAILY_FROM_HOURLY} SELECT * FROM daily"
)


def daily_true_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True daily distinct users and latency percentiles from conversations."""
    return gold.daily_true_metrics(_silver(spark, tables_dir))


DAILY_TRUE_METRICS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT agent_name, customer_id, CAST(conversation_start AS DATE) AS day_bucket,
       count(*) AS conversations, count(DISTINCT user_id_hashed) AS unique_users,
       {nearest_rank('conversation_duration_ms', 0.5)} AS latency_p50_ms,
       {nearest_rank('conversation_duration_ms', 0.95)} AS latency_p95_ms,
       {nearest_rank('conversation_duration_ms', 0.99)} AS latency_p99_ms
FROM snap GROUP BY agent_name, customer_id, CAST(conversation_start AS DATE)"""


def hourly_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard columns per hourly row, with cost per conversation."""
    return gold.hourly_dashboard(gold.hourly_rollup(_silver(spark, tables_dir)))


HOURLY_DASHBOARD_SQL = f"""WITH {SNAPSHOT_CTE}, {hourly_from('snap')}
SELECT agent_name, customer_id, hour_bucket, latency_p50_ms, latency_p95_ms, latency_p99_ms,
       error_rate_pct, unique_users, total_cost_usd / conversations AS cost_per_conversation
FROM hourly"""


def conversations_in_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows starting in 31 May 2026, 23:00-24:00 UTC."""
    return gold.filter_start_hour(_silver(spark, tables_dir), SAMPLE_HOUR)


CONVERSATIONS_IN_HOUR_SQL = """SELECT * FROM silver_snapshot
WHERE timezone('UTC', conversation_start) >= TIMESTAMP '2026-05-31 23:00:00'
  AND timezone('UTC', conversation_start) < TIMESTAMP '2026-06-01 00:00:00'"""


# --- Serving ------------------------------------------------------------------

def agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: conversations, tokens, mean duration, LLM errors; busiest first."""
    return serving.agent_summary(_silver(spark, tables_dir))


AGENT_SUMMARY_SQL = """SELECT agent_name, count(*) AS conversations,
  CAST(sum(total_tokens) AS BIGINT) AS tokens_sum,
  CAST(round(CAST(CAST(avg(conversation_duration_ms) AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE)
    AS avg_duration_ms,
  CAST(sum(llm_error_count) AS BIGINT) AS llm_errors
FROM silver_snapshot GROUP BY agent_name ORDER BY conversations DESC, agent_name ASC"""


def events_by_agent_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Bronze deliveries per agent in the 2026 arrival partitions."""
    return serving.events_by_agent(_bronze(spark, tables_dir).where(F.col("year") == SAMPLE_YEAR))


EVENTS_BY_AGENT_YEAR_SQL = """SELECT agent_name, count(*) AS events FROM bronze_spans
WHERE year = 2026 GROUP BY agent_name"""


def preview_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recent conversations of the snapshot."""
    return serving.preview_conversations(_silver(spark, tables_dir), 20)


PREVIEW_CONVERSATIONS_SQL = """SELECT trace_id, agent_name, customer_id,
  timezone('UTC', conversation_start) AS conversation_start, conversation_status, total_cost_usd
FROM silver_snapshot ORDER BY conversation_start DESC, trace_id ASC LIMIT 20"""


def customer_daily_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and UTC day: conversations, agents, tokens and cost."""
    return serving.customer_daily_cost(_silver(spark, tables_dir))


CUSTOMER_DAILY_COST_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT customer_id, CAST(conversation_start AS DATE) AS day_bucket, count(*) AS conversations,
       count(DISTINCT agent_name) AS agents, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost_usd
FROM snap GROUP BY customer_id, CAST(conversation_start AS DATE)"""


# --- Bronze scans -------------------------------------------------------------

def read_bronze_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One arrival hour of Bronze (31 May 2026, 23:00 UTC)."""
    return bronze_io.read_bronze_hour(prepare(spark), table_path(tables_dir, "bronze_spans"), SAMPLE_HOUR)


READ_BRONZE_HOUR_SQL = """SELECT * FROM bronze_spans
WHERE year = 2026 AND month = 5 AND day = 31 AND hour = 23"""


def read_bronze_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival hours from 30 May to 2 June 2026, across the month end."""
    return bronze_io.read_bronze_range(
        prepare(spark), table_path(tables_dir, "bronze_spans"), *SAMPLE_RANGE
    )


READ_BRONZE_RANGE_SQL = """SELECT * FROM bronze_spans
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2026-05-30 00:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-06-02 00:00:00'"""
