"""Failure reports, the report in SQL over all layers, and the Silver audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import failures, gold, silver
from tracelake.operators.consistency import silver_consistency
from tracelake.runs.sql_fragments import DAILY_FROM_HOURLY, DEDUP_CTE, LLM_CTE, SILVER_CTE, hourly_from, iso_ts, rate
from tracelake.session import prepare
from tracelake.sources.sql_views import name_layers
from tracelake.sources.tables import read_table


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, step and error type, the failures that started there."""
    return failures.failure_causes(silver.clean_spans(read_table(prepare(spark), tables_dir, "bronze_spans")))


FAILURE_CAUSES_SQL = f"""WITH {DEDUP_CTE}, failed AS (
  SELECT *, {iso_ts('start_time')} AS start FROM dedup WHERE status = 'error'
)
SELECT agent_name, span_name, split_part(error_message, ':', 1) AS error_type, count(*) AS failures,
       count(DISTINCT trace_id) AS traces, min(start) AS first_seen, max(start) AS last_seen
FROM failed f
WHERE NOT EXISTS (SELECT 1 FROM failed c WHERE c.trace_id = f.trace_id AND c.parent_span_id = f.span_id
                                           AND c.event_id <> f.event_id)
GROUP BY ALL"""


def model_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and UTC day, LLM calls with their error and timeout rates."""
    calls = silver.llm_spans(silver.clean_spans(read_table(prepare(spark), tables_dir, "bronze_spans")))
    return failures.model_error_rate(calls, read_table(spark, tables_dir, "model_requests"))


MODEL_ERROR_RATE_SQL = f"""WITH {DEDUP_CTE}, {LLM_CTE}
SELECT coalesce(llm.model, r.model) AS model, CAST(start AS DATE) AS usage_date, count(*) AS calls,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       {rate("count(*) FILTER (WHERE status = 'error')", 'count(*)')} AS error_rate_pct,
       {rate("count(*) FILTER (WHERE status = 'timeout')", 'count(*)')} AS timeout_rate_pct
FROM llm LEFT JOIN model_requests r ON r.span_id = llm.span_id
WHERE start IS NOT NULL GROUP BY 1, 2"""


def silver_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, stored conversations whose call measures differ from a rebuild."""
    rebuilt = silver.reconstruct_conversations(read_table(prepare(spark), tables_dir, "bronze_spans"))
    return silver_consistency(read_table(spark, tables_dir, "silver_snapshot"), rebuilt)[0]


SILVER_CONSISTENCY_CHECK_SQL = f"""WITH {SILVER_CTE}
SELECT s.conversation_date, count(*) AS silver_rows,
       count(*) FILTER (WHERE b.trace_id IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE b.trace_id IS NOT NULL AND (
         (s.llm_call_count, s.total_tokens, s.input_tokens, s.output_tokens, s.model, s.llm_error_count)
           IS DISTINCT FROM
         (b.llm_call_count, b.total_tokens, b.input_tokens, b.output_tokens, b.model, b.llm_error_count)
         OR s.llm_steps IS DISTINCT FROM b.llm_steps
         OR (s.total_cost_usd IS NULL) <> (b.total_cost_usd IS NULL)
         OR coalesce(abs(s.total_cost_usd - b.total_cost_usd) > 1e-9, false))) AS differing_rows
FROM silver_snapshot s LEFT JOIN silver b ON b.trace_id = s.trace_id
GROUP BY s.conversation_date"""


DAILY_AGENT_REPORT = """
WITH days AS (
  SELECT agent_name, day_bucket, sum(conversations) AS conversations,
         CAST(sum(CAST(total_cost_usd AS DECIMAL(38, 18))) AS DOUBLE) AS total_cost_usd,
         round(CAST(sum(error_count) AS DOUBLE) / sum(conversations) * 100, 2) AS error_rate_pct
  FROM gold_daily_summary GROUP BY agent_name, day_bucket
), users AS (
  SELECT agent_name, CAST(conversation_start AS DATE) AS day_bucket,
         count(DISTINCT user_id_hashed) AS unique_users
  FROM silver_conversations GROUP BY 1, 2
), hours AS (
  SELECT agent_name, hour_bucket, sum(conversations) AS conversations
  FROM gold_agent_hourly GROUP BY agent_name, hour_bucket
), busiest AS (
  SELECT agent_name, CAST(hour_bucket AS DATE) AS day_bucket,
         max_by(hour_bucket, struct(conversations, -unix_seconds(hour_bucket))) AS busiest_hour
  FROM hours GROUP BY 1, 2
), delivered AS (
  SELECT agent_name, year, month, day, count(*) AS delivered_spans
  FROM bronze_events GROUP BY agent_name, year, month, day
)
SELECT agent_name, day_bucket, days.conversations, total_cost_usd, error_rate_pct, unique_users,
       busiest_hour, coalesce(delivered_spans, 0) AS delivered_spans
FROM days
LEFT JOIN users USING (agent_name, day_bucket)
LEFT JOIN busiest USING (agent_name, day_bucket)
LEFT JOIN (SELECT agent_name AS agent, year, month, day, delivered_spans FROM delivered)
  ON agent = agent_name AND year = year(day_bucket) AND month = month(day_bucket) AND day = day(day_bucket)
"""


def sql_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent's day, answered in SQL over views of all four layers."""
    bronze = read_table(prepare(spark), tables_dir, "bronze_spans")
    conversations = silver.reconstruct_conversations(bronze).checkpoint()
    hourly = gold.hourly_rollup(conversations)
    name_layers(bronze, conversations, hourly, gold.daily_rollup(hourly))
    return spark.sql(DAILY_AGENT_REPORT)


SQL_AGENT_REPORT_SQL = f"""WITH {SILVER_CTE}, {hourly_from('silver')}, {DAILY_FROM_HOURLY}, hours AS (
  SELECT agent_name, hour_bucket, sum(conversations) AS n FROM hourly GROUP BY ALL
)
SELECT agent_name, day_bucket, CAST(sum(conversations) AS BIGINT) AS conversations,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost_usd,
       {rate('sum(error_count)', 'sum(conversations)')} AS error_rate_pct,
       (SELECT count(DISTINCT user_id_hashed) FROM silver s
        WHERE s.agent_name = d.agent_name AND s.conversation_date = d.day_bucket) AS unique_users,
       (SELECT first(hour_bucket ORDER BY n DESC, hour_bucket) FROM hours h
        WHERE h.agent_name = d.agent_name AND CAST(h.hour_bucket AS DATE) = d.day_bucket) AS busiest_hour,
       (SELECT count(*) FROM bronze_spans b WHERE b.agent_name = d.agent_name
          AND b.year = year(d.day_bucket) AND b.month = month(d.day_bucket)
          AND b.day = day(d.day_bucket)) AS delivered_spans
FROM daily d GROUP BY agent_name, day_bucket"""
