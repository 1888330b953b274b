"""Analytics jobs over Silver and Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import analytics
from tracelake.runs.sql_fragments import DEDUP_CTE, SNAPSHOT_CTE, iso_ts, money, nearest_rank, rate
from tracelake.session import prepare
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "silver_snapshot")


def hallucination_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest hallucination scores averaged per agent and UTC day."""
    return analytics.hallucination_rate(
        read_table(prepare(spark), tables_dir, "quality_scores"), _silver(spark, tables_dir)
    )


HALLUCINATION_RATE_SQL = f"""WITH {SNAPSHOT_CTE}, latest AS (
  SELECT trace_id, arg_max(hallucination_score, (scored_at, score_id)) AS score
  FROM quality_scores WHERE hallucination_score IS NOT NULL GROUP BY trace_id
)
SELECT s.agent_name, CAST(s.conversation_start AS DATE) AS day_bucket,
       count(*) AS scored_conversations, avg(l.score) AS avg_hallucination_score,
       max(l.score) AS max_hallucination_score
FROM latest l JOIN snap s USING (trace_id)
GROUP BY s.agent_name, CAST(s.conversation_start AS DATE)"""


def token_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day token forecast per agent from a linear trend."""
    return analytics.token_forecast(_silver(spark, tables_dir))


TOKEN_FORECAST_SQL = f"""WITH {SNAPSHOT_CTE}, daily AS (
  SELECT agent_name, CAST(epoch(CAST(conversation_start AS DATE)) / 86400 AS BIGINT) AS x,
         CAST(coalesce(sum(total_tokens), 0) AS DOUBLE) AS y
  FROM snap GROUP BY agent_name, CAST(epoch(CAST(conversation_start AS DATE)) / 86400 AS BIGINT)
), fit AS (
  SELECT agent_name, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS last_x
  FROM daily GROUP BY agent_name HAVING count(*) >= 2
)
SELECT agent_name, CAST(DATE '1970-01-01' + CAST(last_x + k AS INTEGER) AS DATE) AS forecast_date,
       a + b * (last_x + k) AS forecast_tokens, b AS slope_per_day
FROM fit, range(1, 8) AS r(k)"""


def cost_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost spikes per agent hour, written to an alerts table and read back."""
    prepare(spark)
    alerts = analytics.cost_spike_alerts(_silver(spark, tables_dir))
    path = f"{new_work_dir(spark, 'alerts')}/cost_spike_alerts"
    alerts.write.mode("overwrite").parquet(path)
    return spark.read.schema(alerts.schema).parquet(path)


COST_SPIKE_ALERTS_SQL = f"""WITH {SNAPSHOT_CTE}, hourly AS (
  SELECT agent_name, date_trunc('hour', conversation_start) AS hour_bucket,
         coalesce({money('total_cost_usd')}, 0.0) AS cost
  FROM snap GROUP BY agent_name, date_trunc('hour', conversation_start)
), win AS (
  SELECT h.agent_name, h.hour_bucket, h.cost, list(p.cost) FILTER (WHERE p.cost IS NOT NULL) AS prev
  FROM hourly h LEFT JOIN hourly p
    ON p.agent_name = h.agent_name AND p.hour_bucket >= h.hour_bucket - INTERVAL 24 HOUR
   AND p.hour_bucket < h.hour_bucket
  GROUP BY h.agent_name, h.hour_bucket, h.cost
), stats AS (
  SELECT *, list_sum(coalesce(prev, [])) / 24.0 AS m FROM win
), stats2 AS (
  SELECT *, sqrt((coalesce(list_sum(list_transform(prev, lambda c: (c - m) * (c - m))), 0)
                  + (24 - len(coalesce(prev, []))) * m * m) / 24.0) AS sd FROM stats
)
SELECT agent_name, hour_bucket, cost, m AS trailing_mean, sd AS trailing_std,
       (cost - m) / sd AS z_score
FROM stats2 WHERE sd > 0 AND (cost - m) / sd >= 3
  AND len(list_distinct(list_concat(prev, CASE WHEN len(prev) < 24 THEN [0.0] ELSE [] END))) > 1"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows, largest lag, negative lags."""
    return analytics.late_arrival_report(read_table(prepare(spark), tables_dir, "bronze_spans"))


LATE_ARRIVAL_REPORT_SQL = f"""WITH b AS (
  SELECT make_date(year, month, day) AS arrival_date,
         CAST((epoch(make_timestamp(year, month, day, hour, 0, 0))
               - epoch(date_trunc('hour', {iso_ts('start_time')}))) / 3600 AS BIGINT) AS lag_hours
  FROM bronze_spans WHERE {iso_ts('start_time')} IS NOT NULL
)
SELECT arrival_date, count(*) AS row_count, count(*) FILTER (WHERE lag_hours > 1) AS late_rows,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours < 0) AS negative_lag_rows
FROM b GROUP BY arrival_date"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: rows, redelivered copies and exact retries."""
    return analytics.redelivery_report(read_table(prepare(spark), tables_dir, "bronze_spans"))


REDELIVERY_REPORT_SQL = """WITH a AS (
  SELECT agent_name, count(*) AS row_count, count(*) FILTER (WHERE event_id IS NULL) AS null_event_rows,
         count(DISTINCT event_id) AS distinct_events
  FROM bronze_spans GROUP BY agent_name
), d AS (
  SELECT agent_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_spans) GROUP BY agent_name
)
SELECT a.agent_name, row_count, null_event_rows, distinct_events,
       row_count - null_event_rows - distinct_events AS extra_copies, row_count - distinct_rows AS exact_copies
FROM a JOIN d ON a.agent_name IS NOT DISTINCT FROM d.agent_name"""


def unique_users_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct users per agent, customer and hour."""
    return analytics.unique_users_hourly_approx(_silver(spark, tables_dir))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based daily latency percentiles per agent."""
    return analytics.latency_percentiles_approx(_silver(spark, tables_dir))


def tool_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, tool and UTC day: tool-call reliability and latency."""
    from tracelake.operators import silver

    bronze = read_table(prepare(spark), tables_dir, "bronze_spans")
    return analytics.tool_call_summary(silver.clean_spans(bronze))


TOOL_CALL_SUMMARY_SQL = f"""WITH {DEDUP_CTE}, t AS (
  SELECT agent_name, span_name AS tool_name, CAST({iso_ts('start_time')} AS DATE) AS day_bucket,
         status, duration_ms
  FROM dedup WHERE span_kind = 'tool_call' AND {iso_ts('start_time')} IS NOT NULL
)
SELECT agent_name, tool_name, day_bucket, count(*) AS calls,
       count(*) FILTER (WHERE status = 'error') AS error_count,
       count(*) FILTER (WHERE status = 'timeout') AS timeout_count,
       {nearest_rank('duration_ms', 0.5)} AS latency_p50_ms,
       {nearest_rank('duration_ms', 0.95)} AS latency_p95_ms,
       {rate("count(*) FILTER (WHERE status = 'error')", 'count(*)')} AS error_rate_pct
FROM t GROUP BY agent_name, tool_name, day_bucket"""


def agent_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and version: volume, errors, duration and cost."""
    return analytics.agent_version_comparison(_silver(spark, tables_dir))


AGENT_VERSION_COMPARISON_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT agent_name, agent_version, count(*) AS conversations,
       count(*) FILTER (WHERE conversation_status = 'error') AS error_count,
       avg(conversation_duration_ms) AS avg_duration_ms, avg(llm_call_count) AS avg_llm_calls,
       {money('total_cost_usd')} AS total_cost_usd,
       min(conversation_start) AS first_seen, max(conversation_start) AS last_seen,
       {rate("count(*) FILTER (WHERE conversation_status = 'error')", 'count(*)')} AS error_rate_pct,
       {money('total_cost_usd')} / count(*) AS cost_per_conversation
FROM snap GROUP BY agent_name, agent_version"""
