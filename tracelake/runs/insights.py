"""Reports on how agents spend time and money, and alerts, over the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import cost, paths, silver, timing, trends
from tracelake.plans import full_run
from tracelake.runs.sql_fragments import DEDUP_CTE, SILVER_CTE, iso_ts, money
from tracelake.session import prepare
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import GOLD_SUMMARIES, HOURLY, read_managed, write_table
from tracelake.sources.tables import read_table
from tracelake.streaming import alerts
from tracelake.streaming.control import table_glob


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "bronze_spans")


def latency_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, conversation time spent waiting for LLM calls, running tools, or neither."""
    return timing.latency_breakdown(_bronze(spark, tables_dir))


def peak_llm_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and day, the most LLM calls in flight at once."""
    return timing.peak_llm_concurrency(silver.clean_spans(_bronze(spark, tables_dir)))


PEAK_LLM_CONCURRENCY_SQL = f"""WITH {DEDUP_CTE}, calls AS (
  SELECT event_id, agent_name, {iso_ts('start_time')} AS s, {iso_ts('end_time')} AS e FROM dedup WHERE span_kind = 'llm_call'
), flying AS (
  SELECT a.agent_name, a.s, count(DISTINCT b.event_id) AS n FROM calls a JOIN calls b
    ON b.agent_name = a.agent_name AND b.s <= a.s AND b.e > a.s AND b.e > b.s
  WHERE a.e > a.s GROUP BY a.agent_name, a.s
)
SELECT agent_name, CAST(s AS DATE) AS day, max(n) AS peak_calls, arg_min(s, (-n, s)) AS peak_at
FROM flying GROUP BY agent_name, CAST(s AS DATE)"""


def trace_depth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, how deep the spans of its traces nest."""
    return paths.trace_depth_report(_bronze(spark, tables_dir))


def frequent_step_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, the runs of steps that many of its conversations take."""
    return paths.frequent_step_paths(_bronze(spark, tables_dir))


FREQUENT_STEP_PATHS_SQL = f"""WITH {SILVER_CTE}, steps AS (
  SELECT trace_id, list(span_name ORDER BY {iso_ts('start_time')}, span_id, event_id) AS path FROM dedup
  WHERE span_kind IN ('llm_call', 'tool_call') AND span_name IS NOT NULL AND {iso_ts('start_time')} IS NOT NULL
  GROUP BY trace_id
), begun AS (SELECT trace_id, path, unnest(range(1, len(path))) AS i FROM steps
), runs AS (SELECT DISTINCT trace_id, path[i:j] AS steps
  FROM (SELECT *, unnest(range(i + 1, len(path) + 1)) AS j FROM begun)
), totals AS (SELECT agent_name, count(*) AS n FROM silver GROUP BY agent_name)
SELECT agent_name, steps, count(*) AS conversations,
       count(*) FILTER (WHERE conversation_status = 'error') AS failed_conversations
FROM runs JOIN silver USING (trace_id) JOIN totals USING (agent_name)
GROUP BY agent_name, steps, n HAVING count(*) >= 2 AND count(*) * 20 >= n"""


def model_switch_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and listed model, what its LLM calls cost and would cost on that model."""
    spans = silver.clean_spans(_bronze(spark, tables_dir))
    return cost.model_switch_costs(spans, read_table(spark, tables_dir, "model_prices"))


MODEL_SWITCH_COSTS_SQL = f"""WITH {DEDUP_CTE}, calls AS (
  SELECT agent_name, coalesce(llm_usage.input_tokens, 0) AS i, coalesce(llm_usage.output_tokens, 0) AS o,
         p.input_usd_per_mtok AS ip, p.output_usd_per_mtok AS op
  FROM dedup JOIN model_prices p ON p.model = llm_usage.model WHERE span_kind = 'llm_call'
)
SELECT agent_name, m.model AS candidate_model, count(*) AS calls, sum(i * ip + o * op) / 1e6 AS current_cost_usd,
       sum(i * m.input_usd_per_mtok + o * m.output_usd_per_mtok) / 1e6 AS candidate_cost_usd
FROM calls CROSS JOIN model_prices m GROUP BY agent_name, m.model"""


def cost_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, whether and since when its cost per conversation is on a new level."""
    return trends.cost_level_shifts(read_table(prepare(spark), tables_dir, "silver_snapshot"))


COST_LEVEL_SHIFTS_SQL = f"""WITH daily AS (
  SELECT agent_name, CAST(timezone('UTC', conversation_start) AS DATE) AS day, {money('total_cost_usd')} / count(*) AS x
  FROM silver_snapshot WHERE total_cost_usd IS NOT NULL GROUP BY ALL
), lists AS (
  SELECT agent_name, list(x ORDER BY day) AS xs, list(day ORDER BY day) AS ds, count(*) AS n, avg(x) AS m, stddev_pop(x) AS s
  FROM daily GROUP BY agent_name HAVING count(*) > 1
), steps AS (
  SELECT *, abs(list_sum(xs[1:k]) - k * m) AS d FROM (SELECT *, unnest(range(1, n)) AS k FROM lists)
), best AS (
  SELECT agent_name, min(k) AS k FROM (SELECT *, max(d) OVER (PARTITION BY agent_name) AS top FROM steps)
  WHERE d >= top - 1e-12 GROUP BY agent_name
)
SELECT agent_name, n AS days, CASE WHEN s >= 1e-12 THEN ds[k + 1] END AS change_date,
       CASE WHEN s >= 1e-12 THEN list_avg(xs[1:k]) END AS mean_before,
       CASE WHEN s >= 1e-12 THEN list_avg(xs[k + 1:]) END AS mean_after,
       CASE WHEN s >= 1e-12 THEN d / (s * sqrt(n)) END AS score,
       s >= 1e-12 AND d / (s * sqrt(n)) >= 1.36 AS shifted
FROM steps JOIN best USING (agent_name, k)"""


def gold_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, users and latencies of every day, week and month, from stored hourly summaries."""
    path = f"{new_work_dir(prepare(spark), 'gold-summaries')}/gold_hourly_summaries"
    hours = trends.summarize_hours(read_table(spark, tables_dir, "silver_snapshot"))
    write_table(hours, path, GOLD_SUMMARIES)
    return trends.period_summary(read_managed(spark, path, GOLD_SUMMARIES))


def requests_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw requests taken to new Bronze, Silver and Gold tables; returns hourly Gold."""
    work = new_work_dir(prepare(spark), "full-run")
    names = ["bronze_events", "rejects", "silver_conversations", "gold_agent_hourly", "gold_daily_summary"]
    full_run.requests_to_gold(spark, read_table(spark, tables_dir, "raw_requests"), *[f"{work}/{n}" for n in names])
    return read_managed(spark, f"{work}/gold_agent_hourly", HOURLY)


def stream_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failures and alerts per agent and hour once Bronze has streamed in."""
    work = new_work_dir(prepare(spark), "failure-alerts")
    alerts.stream_failure_alerts(
        spark, tables_dir, f"{work}/llm_calls", f"{work}/llm_failure_alerts", f"{work}/checkpoint",
        file_glob=table_glob("bronze_spans"), trigger=None,
    ).awaitTermination()
    return read_managed(spark, f"{work}/llm_failure_alerts", alerts.ALERTS_TABLE).drop("start_date")


STREAM_FAILURE_ALERTS_SQL = f"""WITH {DEDUP_CTE}
SELECT agent_name, date_trunc('hour', {iso_ts('start_time')}) AS hour_bucket, count(*) AS calls,
       count(*) FILTER (WHERE status = 'error') AS failures,
       count(*) FILTER (WHERE status = 'error') >= 2 AND count(*) FILTER (WHERE status = 'error') * 5 >= count(*) AS alert
FROM dedup WHERE span_kind = 'llm_call' AND {iso_ts('start_time')} IS NOT NULL GROUP BY 1, 2"""
