"""DuckDB SQL fragments that restate the warehouse rules independently.

They build the SQL statements the tests use to check Spark results; tables
are visible to DuckDB as views named after them.
"""

from __future__ import annotations

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"


def iso_ts(x: str) -> str:
    """ISO-8601 text to a naive UTC timestamp, NULL when it does not parse."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{ISO_RE}') THEN "
        f"CASE WHEN regexp_full_match({x}, '.*(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN timezone('UTC', try_cast({x} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({x} AS TIMESTAMP) END END)"
    )


def utc(x: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC timestamp."""
    return f"timezone('UTC', {x})"


def mask(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR regexp_full_match({x}, '[0-9a-f]{{16}}') "
        f"THEN {x} ELSE substr(sha256({x}), 1, 16) END)"
    )


def nearest_rank(x: str, p: float) -> str:
    return (
        f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"
        f"[CAST(ceil({p} * count({x})) AS BIGINT)]"
    )


def rate(errors: str, total: str) -> str:
    # Spark rounds the decimal text of the double half up.
    return (
        f"CAST(round(CAST(CAST(CAST({errors} AS DOUBLE) / {total} * 100 AS VARCHAR) "
        f"AS DECIMAL(38,12)), 2) AS DOUBLE)"
    )


def money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,18))) AS DOUBLE)"


SPAN_ORDER = ", ".join(
    [f"{iso_ts('ingested_at')} DESC NULLS LAST"]
    + [
        f"{c} DESC NULLS LAST"
        for c in [
            "event_id", "trace_id", "span_id", "parent_span_id", "agent_name",
            "agent_version", "span_kind", "span_name", "start_time", "end_time",
            "duration_ms", "status", "error_message",
        ]
    ]
    + ["(llm_usage IS NOT NULL) DESC"]
    + [
        f"llm_usage.{f} DESC NULLS LAST"
        for f in ["input_tokens", "output_tokens", "total_tokens", "cost_usd", "model"]
    ]
    + ["(input_payload IS NOT NULL) DESC", "input_payload.system DESC NULLS LAST",
       "input_payload.user_message DESC NULLS LAST",
       "(output_payload IS NOT NULL) DESC", "output_payload.response_preview DESC NULLS LAST"]
    + [
        f"{c} DESC NULLS LAST"
        for c in ["user_id_hashed", "customer_id", "sdk_version", "ingested_at",
                  "year", "month", "day", "hour"]
    ]
)

def dedup_cte(source: str = "bronze_spans") -> str:
    """Deduplicated spans: malformed rows dropped, latest copy per event_id."""
    return f"""
clean AS (
  SELECT * FROM {source}
  WHERE event_id IS NOT NULL AND trace_id IS NOT NULL AND span_id IS NOT NULL
    AND agent_name IS NOT NULL AND span_kind IS NOT NULL AND start_time IS NOT NULL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {SPAN_ORDER}) AS rn FROM clean
  ) WHERE rn = 1
)"""


DEDUP_CTE = dedup_cte()

LLM_CTE = f"""
llm AS (
  SELECT event_id, trace_id, span_id, span_name, {iso_ts('start_time')} AS start, status,
         llm_usage.input_tokens AS input_tokens, llm_usage.output_tokens AS output_tokens,
         llm_usage.total_tokens AS total_tokens, llm_usage.cost_usd AS cost_usd,
         llm_usage.model AS model
  FROM dedup WHERE span_kind = 'llm_call'
),
rollup AS (
  SELECT trace_id, count(*) AS llm_call_count,
         CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
         CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
         CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
         {money('cost_usd')} AS total_cost_usd,
         max(model) AS model,
         count(*) FILTER (WHERE status = 'error') AS llm_error_count,
         coalesce(list(span_name ORDER BY start, span_id) FILTER (WHERE span_name IS NOT NULL),
                  []) AS llm_steps
  FROM llm WHERE start IS NOT NULL GROUP BY trace_id
)"""

ROOTS_CTE = f"""
roots AS (
  SELECT event_id, trace_id, agent_name, agent_version, {mask('user_id_hashed')} AS user_id_hashed,
         customer_id, {iso_ts('start_time')} AS conversation_start,
         {iso_ts('end_time')} AS conversation_end, duration_ms AS conversation_duration_ms,
         status AS conversation_status, error_message AS conversation_error,
         {iso_ts('ingested_at')} AS ingested_ts
  FROM dedup WHERE span_kind = 'conversation'
),
root1 AS (
  SELECT * EXCLUDE (rn, ingested_ts, event_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id
                                 ORDER BY ingested_ts DESC NULLS LAST, event_id DESC) AS rn
    FROM roots WHERE conversation_start IS NOT NULL
  ) WHERE rn = 1
)"""

def silver_cte(source: str = "bronze_spans") -> str:
    """CTEs ending in ``silver``: conversations rebuilt from ``source`` spans."""
    return f"""
{dedup_cte(source)},
{LLM_CTE},
{ROOTS_CTE},
silver AS (
  SELECT r.trace_id, r.agent_name, r.agent_version, r.user_id_hashed, r.customer_id,
         r.conversation_start, r.conversation_end, r.conversation_duration_ms,
         r.conversation_status, r.conversation_error, l.llm_call_count, l.total_tokens,
         l.input_tokens, l.output_tokens, l.total_cost_usd, l.model, l.llm_error_count,
         l.llm_steps, CAST(r.conversation_start AS DATE) AS conversation_date
  FROM root1 r LEFT JOIN rollup l USING (trace_id)
)"""


SILVER_CTE = silver_cte()


def hourly_from(source: str) -> str:
    """Hourly rollup over a CTE or view with Silver columns (naive UTC times)."""
    return f"""
hourly AS (
  SELECT agent_name, customer_id, date_trunc('hour', conversation_start) AS hour_bucket,
         count(*) AS conversations,
         count(*) FILTER (WHERE conversation_status = 'error') AS error_count,
         {rate("count(*) FILTER (WHERE conversation_status = 'error')", 'count(*)')} AS error_rate_pct,
         CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
         CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
         CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
         {money('total_cost_usd')} AS total_cost_usd,
         count(DISTINCT user_id_hashed) AS unique_users,
         {nearest_rank('conversation_duration_ms', 0.5)} AS latency_p50_ms,
         {nearest_rank('conversation_duration_ms', 0.95)} AS latency_p95_ms,
         {nearest_rank('conversation_duration_ms', 0.99)} AS latency_p99_ms,
         avg(llm_call_count) AS avg_llm_calls_per_conversation
  FROM {source}
  GROUP BY agent_name, customer_id, date_trunc('hour', conversation_start)
)"""


DAILY_FROM_HOURLY = f"""
daily AS (
  SELECT agent_name, customer_id, CAST(hour_bucket AS DATE) AS day_bucket,
         CAST(sum(conversations) AS BIGINT) AS conversations,
         CAST(sum(error_count) AS BIGINT) AS error_count,
         {rate('sum(error_count)', 'sum(conversations)')} AS error_rate_pct,
         CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
         {money('total_cost_usd')} AS total_cost_usd,
         CAST(sum(unique_users) AS BIGINT) AS unique_users_sum_of_hourly,
         {nearest_rank('latency_p95_ms', 0.95)} AS latency_p95_ms_day
  FROM hourly GROUP BY agent_name, customer_id, CAST(hour_bucket AS DATE)
)"""

# Silver snapshot with its times as naive UTC values.
SNAPSHOT_CTE = f"""
snap AS (
  SELECT * REPLACE ({utc('conversation_start')} AS conversation_start,
                    {utc('conversation_end')} AS conversation_end,
                    {utc('processed_at')} AS processed_at)
  FROM silver_snapshot
)"""
