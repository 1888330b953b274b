"""Declared schemas of every table the warehouse reads or writes.

Readers always pass these schemas; nothing is inferred from data.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USAGE_TYPE = StructType(
    [
        StructField("input_tokens", IntegerType()),
        StructField("output_tokens", IntegerType()),
        StructField("total_tokens", IntegerType()),
        StructField("cost_usd", DoubleType()),
        StructField("model", StringType()),
    ]
)
INPUT_PAYLOAD_TYPE = StructType(
    [StructField("system", StringType()), StructField("user_message", StringType())]
)
OUTPUT_PAYLOAD_TYPE = StructType([StructField("response_preview", StringType())])

# The 20 fields of a span as the producer sends it; times stay ISO-8601 text.
SPAN_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("trace_id", StringType()),
        StructField("span_id", StringType()),
        StructField("parent_span_id", StringType()),
        StructField("agent_name", StringType()),
        StructField("agent_version", StringType()),
        StructField("span_kind", StringType()),
        StructField("span_name", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
        StructField("llm_usage", USAGE_TYPE),
        StructField("input_payload", INPUT_PAYLOAD_TYPE),
        StructField("output_payload", OUTPUT_PAYLOAD_TYPE),
        StructField("user_id_hashed", StringType()),
        StructField("customer_id", StringType()),
        StructField("sdk_version", StringType()),
        StructField("ingested_at", StringType()),
    ]
)
SPAN_COLUMNS = [f.name for f in SPAN_SCHEMA.fields]

# Arrival-time partition columns of Bronze.
ARRIVAL_COLUMNS = ["year", "month", "day", "hour"]
BRONZE_SCHEMA = StructType(
    SPAN_SCHEMA.fields + [StructField(c, IntegerType()) for c in ARRIVAL_COLUMNS]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

RAW_REQUEST_SCHEMA = StructType(
    [
        StructField("body", StringType()),
        StructField("is_base64", BooleanType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

REJECT_SCHEMA = StructType(
    [
        StructField("body", StringType()),
        StructField("is_base64", BooleanType()),
        StructField("arrival_ts", TimestampType()),
        StructField("error_type", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("trace_id", StringType()),
        StructField("agent_name", StringType()),
        StructField("agent_version", StringType()),
        StructField("user_id_hashed", StringType()),
        StructField("customer_id", StringType()),
        StructField("conversation_start", TimestampType()),
        StructField("conversation_end", TimestampType()),
        StructField("conversation_duration_ms", IntegerType()),
        StructField("conversation_status", StringType()),
        StructField("conversation_error", StringType()),
        StructField("llm_call_count", LongType()),
        StructField("total_tokens", LongType()),
        StructField("input_tokens", LongType()),
        StructField("output_tokens", LongType()),
        StructField("total_cost_usd", DoubleType()),
        StructField("model", StringType()),
        StructField("llm_error_count", LongType()),
        StructField("llm_steps", ArrayType(StringType())),
        StructField("processed_at", TimestampType()),
        StructField("conversation_date", DateType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_KEYS = ["trace_id"]
SILVER_PARTITIONS = ["agent_name", "conversation_date"]

HOURLY_MEASURES = StructType(
    [
        StructField("conversations", LongType()),
        StructField("error_count", LongType()),
        StructField("error_rate_pct", DoubleType()),
        StructField("total_tokens", LongType()),
        StructField("input_tokens", LongType()),
        StructField("output_tokens", LongType()),
        StructField("total_cost_usd", DoubleType()),
        StructField("unique_users", LongType()),
        StructField("latency_p50_ms", LongType()),
        StructField("latency_p95_ms", LongType()),
        StructField("latency_p99_ms", LongType()),
        StructField("avg_llm_calls_per_conversation", DoubleType()),
    ]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("agent_name", StringType()),
        StructField("customer_id", StringType()),
        StructField("hour_bucket", TimestampType()),
    ]
    + HOURLY_MEASURES.fields
    + [
        StructField("processed_at", TimestampType()),
        StructField("bucket_date", DateType()),
    ]
)
HOURLY_COLUMNS = [f.name for f in HOURLY_SCHEMA.fields]
HOURLY_KEYS = ["agent_name", "customer_id", "hour_bucket"]
HOURLY_PARTITIONS = ["agent_name", "bucket_date"]

DAILY_SCHEMA = StructType(
    [
        StructField("agent_name", StringType()),
        StructField("customer_id", StringType()),
        StructField("day_bucket", DateType()),
        StructField("conversations", LongType()),
        StructField("error_count", LongType()),
        StructField("error_rate_pct", DoubleType()),
        StructField("total_tokens", LongType()),
        StructField("total_cost_usd", DoubleType()),
        StructField("unique_users_sum_of_hourly", LongType()),
        StructField("latency_p95_ms_day", LongType()),
        StructField("processed_at", TimestampType()),
    ]
)
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
DAILY_KEYS = ["agent_name", "customer_id", "day_bucket"]
DAILY_PARTITIONS = ["agent_name"]

MODEL_PRICES_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("input_usd_per_mtok", DoubleType()),
        StructField("output_usd_per_mtok", DoubleType()),
    ]
)

PROVIDER_RESPONSES_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("model", StringType()),
        StructField("response_json", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

PROMPT_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("model", StringType()),
        StructField("system_prompt", StringType()),
        StructField("user_message", StringType()),
        StructField("max_tokens", IntegerType()),
    ]
)

QUALITY_SCORES_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("trace_id", StringType()),
        StructField("evaluator", StringType()),
        StructField("scored_at", TimestampType()),
        StructField("hallucination_score", DoubleType()),
    ]
)

MODEL_REQUESTS_SCHEMA = StructType(
    [
        StructField("span_id", StringType()),
        StructField("model", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

# Table name -> declared schema, for the readers in ``tracelake.sources``.
TABLE_SCHEMAS = {
    "bronze_spans": BRONZE_SCHEMA,
    "raw_requests": RAW_REQUEST_SCHEMA,
    "model_prices": MODEL_PRICES_SCHEMA,
    "provider_responses": PROVIDER_RESPONSES_SCHEMA,
    "prompt_requests": PROMPT_REQUESTS_SCHEMA,
    "silver_snapshot": SILVER_SCHEMA,
    "quality_scores": QUALITY_SCORES_SCHEMA,
    "model_requests": MODEL_REQUESTS_SCHEMA,
}
