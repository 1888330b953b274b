"""Cost and provider-payload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.times import parse_iso, utc_date
from tracelake.operators import cost, silver
from tracelake.runs.sql_fragments import DEDUP_CTE, iso_ts
from tracelake.session import prepare
from tracelake.sources.tables import read_table


def price_llm_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-price cost of every distinct reported (model, input, output) usage."""
    prepare(spark)
    usage = (
        read_table(spark, tables_dir, "bronze_spans")
        .where(F.col("llm_usage").isNotNull())
        .select(
            F.col("llm_usage.model").alias("model"),
            F.col("llm_usage.input_tokens").alias("input_tokens"),
            F.col("llm_usage.output_tokens").alias("output_tokens"),
        )
        .distinct()
    )
    return cost.price_usage(usage, read_table(spark, tables_dir, "model_prices")).select(
        "model", "input_tokens", "output_tokens", "cost_usd", "is_priced"
    )


PRICE_LLM_USAGE_SQL = """WITH u AS (
  SELECT DISTINCT llm_usage.model AS model, llm_usage.input_tokens AS input_tokens,
         llm_usage.output_tokens AS output_tokens
  FROM bronze_spans WHERE llm_usage IS NOT NULL
)
SELECT u.model, u.input_tokens, u.output_tokens,
  coalesce(CAST(coalesce(u.input_tokens, 0) AS DOUBLE) * p.input_usd_per_mtok / 1e6
           + CAST(coalesce(u.output_tokens, 0) AS DOUBLE) * p.output_usd_per_mtok / 1e6, 0.0) AS cost_usd,
  p.model IS NOT NULL AS is_priced
FROM u LEFT JOIN model_prices p ON u.model = p.model"""


def normalize_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and token counts of every logged provider response, or a reject."""
    responses = read_table(prepare(spark), tables_dir, "provider_responses")
    return cost.normalize_responses(responses).select(
        "response_id", "family", "text", "input_tokens", "output_tokens", "rejected"
    )


def build_llm_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage record of every logged provider response."""
    prepare(spark)
    normalized = cost.normalize_responses(read_table(spark, tables_dir, "provider_responses"))
    return cost.build_usage(normalized, read_table(spark, tables_dir, "model_prices"))


def render_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider request body of every queued prompt, or a reject."""
    return cost.render_requests(read_table(prepare(spark), tables_dir, "prompt_requests"))


def cost_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and UTC day: calls, tokens, reported and list-price cost."""
    prepare(spark)
    calls = (
        silver.clean_spans(read_table(spark, tables_dir, "bronze_spans"))
        .where((F.col("span_kind") == silver.LLM_KIND) & F.col("llm_usage").isNotNull())
        .select(
            F.col("llm_usage.model").alias("model"),
            utc_date(parse_iso("start_time")).alias("usage_date"),
            F.col("llm_usage.input_tokens").alias("input_tokens"),
            F.col("llm_usage.output_tokens").alias("output_tokens"),
            F.col("llm_usage.cost_usd").alias("reported_cost"),
        )
        .where(F.col("usage_date").isNotNull())
    )
    priced = cost.price_usage(calls, read_table(spark, tables_dir, "model_prices"))
    return priced.groupBy("model", "usage_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce(F.col("input_tokens"), F.lit(0)).cast("long")).alias("input_tokens"),
        F.sum(F.coalesce(F.col("output_tokens"), F.lit(0)).cast("long")).alias("output_tokens"),
        F.sum(F.col("reported_cost").cast("decimal(38,18)")).cast("double").alias("reported_cost_usd"),
        F.sum(F.col("cost_usd").cast("decimal(38,18)")).cast("double").alias("list_cost_usd"),
        F.max("is_priced").alias("is_priced"),
    )


COST_BY_MODEL_SQL = f"""WITH {DEDUP_CTE}, c AS (
  SELECT llm_usage.model AS model, CAST({iso_ts('start_time')} AS DATE) AS usage_date,
         llm_usage.input_tokens AS input_tokens, llm_usage.output_tokens AS output_tokens,
         llm_usage.cost_usd AS reported_cost
  FROM dedup WHERE span_kind = 'llm_call' AND llm_usage IS NOT NULL
)
SELECT c.model, usage_date, count(*) AS calls,
  CAST(sum(coalesce(input_tokens, 0)) AS BIGINT) AS input_tokens,
  CAST(sum(coalesce(output_tokens, 0)) AS BIGINT) AS output_tokens,
  CAST(sum(CAST(reported_cost AS DECIMAL(38,18))) AS DOUBLE) AS reported_cost_usd,
  CAST(sum(CAST(coalesce(CAST(coalesce(input_tokens, 0) AS DOUBLE) * p.input_usd_per_mtok / 1e6
      + CAST(coalesce(output_tokens, 0) AS DOUBLE) * p.output_usd_per_mtok / 1e6, 0.0)
      AS DECIMAL(38,18))) AS DOUBLE) AS list_cost_usd,
  bool_or(p.model IS NOT NULL) AS is_priced
FROM c LEFT JOIN model_prices p ON c.model = p.model
WHERE usage_date IS NOT NULL GROUP BY c.model, usage_date"""
