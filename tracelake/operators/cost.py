"""LLM cost and provider payloads: pricing, response normalisation, request rendering.

Prices are data (the ``model_prices`` table, USD per million tokens), joined
by exact model id.  Provider families are chosen by case-sensitive model-id
prefix:

=================  ===========  ==============================================
prefix             family       response text / input tokens / output tokens
=================  ===========  ==============================================
``anthropic.``     messages     ``content[0].text`` / ``usage.input_tokens`` /
``claude-``                     ``usage.output_tokens``
``meta.llama``     llama        ``generation`` / ``prompt_token_count`` /
                                ``generation_token_count``
``amazon.titan``   titan        ``results[0].outputText`` /
                                ``inputTextTokenCount`` / ``results[0].tokenCount``
=================  ===========  ==============================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.aggregates import long_sum
from tracelake.functions.json_body import first_value, is_single_json, wrapped_value
from tracelake.functions.sizing import broadcast_if_small

MESSAGES, LLAMA, TITAN = "messages", "llama", "titan"

# Request constants of the provider APIs.
BEDROCK_ANTHROPIC_VERSION = "bedrock-2023-05-31"
SAMPLING_TEMPERATURE = 0.7
# Prompt formats; the first %s is the system prompt, the second the user message.
LLAMA_PROMPT_FORMAT = (
    "<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n%s\n"
    "<|start_header_id|>user<|end_header_id|>\n%s\n"
    "<|start_header_id|>assistant<|end_header_id|>\n"
)
TITAN_PROMPT_FORMAT = "%s\n\nUser: %s\n\nAssistant:"


def model_family(model: Column) -> Column:
    """messages, llama or titan by case-sensitive prefix; NULL otherwise."""
    return (
        F.when(model.startswith("anthropic.") | model.startswith("claude-"), F.lit(MESSAGES))
        .when(model.startswith("meta.llama"), F.lit(LLAMA))
        .when(model.startswith("amazon.titan"), F.lit(TITAN))
    )


def list_cost(input_tokens: Column, output_tokens: Column, in_price: Column, out_price: Column) -> Column:
    """USD cost at list price; NULL token counts count as 0, no price costs 0."""
    i = F.coalesce(input_tokens, F.lit(0)).cast("double")
    o = F.coalesce(output_tokens, F.lit(0)).cast("double")
    return F.coalesce(i * in_price / 1e6 + o * out_price / 1e6, F.lit(0.0))


def with_prices(df: DataFrame, prices: DataFrame, model_col: str = "model") -> DataFrame:
    """Left-join the price list by exact model id (broadcast when small).

    Adds ``input_usd_per_mtok``, ``output_usd_per_mtok`` and ``is_priced``.
    """
    p = prices.select(
        F.col("model").alias("_price_model"),
        "input_usd_per_mtok",
        "output_usd_per_mtok",
        F.lit(True).alias("is_priced"),
    )
    joined = df.join(broadcast_if_small(p), F.col(model_col) == F.col("_price_model"), "left")
    return joined.drop("_price_model").withColumn(
        "is_priced", F.coalesce(F.col("is_priced"), F.lit(False))
    )


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``cost_usd`` and ``is_priced`` to rows with model and token columns."""
    priced = with_prices(usage, prices)
    return priced.withColumn(
        "cost_usd",
        list_cost(
            F.col("input_tokens"), F.col("output_tokens"),
            F.col("input_usd_per_mtok"), F.col("output_usd_per_mtok"),
        ),
    ).drop("input_usd_per_mtok", "output_usd_per_mtok")


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _text(v: Column, path: str) -> Column:
    return _get(v, path, "string")


def _has(v: Column, path: str) -> Column:
    return _get(v, path).isNotNull()


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Text and token counts of logged provider responses, by model family.

    Rejects: unknown or NULL family, NULL or invalid JSON, a value that is
    not an object, a messages response without ``usage`` or its counts or
    with a first content item lacking ``text``, a titan response without a
    first result.  Llama and titan fields that are absent default to ``''``
    and 0.
    """
    text = F.col("response_json")
    wrapped = wrapped_value(text)
    v = F.when(is_single_json(text, wrapped), first_value(wrapped))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fam = model_family(F.col("model"))

    # Python truthiness of the content value: non-empty array, text or
    # object, a non-zero number, or true.
    content = _get(v, "$.content")
    kind = F.schema_of_variant(content)
    content_truthy = F.coalesce(
        F.when(kind.startswith("ARRAY"), F.array_size(_get(content, "$", "array<variant>")) > 0)
        .when(kind == "STRING", F.length(_text(content, "$")) > 0)
        .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
        .when(kind == "BOOLEAN", _get(content, "$", "boolean"))
        .when(kind == "VOID", F.lit(False))
        .otherwise(_get(content, "$", "double") != 0),
        F.lit(False),
    )
    msg_ok = (
        _has(v, "$.usage.input_tokens")
        & _has(v, "$.usage.output_tokens")
        & (~content_truthy | _has(v, "$.content[0].text"))
    )
    msg_text = F.when(content_truthy, _text(v, "$.content[0].text")).otherwise(F.lit(""))

    def default(path: str, value, type_: str) -> Column:
        return F.when(_has(v, path), _get(v, path, type_)).otherwise(F.lit(value))

    titan_ok = F.coalesce(F.schema_of_variant(_get(v, "$.results[0]")).startswith("OBJECT"), F.lit(False))
    ok = (
        fam.isNotNull()
        & is_obj
        & F.when(fam == MESSAGES, msg_ok).when(fam == TITAN, titan_ok).otherwise(F.lit(True))
    )
    ok = F.coalesce(ok, F.lit(False))
    out_text = (
        F.when(fam == MESSAGES, msg_text)
        .when(fam == LLAMA, default("$.generation", "", "string"))
        .when(fam == TITAN, default("$.results[0].outputText", "", "string"))
    )
    in_tok = (
        F.when(fam == MESSAGES, _get(v, "$.usage.input_tokens", "int"))
        .when(fam == LLAMA, default("$.prompt_token_count", 0, "int"))
        .when(fam == TITAN, default("$.inputTextTokenCount", 0, "int"))
    )
    out_tok = (
        F.when(fam == MESSAGES, _get(v, "$.usage.output_tokens", "int"))
        .when(fam == LLAMA, default("$.generation_token_count", 0, "int"))
        .when(fam == TITAN, default("$.results[0].tokenCount", 0, "int"))
    )
    staged = responses.withColumn("_ok", ok)
    return staged.select(
        "*",
        F.when(F.col("_ok"), fam).alias("family"),
        F.when(F.col("_ok"), out_text).alias("text"),
        F.when(F.col("_ok"), in_tok).cast("int").alias("input_tokens"),
        F.when(F.col("_ok"), out_tok).cast("int").alias("output_tokens"),
        (~F.col("_ok")).alias("rejected"),
    ).drop("_ok")


def build_usage(normalized: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage record per response: counts, total, list cost, model; NULL on reject."""
    priced = with_prices(normalized, prices)
    usage = F.struct(
        F.col("input_tokens").alias("input_tokens"),
        F.col("output_tokens").alias("output_tokens"),
        (F.col("input_tokens") + F.col("output_tokens")).alias("total_tokens"),
        list_cost(
            F.col("input_tokens"), F.col("output_tokens"),
            F.col("input_usd_per_mtok"), F.col("output_usd_per_mtok"),
        ).alias("cost_usd"),
        F.col("model").alias("model"),
    )
    return priced.select("response_id", F.when(~F.col("rejected"), usage).alias("llm_usage"))


def render_requests(prompts: DataFrame) -> DataFrame:
    """One provider request body per queued prompt, or a reject.

    Rejected (body NULL) for unknown or NULL families and for NULL messages
    or token limits.  A NULL system prompt renders as empty text.
    """
    model = F.col("model")
    fam = model_family(model)
    s = F.coalesce(F.col("system_prompt"), F.lit(""))
    u = F.col("user_message")
    m = F.col("max_tokens")
    messages = F.array(F.struct(F.lit("user").alias("role"), u.alias("content")))
    bedrock_messages = F.to_json(
        F.struct(
            F.lit(BEDROCK_ANTHROPIC_VERSION).alias("anthropic_version"),
            m.alias("max_tokens"), s.alias("system"), messages.alias("messages"),
        )
    )
    direct_messages = F.to_json(
        F.struct(model.alias("model"), m.alias("max_tokens"), s.alias("system"), messages.alias("messages"))
    )
    llama_prompt = F.format_string(LLAMA_PROMPT_FORMAT, s, u)
    llama = F.to_json(
        F.struct(
            llama_prompt.alias("prompt"), m.alias("max_gen_len"),
            F.lit(SAMPLING_TEMPERATURE).alias("temperature"),
        )
    )
    titan_prompt = F.format_string(TITAN_PROMPT_FORMAT, s, u)
    titan = F.to_json(
        F.struct(
            titan_prompt.alias("inputText"),
            F.struct(
                m.alias("maxTokenCount"), F.lit(SAMPLING_TEMPERATURE).alias("temperature")
            ).alias("textGenerationConfig"),
        )
    )
    ok = F.coalesce(fam.isNotNull() & u.isNotNull() & m.isNotNull(), F.lit(False))
    body = (
        F.when(model.startswith("anthropic."), bedrock_messages)
        .when(model.startswith("claude-"), direct_messages)
        .when(fam == LLAMA, llama)
        .when(fam == TITAN, titan)
    )
    return prompts.select("request_id", F.when(ok, body).alias("body"), (~ok).alias("rejected"))


def model_switch_costs(spans: DataFrame, prices: DataFrame) -> DataFrame:
    """Per agent and listed model, what the agent's calls cost and would cost on that model.

    Takes deduplicated spans.  Only calls on a listed model count.  Tokens are
    summed per agent and model first, so the price list meets one row per agent.
    """
    calls = spans.where(F.col("span_kind") == "llm_call").select("agent_name", "llm_usage.*")
    tokens = calls.groupBy("agent_name", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(long_sum("input_tokens"), F.lit(0)).alias("input_tokens"),
        F.coalesce(long_sum("output_tokens"), F.lit(0)).alias("output_tokens"),
    )
    own = price_usage(tokens, prices).where("is_priced")
    agents = own.groupBy("agent_name").agg(
        F.sum("calls").alias("calls"), F.sum("cost_usd").alias("current_cost_usd"),
        F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens"),
    )
    return agents.crossJoin(prices).select(
        "agent_name", F.col("model").alias("candidate_model"), "calls", "current_cost_usd",
        list_cost(
            F.col("input_tokens"), F.col("output_tokens"), F.col("input_usd_per_mtok"), F.col("output_usd_per_mtok")
        ).alias("candidate_cost_usd"),
    )
